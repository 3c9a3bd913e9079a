"""Detect and redact credentials using only built-in Spark functions.

A trigram index selects the candidate documents for each rule, and the rule's regex runs only on those.
A rule with no required trigrams runs on every document.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    arrays_zip,
    ceil,
    col,
    concat,
    greatest,
    isnull,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cardsieve.errors import ConfigurationError
from cardsieve.functions.barrier import bind, evaluate_once
from cardsieve.llm.trigrams import (
    MATCH_ALL,
    build_index,
    search_index,
    min_match_length,
    build_trigram_query,
    trigrams_in,
)
from cardsieve.runtime.joins import join_lookup
from cardsieve.runtime.workspace import staged

PLACEHOLDER = "<REDACTED>"

_SPANS_SCHEMA = "array<struct<start:int,rule:int,end:int,kind:string,match_start:int>>"
_PAGE_CHARS = 1024


@dataclass(frozen=True)
class Rule:
    """A detection rule: a ``secret`` regex, optionally preceded by a ``context`` regex that is not part of the secret.

    Patterns must use syntax common to Java and Python, where ``(?i)`` applies to ASCII letters only. Matches are
    leftmost and non-overlapping. Secrets shorter than ``min_length`` are filtered out after matching.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1

    def __post_init__(self) -> None:
        if min_match_length(self.secret) == 0:
            raise ConfigurationError(f"The secret of rule {self.kind} can be empty")

    @property
    def pattern(self) -> str:
        """The full regex: the context followed by the secret in a capture group."""
        return f"(?:{self.context})({self.secret})"


# Secrets identified by an assignment or by their character set.
BASE_RULES = (
    Rule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
# Published token and key formats.
FORMAT_RULES = (
    Rule("bearer", "[A-Za-z0-9+/_.~-]{20,}=*", "(?i:authorization): *(?i:bearer) +"),
    Rule("github", "gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*",
    ),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{1,31}-----)?",
    ),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("url_password", r"[^ \t\r\n/@]{3,}(?=@)", r"://[^ \t\r\n/:@]+:"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Scan the full text of each row, including duplicates, and return its ``doc_id`` and secret ``spans``.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, and the index of its
    ``rule``. It covers only the secret; the full match, including context, begins at ``match_start``.
    Spans are sorted by start, then by rule, and spans from different rules may overlap. Null and
    empty texts have no spans. Rows with a null id are scanned with every rule.

    ``index`` is a precomputed ``trigrams.build_index`` result for these documents. If it is omitted, only
    the trigrams used by the rules are indexed.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``placeholder``, keeping all rows and columns.

    Null texts and texts without secrets are unchanged.
    """
    text, spans = col("row.text"), col("spans")
    redacted = when(size(spans) > 0, _redact_spans(text, spans, placeholder)).otherwise(
        text
    )
    return (
        _scan_documents(docs, rules, None)
        .select(col("row").withField("text", redacted).alias("row"))
        .select("row.*")
    )


def _scan_documents(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return each input ``row`` with its ``spans``. The row is nested in a struct to avoid column name collisions."""
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    rows = docs.select(struct("*").alias("row"), col("doc_id").cast("bigint"))
    if query_trigrams := set().union(*map(trigrams_in, queries)):
        candidates = search_index(
            build_index(docs, query_trigrams) if index is None else index, queries
        )
        rows = join_lookup(rows, staged(candidates), ["doc_id"], "left")

    text = col("row.text")
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    span_arrays = [empty_spans]
    for rule_idx, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        has_match = text.rlike(rule.pattern)
        if query != MATCH_ALL:
            has_match = when(
                isnull("doc_id") | array_contains("satisfied", rule_idx), has_match
            )
        span_arrays.append(
            when(has_match, _find_rule_spans(text, rule, rule_idx)).otherwise(
                empty_spans
            )
        )
    return rows.select(
        "row", evaluate_once(sort_array(concat(*span_arrays))).alias("spans")
    )


def _find_rule_spans(text: Column, rule: Rule, rule_idx: int) -> Column:
    """Return one rule's spans. Spark does not report match offsets, so they are derived from cumulative lengths."""
    pattern = lit(rule.pattern)
    secrets = regexp_extract_all(text, pattern, re.compile(rule.context).groups + 1)
    gaps = split(text, rule.pattern)
    matches = regexp_extract_all(text, pattern, 0)
    ends = _prefix_scan(
        zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
        Column.__add__,
    )

    def to_span(groups: Column, end: Column) -> Column:
        start = end - length(groups["secret"])
        match_start = end - length(groups["match"])
        return struct(start, lit(rule_idx), end, lit(rule.kind), match_start)

    spans = zip_with(
        arrays_zip(secrets.alias("secret"), matches.alias("match")), ends, to_span
    ).cast(_SPANS_SCHEMA)
    return F.filter(spans, lambda span: span["end"] - span["start"] >= rule.min_length)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array, doubling the stride to avoid quadratic-time appends."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        strides = transform(
            sequence(lit(0), ceil(log2(size(array)))), lambda n: F.pow(2, n).cast("int")
        )
        return aggregate(strides, array, scan_step)

    return bind(values.cast("array<int>"), scan)


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the text between spans with ``placeholder``. Overlapping spans produce a single placeholder."""
    gap_starts = _prefix_scan(concat(F.array(lit(0)), spans["end"]), greatest)
    gap_ends = concat(spans["start"], F.array(length(text)))

    def join_gaps(pages: Column) -> Column:
        # The cost of substring grows with its offset, so apply it only to the pages that contain the gap.
        def extract_gap(start: Column, end: Column) -> Column:
            first_page = (start / _PAGE_CHARS).cast("int")
            last_page = (end / _PAGE_CHARS).cast("int")
            page_text = array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return when(
                start <= end, substring(page_text, start % _PAGE_CHARS + 1, end - start)
            )

        return array_join(zip_with(gap_starts, gap_ends, extract_gap), placeholder)

    return bind(
        regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0), join_gaps
    )
