"""Bayesian language identification that combines a page's text with its metadata.

    P(language | page) ∝ P(text | language) P(declared | language) P(suffix | language) P(language | host)

The text likelihood comes from byte trigrams. The host prior is estimated from the host's other pages and
smoothed hierarchically: host towards domain, domain towards suffix, and suffix towards the corpus. The text
likelihood dominates for long texts, while the metadata and priors disambiguate short ones.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    desc,
    exp,
    expr,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cardsieve.functions.barrier import bind
from cardsieve.functions.shipping import register_module_by_value
from cardsieve.llm.batches import (
    get_bytes_and_offsets,
    to_list_array,
    segment_sums,
    make_text_udf,
    slice_by_bytes,
    sanitize_text,
)
from cardsieve.runtime.joins import join_lookup
from cardsieve.runtime.workspace import staged

register_module_by_value(__name__)

UNDETERMINED = "und"
# Maps each language to the country-code TLDs where it is the majority language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "re", "sn"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Probability mass reserved for trigrams not seen in a language's training data.
_SMOOTHING_WEIGHT = 0.02
_SLICE_BYTES = 2 << 20
_IS_LETTER = np.array([chr(byte).isalpha() or byte >= 0x80 for byte in range(256)])
_LETTER_OR_SPACE = np.where(_IS_LETTER, np.arange(256), ord(" ")).astype(np.uint32)

_MARKUP = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,10};"
)
_HTML_LANG = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)"""
_META_LANG = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)"""
)
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed trigrams, with one row per language.

    The first language is ``und``, which has a uniform trigram distribution. It scores highest for text that
    matches no other language.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class FusionConfig:
    """Weights for each source of evidence.

    ``declared_odds`` and ``suffix_odds`` multiply the odds of the language indicated by the markup or the
    country suffix. ``pseudo_pages`` is the pseudo-count, in pages, given to the parent prior at each level.
    """

    declared_odds: float = 30.0
    suffix_odds: float = 8.0
    pseudo_pages: float = 5.0


def train_language_model(docs: DataFrame, max_languages: int = 128) -> LanguageModel:
    """Train a trigram model on the full texts of the ``max_languages`` most frequent ``lang`` values.

    Unlabelled rows are ignored, as are languages whose texts contain no letters.
    """
    labelled = docs.select(
        _primary_subtag(col("lang")).alias("lang"), sanitize_text().alias("text")
    )
    doc_counts = labelled.where(col("lang") != UNDETERMINED).groupBy("lang").count()
    languages = sorted(
        row.lang
        for row in doc_counts.orderBy(desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )

    def count_trigrams(batches):
        totals = np.zeros((len(languages), _BUCKETS), np.int64)
        for batch in batches:
            for chunk in (
                batch[rows] for rows in slice_by_bytes(batch["text"], _SLICE_BYTES)
            ):
                for lang in chunk["lang"].unique().to_pylist():
                    buckets, _ = _hash_trigrams(
                        chunk["text"].filter(pc.equal(chunk["lang"], lang))
                    )
                    totals[languages.index(lang)] += np.bincount(
                        buckets, minlength=_BUCKETS
                    )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "n": totals.ravel()[cells]})

    partial_counts = labelled.where(col("lang").isin(languages)).mapInArrow(
        count_trigrams, "cell bigint, n bigint"
    )
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _BUCKETS))
    counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    observed = np.flatnonzero(counts.any(axis=1))
    probs = (1 - _SMOOTHING_WEIGHT) * counts[observed] / counts[observed].sum(
        axis=1, keepdims=True
    ) + _SMOOTHING_WEIGHT / _BUCKETS
    log_probs = np.log(np.vstack([np.full(_BUCKETS, 1 / _BUCKETS), probs])).astype(
        np.float32
    )
    return LanguageModel((UNDETERMINED, *(languages[i] for i in observed)), log_probs)


def extract_page_evidence(url: str = "url", html: str = "html") -> list[Column]:
    """Extract the ``text``, ``declared`` and ``host`` columns from a raw web page.

    A missing text or host is an empty string, and a missing language declaration is null.
    """
    markup = sanitize_text(html)
    declared = [
        nullif(regexp_extract(markup, pattern, 1), lit(""))
        for pattern in (_HTML_LANG, _META_LANG)
    ]
    return [
        regexp_replace(markup, _MARKUP, " ").alias("text"),
        coalesce(*declared).alias("declared"),
        regexp_extract(lower(sanitize_text(url)), _HOST, 1).alias("host"),
    ]


def identify_languages(
    evidence: DataFrame, model: LanguageModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Predict the language of each row of ``evidence`` (key, text, declared, host), including duplicates.

    Returns ``key``, ``language``, its posterior probability ``confidence``, the text-only prediction
    ``text_language``, and ``n_trigrams``. Evidence that is null, empty or refers to a language outside the model
    has no effect, so a text without letters is classified from its metadata and priors. Rows without a host
    are grouped as a single host. Ties resolve to ``und``, then to the first language alphabetically.
    """
    pages = staged(_score_pages(evidence, model, config))
    joined = join_lookup(
        pages,
        _aggregate_host_votes(pages, len(model.languages), config.pseudo_pages),
        ["host"],
    )
    prior = _smooth_votes(
        col("host_votes"), col("vote"), col("domain_prior"), config.pseudo_pages
    )
    suffix_matches = [
        col("suffix").isin(*COUNTRY_SUFFIXES.get(lang, ())) for lang in model.languages
    ]
    log_prior = zip_with(
        prior,
        _log_odds_boost(suffix_matches, config.suffix_odds),
        lambda p, boost: log(p) + boost,
    )
    joined = joined.withColumn(
        "posterior", _softmax(zip_with("likelihood", log_prior, lambda x, y: x + y))
    )

    languages = lit(list(model.languages))
    return joined.select(
        "key",
        languages[_argmax(col("posterior"))].alias("language"),
        array_max("posterior").alias("confidence"),
        languages[col("text_choice")].alias("text_language"),
        "n_trigrams",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.5,
    host_col: str = "source",
) -> DataFrame:
    """Keep the rows of ``docs`` that contain letters and are likely in a ``wanted`` language, with all columns.

    ``wanted`` defaults to every trained language. A model with no trained languages only rejects texts
    without letters. Rows with the same text and ``host_col`` are kept or dropped together, regardless of id.
    """
    key = xxhash64(xxhash64("text"), host_col)
    evidence = docs.select(
        key.alias("key"),
        "text",
        lit(None).alias("declared"),
        col(host_col).alias("host"),
    )
    languages = list(wanted or model.languages[1:] or model.languages)
    is_accepted = (
        col("language").isin(languages)
        & (col("confidence") >= min_confidence)
        & (col("n_trigrams") > 0)
    )
    rejected_keys = staged(
        identify_languages(evidence, model).where(~is_accepted).select("key").distinct()
    )
    return join_lookup(
        docs.select(struct("*").alias("row"), key.alias("key")),
        rejected_keys,
        ["key"],
        "anti",
    ).select("row.*")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each letter byte, and per-text offsets into that array."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    codes = _LETTER_OR_SPACE[data]
    hashes = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(0x9E3779B1)
    starts = np.flatnonzero(_IS_LETTER[data[1:-1]])
    return (hashes[starts] >> (32 - _BUCKET_BITS)).astype(np.intp), np.searchsorted(
        starts, offsets
    )


def _score_pages(
    evidence: DataFrame, model: LanguageModel, config: FusionConfig
) -> DataFrame:
    """Compute each page's log-likelihoods from its text and markup, and its vote towards the host prior."""
    log_probs_bc = evidence.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def score_texts(texts: pa.Array) -> pa.Array:
        buckets, offsets = _hash_trigrams(texts)
        # Each byte appears in three trigrams, so divide by 3 to avoid triple-counting it.
        sums = (
            np.stack(
                [
                    segment_sums(row[buckets], offsets, np.float64)
                    for row in log_probs_bc.value
                ],
                axis=1,
            )
            / 3
        )
        likelihoods = to_list_array(
            sums.ravel(), np.arange(len(texts) + 1) * sums.shape[1]
        )
        return pa.StructArray.from_arrays(
            [likelihoods, pa.array(np.diff(offsets))], ["likelihood", "n_trigrams"]
        )

    pages = evidence.select(
        "key",
        _primary_subtag(col("declared")).alias("declared"),
        lower(sanitize_text("host")).alias("host"),
        make_text_udf(
            score_texts, "likelihood array<double>, n_trigrams bigint", _SLICE_BYTES
        )(sanitize_text()).alias("text"),
    )
    declared_boost = _log_odds_boost(
        [col("declared") == lang for lang in model.languages], config.declared_odds
    )
    pages = pages.withColumn(
        "likelihood", zip_with("text.likelihood", declared_boost, lambda x, y: x + y)
    )
    has_evidence = (col("text.n_trigrams") > 0) | col("declared").isin(*model.languages)
    return pages.select(
        "key",
        "host",
        coalesce(nullif(regexp_extract("host", _DOMAIN, 1), lit("")), "host").alias(
            "domain"
        ),
        regexp_extract("host", r"\.([^.]+)$", 1).alias("suffix"),
        "likelihood",
        when(has_evidence, _softmax(col("likelihood")))
        .otherwise(lit([0.0] * len(model.languages)))
        .alias("vote"),
        _argmax(col("text.likelihood")).alias("text_choice"),
        "text.n_trigrams",
    )


def _aggregate_host_votes(
    pages: DataFrame, n_languages: int, pseudo_pages: float
) -> DataFrame:
    """Sum the page votes for each host and compute its prior from the other hosts in its domain."""

    def sum_votes(column: str) -> Column:
        return expr(
            f"array({', '.join(f'nvl(sum({column}[{i}]), 0D)' for i in range(n_languages))})"
        )

    hosts = staged(
        pages.groupBy("suffix", "domain", "host").agg(
            sum_votes("vote").alias("host_votes")
        )
    )
    domains = staged(
        hosts.groupBy("suffix", "domain").agg(
            sum_votes("host_votes").alias("domain_votes")
        )
    )
    suffixes = staged(
        domains.groupBy("suffix").agg(sum_votes("domain_votes").alias("suffix_votes"))
    )
    corpus_votes = np.array(suffixes.agg(sum_votes("suffix_votes")).first()[0]) + 1

    prior = lit((corpus_votes / corpus_votes.sum()).tolist())
    prior = _smooth_votes(col("suffix_votes"), col("domain_votes"), prior, pseudo_pages)
    prior = _smooth_votes(col("domain_votes"), col("host_votes"), prior, pseudo_pages)
    joined = join_lookup(
        hosts, join_lookup(domains, suffixes, ["suffix"]), ["suffix", "domain"]
    )
    return staged(joined.select("host", "host_votes", prior.alias("domain_prior")))


def _smooth_votes(
    group_votes: Column, member_votes: Column, parent_prior: Column, pseudo_pages: float
) -> Column:
    """Return the leave-one-out Dirichlet posterior mean. Excludes ``member_votes`` to avoid double-counting them."""
    other_votes = zip_with(
        group_votes,
        member_votes,
        lambda total, member: greatest(total - member, lit(0.0)),
    )
    return _normalize_weights(
        zip_with(other_votes, parent_prior, lambda count, p: count + pseudo_pages * p)
    )


def _log_odds_boost(conditions: Sequence[Column], odds: float) -> Column:
    return array(
        *(when(condition, math.log(odds)).otherwise(0.0) for condition in conditions)
    )


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, weight: acc + weight)
        return bind(
            total,
            lambda denominator: transform(values, lambda weight: weight / denominator),
        )

    return bind(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def shift_and_exponentiate(values: Column) -> Column:
        return bind(
            array_max(values),
            lambda max_logit: transform(values, lambda value: exp(value - max_logit)),
        )

    return _normalize_weights(bind(logits, shift_and_exponentiate))


def _argmax(values: Column) -> Column:
    return (array_position(values, array_max(values)) - 1).cast("int")


def _primary_subtag(tag: Column) -> Column:
    """Extract the primary language subtag (``en`` from ``en-GB`` or `` EN_us``), or null if the tag is invalid."""
    return nullif(
        regexp_extract(lower(tag.cast("string")), r"^\s*([a-z]{2,8})(?![a-z])", 1),
        lit(""),
    )
