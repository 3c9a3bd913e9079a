"""Score toxicity by matching a weighted lexicon against normalized text with an Aho-Corasick automaton.

Match weights are summed and normalized by text length. Matches inside an allowlisted phrase
are ignored. A lexicon can be written by hand or learned from labelled documents.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, groupby

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    xxhash64,
)

from cardsieve.functions.shipping import register_module_by_value
from cardsieve.llm.batches import make_text_udf, slice_by_bytes, sanitize_text
from cardsieve.llm.folding import TextNormalizer
from cardsieve.llm.shingles import shingle_sets
from cardsieve.runtime.workspace import staged

register_module_by_value(__name__)

# Common English phrases in which an otherwise insulting word is harmless.
ALLOWLIST_PHRASES = (
    "circus clown",
    "clown fish",
    "garbage collect*",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
LENGTH_POWERS = (1.0, 0.75, 0.5)
# Added to every text's word count so that a single match does not inflate the score of a very short text.
SMOOTHING_WORDS = 100

_SCORE_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "weight": pa.float64(),
        "n_matches": pa.int64(),
        "n_words": pa.int64(),
    }
)
_SLICE_BYTES = 8 << 20
_BINS_PER_DOUBLING = 8
_DEDUP_SHINGLE_WORDS = 4


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with positive weights. A trailing ``*`` makes an entry a prefix match.

    A text's density is its total match weight divided by its smoothed length, in hundreds of words, raised to
    ``length_power``. The score rises with density from 0 towards 1, and equals 0.5 at ``midpoint``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLIST_PHRASES
    midpoint: float = 0.1
    length_power: float = 1.0


def toxicity(lexicon: Lexicon, text_col: str = "text") -> Column:
    """Score the full text, returning a struct of ``score``, total match ``weight``, ``n_matches`` and ``n_words``.

    If several entries match at the same word, only the highest weight counts. Null and empty texts score 0.
    """
    matcher = Matcher(lexicon)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.verdict(text) for text in texts.to_pylist()], _SCORE_TYPE
        )

    return_type = "score double, weight double, n_matches bigint, n_words bigint"
    return make_text_udf(score_batch, return_type, _SLICE_BYTES)(
        sanitize_text(text_col)
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep the rows that score below 0.5, with all their columns. Each row is scored independently."""
    return docs.where(toxicity(lexicon)["score"] < 0.5)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_entries: int = 50_000,
    min_examples: int = 3,
    min_precision: float = 0.7,
    allowlist: Sequence[str] = ALLOWLIST_PHRASES,
) -> Lexicon:
    """Learn entries, weights and the midpoint from ``docs`` (doc_id, text) and their ``labels`` (doc_id, toxic).

    Up to ``max_examples`` labels are sampled by id hash. Labels other than 0 and 1 are ignored, and a
    document with both labels is treated as toxic. With no toxic examples, the lexicon is empty.

    A word is a candidate if it occurs in at least ``min_examples`` toxic documents and at least ``min_precision``
    of its documents are toxic. Its weight is a lower confidence bound on that precision. A stem aggregates the
    counts of the longer words it prefixes; the bare stem is allowlisted unless it is itself a candidate word.
    Candidates that only co-occur with much higher-weighted ones are redundant and are dropped.
    """
    examples = _sample_distinct_examples(docs, labels, max_examples)
    candidates = _find_candidate_entries(
        examples, max_entries, min_examples, min_precision
    )
    weights = {
        entry: candidates[entry]
        for entry in _select_dominant_entries(examples, candidates)
    }
    bare_stems = [
        entry[:-1]
        for entry in weights
        if entry.endswith("*") and entry[:-1] not in candidates
    ]
    lexicon = Lexicon(weights, (*allowlist, *bare_stems))
    return _calibrate_lexicon(lexicon, examples) if weights else lexicon


class Matcher:
    """A lexicon compiled into one automaton that finds all entries and allowlisted phrases in a single pass."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._folder = TextNormalizer()
        self._lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        entries_by_weight = sorted(lexicon.weights.items(), key=lambda item: item[1])
        for entry, weight in [
            *entries_by_weight,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if words := self._folder.fold(entry).strip():
                pattern = f" {words}" if entry.endswith("*") else f" {words} "
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def verdict(self, text: str) -> tuple[float, float, int, int]:
        """Return the score, total match weight, match count and word count of one text."""
        normalized = self._folder.letters(text)
        weights = self._matched_weights(normalized) if len(self._automaton) else []
        total_weight = math.fsum(weights)
        n_words = normalized.rstrip().count(" ")
        density = (
            total_weight
            / ((n_words + SMOOTHING_WORDS) / 100) ** self._lexicon.length_power
        )
        return (
            density / (density + self._lexicon.midpoint),
            total_weight,
            len(weights),
            n_words,
        )

    def _matched_weights(self, normalized: str) -> list[float]:
        max_weights, allowlisted_offsets = {}, set()
        for variant in self._folder.readings(normalized):
            for end, (length, weight) in self._automaton.iter(variant):
                start = end - length + 1
                if weight is None:
                    allowlisted_offsets.update(range(start, end))
                elif any(map(str.isalpha, normalized[start : end + 1])):
                    max_weights[start] = max(weight, max_weights.get(start, 0.0))
        return [
            weight
            for start, weight in max_weights.items()
            if start not in allowlisted_offsets
        ]


def _sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, deduplicated by MinHash and label.

    Otherwise, copies of a single toxic page would make all of its rare words look toxic.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles[:1].tobytes()
                for shingles in shingle_sets(texts, _DEDUP_SHINGLE_WORDS)
            ],
            pa.binary(),
        )

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    valid_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(toxic) = 1 AS toxic"))
    )
    sample = texts.join(
        broadcast(valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)),
        "doc_id",
    )
    minhash = make_text_udf(compute_minhashes, "binary", _SLICE_BYTES)("text")
    deduplicated = (
        sample.withColumn("family", minhash)
        .groupBy("family", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return texts.join(broadcast(staged(deduplicated.drop("family"))), "doc_id").drop(
        "doc_id"
    )


def _find_candidate_entries(
    examples: DataFrame, max_entries: int, min_examples: int, min_precision: float
) -> dict[str, float]:
    sums = (F.sum("n").alias("n"), F.sum("k").alias("k"))
    word_counts = (
        examples.mapInArrow(_count_words, "word string, n bigint, k bigint")
        .groupBy("word")
        .agg(*sums)
    )
    stems = [
        expr(f"CASE WHEN length(word) > {n} THEN left(word, {n}) || '*' END")
        for n in STEM_LENGTHS
    ]
    entries = word_counts.select(
        explode(array("word", *stems)).alias("entry"), "n", "k"
    ).dropna()
    # Exclude each stem's most toxic word from its counts, or "worthless" alone would make "wor" a candidate.
    top_word = expr(
        "max(if(endswith(entry, '*'), struct(k, n), struct(0L AS k, 0L AS n))) AS top"
    )
    entries = (
        entries.groupBy("entry")
        .agg(*sums, top_word)
        .selectExpr("entry", "n - top.n AS n", "k - top.k AS k")
    )
    # Lower bound of the Wilson score interval for k toxic documents out of n, with z = 2.
    weight = expr("(k + 2 - 2 * sqrt(k * (n - k) / n + 1)) / (n + 4) AS weight")
    candidates = entries.where(
        (col("k") >= min_examples) & (col("k") >= min_precision * col("n"))
    )
    return dict(
        candidates.select("entry", weight)
        .orderBy(desc("weight"), "entry")
        .limit(max_entries)
        .collect()
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    normalizer = TextNormalizer()
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
            doc_freq, toxic_doc_freq = Counter(), Counter()
            for text, is_toxic in zip(
                batch["text"][rows].to_pylist(),
                batch["toxic"][rows].to_pylist(),
                strict=True,
            ):
                words = set(normalizer.fold(text).split())
                doc_freq.update(words)
                if is_toxic:
                    toxic_doc_freq.update(words)
            if doc_freq:
                n_toxic = [toxic_doc_freq.get(word, 0) for word in doc_freq]
                yield pa.record_batch(
                    {"word": list(doc_freq), "n": list(doc_freq.values()), "k": n_toxic}
                )


def _select_dominant_entries(
    examples: DataFrame, candidates: Mapping[str, float]
) -> list[str]:
    """Return the candidates that are the highest-weighted match for a word in some toxic document.

    A candidate must also have at least half the maximum match weight in that document.
    """

    def find_best_matches(words: Iterable[str]) -> Iterator[str]:
        for word in words:
            entries = [
                word,
                *(f"{word[:n]}*" for n in reversed(STEM_LENGTHS) if n < len(word)),
            ]
            if matching := [entry for entry in entries if entry in candidates]:
                yield max(matching, key=candidates.get)

    def select_entries(batches):
        normalizer, selected = TextNormalizer(), set()
        for text in (text for batch in batches for text in batch["text"]):
            matches = set(find_best_matches(set(normalizer.fold(text.as_py()).split())))
            max_weight = max(map(candidates.get, matches), default=0)
            selected.update(
                entry for entry in matches if 2 * candidates[entry] >= max_weight
            )
        yield pa.record_batch({"entry": pa.array(selected, pa.string())})

    selected = (
        examples.where("toxic").mapInArrow(select_entries, "entry string").distinct()
    )
    return sorted(row.entry for row in selected.collect())


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Choose the length power and midpoint that minimize misclassifications, using histograms of log density."""
    matched = examples.select("toxic", toxicity(lexicon).alias("found")).where(
        "found.weight > 0"
    )
    bins = matched.withColumn("power", explode(lit(list(LENGTH_POWERS)))).selectExpr(
        "*",
        f"log2(found.weight) - power * log2((found.n_words + {SMOOTHING_WORDS}) / 100) AS level",
    )
    bins = bins.groupBy("power", floor(_BINS_PER_DOUBLING * col("level"))).agg(
        expr("sum(if(toxic, 1, -1))")
    )
    thresholds = []
    for power, histogram in groupby(
        sorted(bins.collect(), reverse=True), lambda row: row.power
    ):
        _, bin_ids, bin_gains = zip(*histogram, strict=True)
        # Leave a margin below the lowest example for texts whose toxic terms are only partly in the lexicon.
        lows = [bin_id + 1 for bin_id in bin_ids[1:]] + [
            bin_ids[-1] - 2 * _BINS_PER_DOUBLING
        ]
        thresholds += [
            (gain, power, (high + low) / 2)
            for gain, high, low in zip(accumulate(bin_gains), bin_ids, lows)
        ]
    if not thresholds:
        return lexicon
    _, power, log_threshold = max(thresholds)
    return replace(
        lexicon, midpoint=2 ** (log_threshold / _BINS_PER_DOUBLING), length_power=power
    )
