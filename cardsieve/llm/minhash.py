"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each document gets a few short collections of minhashes. Each collection is hashed to a half key, and every
*pair* of half keys is the key of one hash table (Andoni and Indyk, 2006). 18 collections of 3 thus give
153 bands of 6 rows from 54 minhashes instead of 918. Documents that share a bucket are candidate pairs,
and a pair becomes an edge only after verification against the full shingle sets.

The tables use two-level partitioning (Sundaram et al., 2013). Documents are shuffled by one half key and
matched on the other within the task, so each is shuffled at most 18 times. For skewed half keys, caused by
common passages, documents with too much unique text are pruned before the rest are split by full key.

Buckets are never exploded into all pairs. Identical shingle sets are deduplicated first. Each document is then
compared with the leaders (smallest ids) of its half keys, which connects a cluster of near-duplicates in linear
time. Only half keys that still span multiple components are searched further, in bounded tiles, until every
cross-component pair has been checked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    inline,
    max_by,
    nvl,
    row_number,
    struct,
    xxhash64,
)

from cardsieve.defaults import SEED
from cardsieve.errors import ConfigurationError
from cardsieve.functions.shipping import register_module_by_value
from cardsieve.llm.batches import (
    get_bytes_and_offsets,
    to_list_array,
    splitmix64,
    slice_by_bytes,
    sanitize_text,
)
from cardsieve.llm.components import connected_components
from cardsieve.llm.shingles import (
    Sketches,
    minhashes,
    parity_sketch,
    intersection_size,
    shingle_sets,
)
from cardsieve.llm.tiles import compute_block_counts, replicate_to_tiles
from cardsieve.runtime.joins import join_lookup, salted_join
from cardsieve.runtime.workspace import staged

register_module_by_value(__name__)

_SLICE_BYTES = 4 << 20
_LEADERS_TRIED = 2
# Fixed weight added to each member's shingle count, so that tiles of very small sets also stay bounded.
_MEMBER_WEIGHT = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Sets of ``shingle_words``-word shingles match at a Jaccard similarity of at least ``min_percent``. There is
    one hash table per pair of ``collections``, which hold ``hashes_per_collection`` minhashes each.
    A tile compares blocks of about ``block_members`` short documents, or fewer long ones.
    """

    shingle_words: int = 5
    min_percent: int = 80
    collections: int = 18
    hashes_per_collection: int = 3
    block_members: int = 1024
    seed: int = SEED

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket: by default, 5e-5 at 0.8 and 3e-9 at 0.9."""
        p_match = similarity**self.hashes_per_collection
        n = self.collections
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)


def find_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Null
    texts and texts without words match nothing. Rows with a null id are dropped. The ``n_rows`` rows that share
    an id count as one document; if their texts differ, the text with the highest hash is used.
    """
    if not (
        0 < settings.min_percent <= 100
        and settings.shingle_words > 0
        and settings.collections > 1
    ):
        raise ConfigurationError(f"Invalid near-duplicate settings: {settings}")
    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).where("doc_id IS NOT NULL")
    texts = texts.withColumn("text_hash", xxhash64("text"))
    signatures = staged(_compute_signatures(texts, settings))

    representative = expr(
        "min(struct(doc_id AS node, text_hash, n_shingles, n_rows, halves)) AS first"
    )
    by_set = (
        signatures.where("n_shingles > 0")
        .groupBy("set_digest")
        .agg(representative, F.count("*").alias("copies"))
    )
    nodes = staged(by_set.select("set_digest", "copies", "first.*"))
    labels = _compute_components(texts, nodes, settings)

    joined = nodes.select("set_digest", "copies", "node").join(labels, "node", "left")
    clusters = joined.where("copies > 1 OR component IS NOT NULL").selectExpr(
        "set_digest", "nvl(component, node) AS c"
    )
    result = join_lookup(
        signatures.drop("halves"), staged(clusters), ["set_digest"], "left"
    )
    result = result.withColumn("component_id", nvl("c", "doc_id"))
    return result.select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id = component_id AS kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest ``doc_id`` in each near-duplicate cluster.

    Rows with no words or a null id belong to no cluster and are kept. A duplicate id is kept at most once.
    """
    decisions = staged(
        find_near_duplicates(docs, settings)
        .where("NOT kept OR n_rows > 1")
        .select("doc_id", "kept")
    )
    rows = docs.select(struct("*").alias("row"), "doc_id")
    unaffected_rows = join_lookup(
        rows, decisions.select("doc_id"), ["doc_id"], "anti"
    ).select("row.*")
    duplicate_ids = decisions.where("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_rows
    duplicates_by_id = join_lookup(rows, duplicate_ids, ["doc_id"], "semi").groupBy(
        "doc_id"
    )
    deduplicated = duplicates_by_id.agg(
        max_by("row", xxhash64(sanitize_text("row.text"))).alias("row")
    )
    return unaffected_rows.union(deduplicated.select("row.*"))


def _compute_signatures(texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Compute each id's shingle count, set digest and ``halves`` (one hash per minhash collection)."""
    shape = (settings.collections, settings.hashes_per_collection)
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            1 << 64, size=np.prod(shape), dtype=np.uint64
        )
        | 1
    )

    def hash_batches(batches):
        for batch in batches:
            sizes = []
            digests = []
            signatures = np.zeros((len(batch), len(multipliers)), np.uint64)
            for row, shingles in enumerate(
                shingle_sets(batch["text"], settings.shingle_words)
            ):
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles))
                if len(shingles):
                    signatures[row] = minhashes(shingles, multipliers)
            half_keys = (
                splitmix64(signatures).reshape(-1, *shape).sum(axis=2).view(np.int64)
            )
            half_keys = to_list_array(
                half_keys.ravel(), np.arange(len(batch) + 1) * settings.collections
            )
            columns = {"n_shingles": sizes, "set_digest": digests, "halves": half_keys}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"]} | columns
            )

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, set_digest binary, halves array<bigint>"
    representative = F.max(
        struct("text_hash", "n_shingles", "set_digest", "halves")
    ).alias("standing")
    by_id = (
        texts.mapInArrow(hash_batches, schema)
        .groupBy("doc_id")
        .agg(representative, F.count("*").alias("n_rows"))
    )
    return by_id.select("doc_id", "n_rows", "standing.*")


def _find_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with two or more shared half keys, listed in ``seats`` as (position, half, leader)."""
    half_keys = nodes.selectExpr(
        "node",
        "text_hash",
        "n_shingles",
        "n_rows",
        "posexplode(halves) AS (position, half)",
    )
    key_stats = half_keys.groupBy("half").agg(
        F.min("node").alias("leader"), F.count("*").alias("count")
    )
    shared = join_lookup(
        half_keys, staged(key_stats.where("count > 1").drop("count")), ["half"]
    )
    memberships = expr("collect_list(struct(position, half, leader)) AS seats")
    return (
        shared.groupBy("node", "text_hash", "n_shingles", "n_rows")
        .agg(memberships)
        .where("size(seats) > 1")
    )


def _build_candidate_sets(
    texts: DataFrame, candidates: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Build shingle sets and sketches for candidate nodes only, since the sets are larger than their texts."""

    def build_sets_and_sketches(batches):
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
                sets = list(shingle_sets(batch["text"][rows], settings.shingle_words))
                shingles = [s.tobytes() for s in sets]
                sketches = [parity_sketch(s).tobytes() for s in sets]
                yield pa.record_batch(
                    {
                        "node": batch["doc_id"][rows],
                        "shingles": shingles,
                        "sketch": sketches,
                    }
                )

    matched = join_lookup(
        texts,
        candidates.selectExpr("node AS doc_id", "text_hash"),
        ["doc_id", "text_hash"],
        "semi",
    )
    sets = matched.mapInArrow(
        build_sets_and_sketches, "node bigint, shingles binary, sketch binary"
    )
    return (
        sets
        if candidates.where("n_rows > 1").isEmpty()
        else sets.dropDuplicates(["node"])
    )


def _compute_components(
    texts: DataFrame, nodes: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` with a verified edge."""
    candidates = staged(_find_shared_half_keys(nodes))
    sets = staged(_build_candidate_sets(texts, candidates, settings))
    memberships = candidates.select("node", "n_shingles", inline("seats"))

    leaders = (
        memberships.where("node != leader")
        .repartition("node")
        .groupBy("node", "leader")
        .count()
        .where("count > 1")
    )
    leaders = leaders.withColumn(
        "place",
        row_number().over(Window.partitionBy("node").orderBy(desc("count"), "leader")),
    )
    leader_pairs = staged(
        leaders.where(col("place") <= _LEADERS_TRIED).selectExpr(
            "node AS a", "leader AS b"
        )
    )
    labels = connected_components(_verify_pairs(leader_pairs, sets, settings))

    summaries = sets.select("node", "sketch").join(
        nodes.select("node", "halves"), "node"
    )
    # Verify each node's most likely matches first. Later rounds check the rest, unless their components have merged.
    for n_partners in (2 * 16**iteration for iteration in count()):
        bucketed = _assign_buckets(memberships, labels, nodes, sets, settings).join(
            summaries, "node"
        )
        candidate_pairs = staged(_proposals(bucketed, n_partners, settings))
        if candidate_pairs.isEmpty():
            break
        edges = _verify_pairs(candidate_pairs.select("a", "b"), sets, settings)
        labels = connected_components(edges.union(labels))
        pending_keys = candidate_pairs.where("has_more").select("half")
        if pending_keys.isEmpty():
            break
        memberships = staged(
            join_lookup(memberships, pending_keys.distinct(), ["half"], "semi")
        )
    return labels


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the pairs (a, b) whose exact Jaccard similarity meets the threshold. Join key ``b`` may be skewed."""

    def filter_by_jaccard(batches):
        for batch in batches:
            is_similar = []
            for set_a, set_b in zip(batch["set_a"], batch["set_b"], strict=True):
                a = np.frombuffer(set_a.as_buffer(), np.uint64)
                b = np.frombuffer(set_b.as_buffer(), np.uint64)
                n_shared = intersection_size(a, b)
                is_similar.append(
                    100 * n_shared
                    >= settings.min_percent * (len(a) + len(b) - n_shared)
                )
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    def get_sets(side: str) -> DataFrame:
        return join_lookup(
            sets.selectExpr(f"node AS {side}", f"shingles AS set_{side}"),
            pairs.select(side),
            [side],
            "semi",
        )

    return (
        salted_join(pairs, get_sets("b"), ["b"], "inner")
        .join(get_sets("a"), "a")
        .mapInArrow(filter_by_jaccard, pairs.schema)
    )


def _assign_buckets(
    memberships: DataFrame,
    labels: DataFrame,
    nodes: DataFrame,
    sets: DataFrame,
    settings: MinHashConfig,
) -> DataFrame:
    """Return the members of each multi-component ``bucket``, keyed by half key, or by full key if that is skewed.

    ``position`` and ``second`` identify the collections that the members match on; they are equal for a half key.
    """
    members = (
        memberships.drop("leader")
        .join(labels, "node", "left")
        .withColumn("component", nvl("component", "node"))
    )

    def split_by_skew(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        bucketed = _with_block_counts(
            staged(df).selectExpr("*", "half AS bucket", "position AS second"), settings
        )
        return bucketed.where("outer_blocks = 1"), bucketed.where(
            "outer_blocks > 1"
        ).select(*members.columns)

    unskewed, skewed = split_by_skew(members)
    if skewed.isEmpty():
        return unskewed
    unskewed_after_pruning, skewed = split_by_skew(
        join_lookup(
            skewed,
            staged(_find_isolated_components(skewed, sets, settings)),
            ["component"],
            "anti",
        )
    )
    keys = skewed.join(nodes.select("node", "halves"), "node").selectExpr(
        "*", "posexplode(halves) AS (second, other)"
    )
    keys = keys.where("second > position").selectExpr(
        *members.columns, "xxhash64(half, other) AS bucket", "second"
    )
    return unskewed.unionByName(unskewed_after_pruning).unionByName(
        _with_block_counts(staged(keys), settings)
    )


def _find_isolated_components(
    members: DataFrame, sets: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return each ``component`` whose members all share too many exclusive shingles to match another component."""

    def explode_shingles(batches):
        for batch in batches:
            data, offsets = get_bytes_and_offsets(batch["shingles"])
            components = np.repeat(batch["component"].to_numpy(), np.diff(offsets) // 8)
            yield pa.record_batch(
                {"component": components, "shingle": data.view(np.int64)}
            )

    nodes = members.select("node", "component", "n_shingles").distinct()
    shingles = nodes.join(sets.drop("sketch"), "node").mapInArrow(
        explode_shingles, "component bigint, shingle bigint"
    )
    shingles = shingles.groupBy("shingle").agg(
        F.min("component").alias("component"),
        F.max("component").alias("last"),
        F.count("*").alias("n_nodes"),
    )
    exclusive_counts = (
        shingles.where("component = last")
        .groupBy("component", "n_nodes")
        .agg(F.count("*").alias("n_private"))
    )
    sizes = nodes.groupBy("component").agg(
        F.count("*").alias("n_nodes"), F.max("n_shingles").alias("largest")
    )
    is_isolated = 100 * col("n_private") > (100 - settings.min_percent) * col("largest")
    return (
        sizes.join(exclusive_counts, ["component", "n_nodes"])
        .where(is_isolated)
        .select("component")
    )


def _with_block_counts(members: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return the members of multi-component buckets, joined with the counts from ``compute_block_counts``."""
    weight = col("n_shingles") + _MEMBER_WEIGHT
    buckets = compute_block_counts(
        members, "component", weight, settings.block_members * _MEMBER_WEIGHT
    )
    return join_lookup(members, staged(buckets.where("outer_blocks > 0")), ["bucket"])


def _proposals(
    placed: DataFrame, n_partners: int, settings: MinHashConfig
) -> DataFrame:
    """Generate cross-component candidate pairs (half, a, b) that pass the sketch filter."""
    tiled = replicate_to_tiles(placed, "component").selectExpr(
        "struct(bucket, half, position, second, low, high) AS tile",
        *("block", "node", "component", "n_shingles", "halves", "sketch"),
    )

    def generate_pairs(tile: pa.Table) -> pa.Table:
        pairs = _search_tile(tile, n_partners, settings.min_percent)
        a, b, has_more = np.array(list(pairs), np.int64).reshape(-1, 3).T
        return pa.table(
            {
                "half": pa.repeat(tile["tile"][0]["half"], len(a)),
                "a": a,
                "b": b,
                "has_more": has_more > 0,
            }
        )

    return tiled.groupBy("tile").applyInArrow(
        generate_pairs, "half bigint, a bigint, b bigint, has_more boolean"
    )


def _search_tile(
    tile: pa.Table, n_partners: int, min_percent: int
) -> Iterator[tuple[int, int, bool]]:
    """Yield (node, match, has_more) for each low-block node's top ``n_partners`` candidates in the high block."""
    key = tile["tile"][0].as_py()
    nodes, components, sizes, blocks = (
        tile[name].to_numpy() for name in ("node", "component", "n_shingles", "block")
    )
    low = np.flatnonzero(blocks == key["low"])
    high = np.flatnonzero(blocks == key["high"])
    half_keys = pc.list_flatten(tile["halves"]).to_numpy().reshape(len(tile), -1).T

    # To avoid duplicates, a pair is a candidate only in the table of its first two matching collections.
    key_matches = half_keys[:, low, None] == half_keys[:, None, high]
    key_matches[key["position"]] = False
    is_candidate = key_matches[key["second"] :].any(axis=0) & ~key_matches[
        : key["second"]
    ].any(axis=0)
    # Largest symmetric difference at which sets of these sizes still meet the similarity threshold.
    max_diff = (
        (100 - min_percent) * (sizes[low, None] + sizes[high]) // (100 + min_percent)
    )
    is_candidate &= (components[low, None] != components[high]) & (
        abs(sizes[low, None] - sizes[high]) <= max_diff
    )
    if not is_candidate.any():
        return

    sketches = Sketches(tile["sketch"].to_pylist())
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = high[is_candidate[row]]
        excess = (
            sketches.differences(low[row], candidates)
            - max_diff[row, is_candidate[row]]
        )
        matches = nodes[
            candidates[
                np.lexsort((nodes[candidates], excess))[: np.count_nonzero(excess <= 0)]
            ]
        ]
        yield from (
            (nodes[low[row]], match, len(matches) > n_partners)
            for match in matches[:n_partners]
        )
