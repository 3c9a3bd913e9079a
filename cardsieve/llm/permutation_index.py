"""Approximate nearest neighbour search using a permutation index (Amato and Savino, 2008).

Nearby vectors rank a set of pivots in a similar order. Each vector is added to the posting lists of its nearest
pivots, along with each pivot's rank. A query reads the posting lists of its own nearest pivots, ranks the
vectors by Spearman's footrule, and computes exact distances in that order.

In high dimensions, the pivot order captures a vector's direction from the centre but says little about its
radius, and vectors near the centre are close to everything. Vectors are therefore ranked within shells of
similar radius, and the shells are interleaved round-robin.

The index is hash-partitioned by id into shards of bounded size, so dense clusters and popular pivots do not
cause task skew. Queries are sent to the shards in blocks. Blocks are grouped into lanes, and each lane shares
one replica of a shard.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardsieve.defaults import SEED
from cardsieve.functions.shipping import register_module_by_value
from cardsieve.llm.batches import to_list_array, lengths_to_offsets
from cardsieve.llm.vectors import to_matrix, filter_valid_vectors
from cardsieve.runtime import settings
from cardsieve.runtime.session import configured
from cardsieve.runtime.workspace import staged

register_module_by_value(__name__)

_SHARD = (
    "shard bigint, vec_ids array<bigint>, vectors array<array<{}>>, "
    "posted_rows array<array<int>>, posted_places array<array<smallint>>"
)
# Spark decodes up to 4,096 rows of a Parquet row group at once, and each shard is a row of several megabytes.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    # Vector components rarely repeat, so each row group would otherwise build a dictionary only to discard it.
    "parquet.enable.dictionary#vectors.list.element.list.element": "false",
}
_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_BLOCK_QUERIES = 256
_BLOCKS_PER_LANE = 64
# A task holds a whole lane in memory, so high-dimensional vectors get fewer blocks per lane: 64 MB as float64.
_VALUES_PER_LANE = 1 << 23
_SHELLS_PER_DOUBLING = 6
# Number of vectors per batch when ranking pivots, which keeps the intermediate arrays small.
_RANKED_AT_ONCE = 128


@dataclass(frozen=True)
class Pivots:
    """The pivot matrix (one pivot per row), its centre, and the number of nearest pivots stored per vector."""

    points: np.ndarray
    centre: np.ndarray
    prefix: int

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's nearest pivot indices, nearest first, in a narrow integer dtype for fast sorting."""
        points = self.points - self.centre
        squared_norms = np.square(points).sum(axis=1)
        products = 2 * (vectors - self.centre) @ points.T
        nearest = np.empty((len(vectors), self.prefix), np.min_scalar_type(len(points)))
        for start in range(0, len(vectors), _RANKED_AT_ONCE):
            rows = slice(start, start + _RANKED_AT_ONCE)
            distance_scores = squared_norms - products[rows]
            top_pivots = np.argpartition(distance_scores, self.prefix - 1, axis=1)[
                :, : self.prefix
            ]
            order = np.argsort(
                np.take_along_axis(distance_scores, top_pivots, 1), kind="stable"
            )
            nearest[rows] = np.take_along_axis(top_pivots, order, 1)
        return nearest

    def shells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's shell id, a log-scale bucket of its distance from the centre."""
        radii = np.maximum(
            np.linalg.norm(vectors - self.centre, axis=1), np.finfo(float).tiny
        )
        return np.rint(_SHELLS_PER_DOUBLING * np.log2(radii)).astype(np.int16)


@dataclass(frozen=True)
class PermutationIndex:
    """A materialized index with one row per shard: its vectors sorted by id, and one posting list per pivot."""

    pivots: Pivots
    shards: DataFrame
    n_shards: int


def build_index(
    embeddings: DataFrame,
    n_pivots: int = 768,
    prefix: int = 96,
    sample_rows: int = 4096,
    shard_rows: int = 4096,
    seed: int = SEED,
) -> PermutationIndex:
    """Index the vectors in ``embeddings`` (vec_id, embedding) that pass ``filter_valid_vectors``.

    Selects ``n_pivots`` pivots by farthest-first traversal of ``sample_rows`` sampled vectors. Each vector is
    indexed under its ``prefix`` nearest pivots, in a shard of about ``shard_rows`` vectors.
    """
    vectors = filter_valid_vectors(embeddings)
    sample = vectors.sample(sample_rows, seed)
    points = (
        _select_farthest_first(to_matrix(sample), n_pivots)
        if len(sample)
        else np.empty((0, 0))
    )
    pivots = Pivots(
        points,
        np.median(points, axis=0) if len(points) else np.empty(0),
        min(prefix, len(points)),
    )

    def build_inverted_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        pivot_ids = pivots.nearest(to_matrix(shard["vector"])).ravel()
        rows, ranks = np.divmod(np.argsort(pivot_ids, kind="stable"), pivots.prefix)
        offsets = lengths_to_offsets(np.bincount(pivot_ids, minlength=len(points)))
        columns = {
            "vec_ids": shard["vec_id"].combine_chunks(),
            "vectors": shard["vector"].combine_chunks(),
            "posted_rows": to_list_array(rows.astype(np.int32), offsets),
            "posted_places": to_list_array(ranks.astype(np.int16), offsets),
        }
        shard_row = {
            name: to_list_array(values, [0, len(values)])
            for name, values in columns.items()
        }
        return pa.table({"shard": shard["shard"][:1]} | shard_row)

    n_shards = max(1, -(-vectors.count // shard_rows))
    sharded = vectors.rows.withColumn("shard", pmod(xxhash64("vec_id"), lit(n_shards)))
    schema = _SHARD.format(
        vectors.rows.schema["vector"].dataType.elementType.simpleString()
    )
    with configured(embeddings.sparkSession, _SMALL_ROW_GROUPS):
        shards = staged(
            sharded.groupBy("shard").applyInArrow(build_inverted_index, schema)
        )
    return PermutationIndex(pivots, shards, n_shards)


def search(
    index: PermutationIndex, queries: DataFrame, k: int = 10, initial_depth: int = 128
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each valid row of ``queries`` (vec_id, embedding).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the Euclidean distance ``score``, in double precision.
    Ties are broken by the smaller id, and the vector with the query's own id is excluded.

    In each shard, the top ``initial_depth`` candidates by footrule are reranked by exact distance. The depth
    doubles until the shard's top ``k`` stops changing or the whole shard has been scanned.
    """
    pivots = index.pivots

    def rank_by_footrule(
        shard: pa.StructScalar, vectors: np.ndarray, query_vectors: np.ndarray
    ):
        # A pivot missing from a prefix is ranked just past its end. Disjoint prefixes are then equally far
        # apart, and each shared pivot reduces the footrule by 2 * (prefix length - the larger of its ranks).
        max_footrule = pivots.prefix * (pivots.prefix + 1)
        # Narrow integers sort in linear time. Create them in the task, as ``at`` is slow on an unpickled dtype.
        weights = np.arange(2 * pivots.prefix, 0, -2).astype(
            np.min_scalar_type(max_footrule)
        )
        sizes = shard["posted_rows"].values.value_lengths().to_numpy()
        rows, ranks = (
            shard[name].values.flatten().to_numpy()
            for name in ("posted_rows", "posted_places")
        )
        rows_by_pivot, weights_by_pivot = (
            np.split(arr, np.cumsum(sizes)[:-1])
            for arr in (rows.astype(np.intp), weights[ranks])
        )
        shells = pivots.shells(vectors)
        rank_in_shell = np.arange(len(shells)) - np.searchsorted(
            np.sort(shells), np.sort(shells)
        )
        round_robin_order = np.argsort(rank_in_shell, kind="stable")
        depth = max(initial_depth, np.count_nonzero(rank_in_shell < k))
        for nearest in pivots.nearest(query_vectors).tolist():
            reductions = np.minimum(
                np.concatenate([weights_by_pivot[pivot] for pivot in nearest]),
                weights.repeat(sizes[nearest]),
            )
            footrule = np.full(len(vectors), max_footrule, weights.dtype)
            np.subtract.at(
                footrule,
                np.concatenate([rows_by_pivot[pivot] for pivot in nearest]),
                reductions,
            )
            yield np.lexsort((footrule, shells))[round_robin_order], depth

    return _nearest(index, queries, k, rank_by_footrule)


def measure_recall(index: PermutationIndex, queries: DataFrame, k: int = 10) -> float:
    """Return the recall@k of ``search`` against a brute-force scan of all shards, or 1 if there are no neighbours."""

    def select_all_candidates(
        shard: pa.StructScalar, vectors: np.ndarray, query_vectors: np.ndarray
    ):
        return [(np.arange(len(vectors)), len(vectors))] * len(query_vectors)

    retrieved = search(index, queries, k).select(
        "query_id", "vec_id", lit(1.0).alias("found")
    )
    comparison = _nearest(index, queries, k, select_all_candidates).join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return comparison.selectExpr("nvl(avg(nvl(found, 0D)), 1D)").first()[0]


def _select_farthest_first(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select distinct pivots that are well spread out even when most of the sample lies in one cluster."""
    pivots = []
    min_distances = np.full(len(sample), np.inf)
    squared_norms = np.square(sample).sum(axis=1)
    while len(pivots) < n_pivots and min_distances.max() > 0:
        pivot = sample[min_distances.argmax()]
        pivots.append(pivot)
        # Prune most points with a dot-product lower bound that leaves a wide margin for rounding error.
        # Compute exact distances for the rest, including those whose bound overflowed.
        scale = squared_norms + pivot @ pivot
        lower_bounds = (
            scale - 2 * (sample @ pivot) - (1e-9 * scale + np.finfo(float).tiny)
        )
        rows = np.flatnonzero(~(lower_bounds >= min_distances))
        min_distances[rows] = np.minimum(
            min_distances[rows], _squared_distances(sample, rows, pivot)
        )
    return np.array(pivots)


def _nearest(
    index: PermutationIndex, queries: DataFrame, k: int, candidate_fn: Callable
) -> DataFrame:
    """Return each query's top ``k`` across all shards. ``candidate_fn`` gives its scan order and initial depth."""
    valid_queries = filter_valid_vectors(queries, index.pivots.points.shape[1])
    n_blocks = max(1, -(-valid_queries.count // _BLOCK_QUERIES))
    blocks = valid_queries.rows.groupBy(
        pmod(xxhash64("vec_id"), lit(n_blocks)).alias("block")
    )
    # Replicate each shard across enough lanes to bound the number of query blocks per replica.
    blocks_per_lane = min(
        _BLOCKS_PER_LANE,
        -(-_VALUES_PER_LANE // (_BLOCK_QUERIES * max(1, valid_queries.dimension))),
    )
    blocks = blocks.agg(
        collect_list(struct("vec_id", "vector")).alias("queries")
    ).selectExpr(
        "queries",
        f"block DIV {blocks_per_lane} AS lane",
        f"explode(sequence(0L, {index.n_shards - 1})) AS shard",
    )
    shards = index.shards.selectExpr(
        "*", f"explode(sequence(0L, {(n_blocks - 1) // blocks_per_lane})) AS lane"
    )
    n_partitions = min(
        settings.shuffle_partitions(queries.sparkSession), index.n_shards * n_blocks
    )
    lanes, replicas = (
        df.repartition(n_partitions, "shard", "lane").groupBy("shard", "lane")
        for df in (blocks, shards)
    )

    def search_shard(
        shard: pa.StructScalar, query_blocks: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        ids = shard["vec_ids"].values.to_numpy()
        vectors = to_matrix(shard["vectors"].values)
        for block in query_blocks["queries"]:
            query_ids, query_vectors = block.values.flatten()
            query_vectors = to_matrix(query_vectors)
            results = []
            rankings = candidate_fn(shard, vectors, query_vectors)
            for query_id, point, (order, depth) in zip(
                query_ids.to_numpy(), query_vectors, rankings, strict=True
            ):
                rows, scores = _rerank_candidates(
                    vectors, point, order[ids[order] != query_id], depth, k
                )
                results.append((np.full(len(rows), query_id), ids[rows], scores))
            yield pa.record_batch(list(map(np.concatenate, zip(*results))), _FOUND)

    def search_cogroup(query_blocks: pa.Table, replica: pa.Table) -> pa.Table:
        # A shard that was assigned no vectors has no replica.
        return pa.Table.from_batches(
            (
                search_shard(replica.to_struct_array()[0], query_blocks)
                if len(replica)
                else []
            ),
            _FOUND,
        )

    neighbours = lanes.cogroup(replicas).applyInArrow(
        search_cogroup, from_arrow_schema(_FOUND)
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _rerank_candidates(
    vectors: np.ndarray, point: np.ndarray, order: np.ndarray, depth: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest ``k`` rows and their distances, scanning ``order`` until a round leaves them unchanged."""
    rows = order[:0]
    distances = np.empty(0)
    n_scanned = 0
    while True:
        batch_rows = order[n_scanned:depth]
        batch_distances = np.sqrt(_squared_distances(vectors, batch_rows, point))
        mask = batch_distances <= (
            distances.max(initial=0) if len(rows) == k else np.inf
        )
        n_previous = len(rows)
        rows = np.concatenate([rows, batch_rows[mask]])
        distances = np.concatenate([distances, batch_distances[mask]])
        top_k = np.lexsort((rows, distances))[:k]
        rows, distances = rows[top_k], distances[top_k]
        if depth >= len(order) or top_k.max() < n_previous:
            return rows, distances
        n_scanned, depth = depth, 2 * depth


def _squared_distances(
    vectors: np.ndarray, rows: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Compute squared Euclidean distances from the given ``rows`` to ``point``, copying those rows only once."""
    deltas = vectors.take(rows, axis=0)
    deltas -= point
    return np.square(deltas, out=deltas).sum(axis=1)
