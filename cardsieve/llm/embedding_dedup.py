"""Near-duplicate detection for embeddings using a forest of random-projection spill trees (Liu et al., 2004).

Each tree node splits its vectors with a random hyperplane, and vectors close to the plane spill into both
children. Vectors that share a leaf are compared exactly. A node's hyperplane is derived from the seed and
the node's path, so any task can traverse the forest without storing it.

Pairs are never shuffled. Each pair is counted in the first leaf it shares, and a leaf emits only each vector's
edge count and one edge that preserves connectivity. Oversized leaves are split into tiles.

Hyperplanes cannot split a very large cluster of near-duplicates. However, all vectors within half the threshold angle
of a centre form a clique, so its internal edges are counted directly and only its external edges are searched.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, struct, xxhash64

from cardsieve.defaults import SEED
from cardsieve.errors import ConfigurationError
from cardsieve.functions.shipping import register_module_by_value
from cardsieve.llm.batches import to_list_array, lengths_to_offsets, splitmix64
from cardsieve.llm.components import connected_components, min_reachable_nodes
from cardsieve.llm.tiles import compute_block_counts, replicate_to_tiles
from cardsieve.llm.vectors import Vectors, to_unit_vectors, filter_valid_vectors
from cardsieve.runtime import settings
from cardsieve.runtime.joins import join_lookup
from cardsieve.runtime.workspace import staged

register_module_by_value(__name__)

_N_PLANES = 4096
_DESCENDING_ROWS = 2048
_ROUNDING = 1e-9
# A leaf id is the tree index followed by this many bits of the leaf's path hash.
_PATH_BITS = 44


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for the spill tree forest.

    Tree depth targets about ``leaf_rows`` vectors per leaf, given that a ``spill`` fraction of each node's vectors
    goes to both children. The number of trees is chosen so that a pair exactly at the threshold shares no leaf with
    probability ``miss``, which drops steeply for more similar pairs. A sample of ``sample_rows`` vectors is used to
    estimate anisotropy and find cliques too large for a leaf. Both are only performance optimizations.
    """

    leaf_rows: int = 1024
    spill: float = 0.1
    miss: float = 1e-4
    sample_rows: int = 4096
    seed: int = SEED

    @property
    def block_rows(self) -> int:
        """The row count threshold for an oversized leaf."""
        return 2 * self.leaf_rows

    @property
    def margin(self) -> float:
        """The absolute projection below which a vector spills. Projections of unit vectors are standard normal."""
        return NormalDist().inv_cdf((1 + self.spill) / 2)

    def depth(self, n_rows: int, threshold: float, baseline_cosine: float = 0.0) -> int:
        """Choose the tree depth, given that unrelated vectors have a similarity of about ``baseline_cosine``.

        Hyperplanes split anisotropic vectors unevenly, so depth increases while the savings from smaller leaves
        outweigh the cost of extra trees. Shuffling a vector is assumed to cost as much as comparing it with one block.
        """
        balanced_depth = math.ceil(
            math.log(max(n_rows / self.leaf_rows, 1), 2 / (1 + self.spill))
        )
        collision_prob = (
            1 - (1 - self.spill) * math.acos(min(max(baseline_cosine, 0), 1)) / math.pi
        )

        def estimate_cost(depth: int) -> float:
            replication_factor = (
                self.n_trees(depth, threshold) * (1 + self.spill) ** depth
            )
            return replication_factor * (
                self.block_rows + max(n_rows * collision_prob**depth, self.leaf_rows)
            )

        return min(range(balanced_depth, 2 * balanced_depth + 1), key=estimate_cost)

    def n_trees(self, depth: int, threshold: float) -> int:
        """Return the number of trees of this depth needed to meet the ``miss`` rate for a pair at ``threshold``."""
        if depth == 0 or threshold == 1:
            return 1
        # A hyperplane separates two vectors if one projection is above +margin and the other is below -margin.
        normal = NormalDist()
        step = 0.001
        residual_std = math.sqrt(1 - threshold**2)
        projections = np.arange(self.margin, 8, step).tolist()
        split_prob = (
            2
            * step
            * sum(
                normal.pdf(x)
                * normal.cdf(-(self.margin + threshold * x) / residual_std)
                for x in projections
            )
        )
        return math.ceil(
            math.log(self.miss, max(1 - (1 - split_prob) ** depth, self.miss))
        )


class _SpillForest:
    """A spill tree forest sized for a given dataset."""

    def __init__(
        self,
        forest: ForestConfig,
        vectors: Vectors,
        sample: np.ndarray,
        threshold: float,
    ) -> None:
        self.seed = forest.seed
        self.margin = forest.margin
        self.dimension = vectors.dimension
        # Use the median so that a large cluster of near-duplicates is not mistaken for anisotropy.
        baseline_cosine = (
            np.median(np.sum(sample[1:] * sample[:-1], axis=1))
            if len(sample) > 1
            else 0.0
        )
        self.depth = forest.depth(vectors.count, threshold, baseline_cosine)
        self.count = forest.n_trees(self.depth, threshold)

    @cached_property
    def planes(self) -> np.ndarray:
        """The shared pool of hyperplane normals from which each tree node selects one."""
        return np.random.default_rng(self.seed).standard_normal(
            (_N_PLANES, self.dimension)
        )

    def descend(
        self, points: np.ndarray, tree_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route ``points`` through one tree and return parallel arrays of row indices and the leaf ids they reach."""
        row_idx = np.arange(len(points))
        path_hashes = splitmix64(np.full(len(points), tree_idx, np.uint64))
        for _ in range(self.depth):
            projections = np.einsum(
                "ij,ij->i", points[row_idx], self.planes[path_hashes % _N_PLANES]
            )
            left = projections <= self.margin
            right = projections > -self.margin
            row_idx = np.concatenate([row_idx[left], row_idx[right]])
            path_hashes = splitmix64(
                np.concatenate([path_hashes[left], ~path_hashes[right]])
            )
        return row_idx, (tree_idx << _PATH_BITS | path_hashes >> 64 - _PATH_BITS).view(
            np.int64
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return one row per ``vec_id`` in ``embeddings``, with ``n_links``, ``component_id`` and ``kept``.

    Vectors share an edge if their double-precision cosine similarity is at least ``threshold``. Each connected
    component is identified by its smallest id, and that vector is kept. Vectors dropped by ``filter_valid_vectors``
    have no edges. Rows with the same id count as one vector, and rows with a null id are dropped.
    """
    if not 0 < threshold <= 1:
        raise ConfigurationError(
            f"The cosine threshold must be above 0 and at most 1, not {threshold}"
        )
    vectors = filter_valid_vectors(embeddings)
    digest = struct(
        xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    )
    hashed_df = vectors.rows.withColumn("digest", digest)
    dedup_aggs = (
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    sample = _sample_unit_vectors(vectors, forest)
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING
    trees = _SpillForest(forest, vectors, sample, threshold)
    centres = _find_clique_centres(
        sample, vectors.count, half_angle_cosine, forest.block_rows
    )
    nodes = staged(
        _with_leaves(
            hashed_df.groupBy("digest").agg(*dedup_aggs),
            trees,
            centres,
            half_angle_cosine,
        )
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, trees, threshold)

    tiles_df = _tiles(nodes, forest.block_rows).repartition(
        settings.shuffle_partitions(hashed_df.sparkSession), "tile"
    )
    tile_matches_df = tiles_df.groupBy("tile").applyInArrow(
        compare, "node bigint, n_links bigint, root bigint"
    )
    matches_df = staged(tile_matches_df.union(_count_clique_edges(nodes)))
    components_df = connected_components(
        matches_df.selectExpr("node AS a", "root AS b")
    )
    degrees_df = (
        matches_df.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components_df, "node")
    )

    groups_df = nodes.select("digest", "node", "copies").join(
        degrees_df, "node", "left"
    )
    groups_df = groups_df.selectExpr(
        "digest",
        "nvl(n_links, 0) + copies - 1 AS n_links",
        "nvl(component, node) AS component",
    )
    duplicates_df = join_lookup(
        hashed_df.select("vec_id", "digest"),
        staged(groups_df.where("n_links > 0")),
        ["digest"],
    )
    ids_df = embeddings.select(col("vec_id").cast("bigint")).dropna().distinct()
    return ids_df.join(duplicates_df, "vec_id", "left").selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component, vec_id) AS component_id",
        "vec_id = nvl(component, vec_id) AS kept",
    )


def _sample_unit_vectors(vectors: Vectors, forest: ForestConfig) -> np.ndarray:
    """Sample unit vectors in random order. The sample is empty if the dataset fits in one block."""
    if vectors.count <= forest.block_rows:
        return np.empty((0, vectors.dimension))
    return to_unit_vectors(vectors.sample(forest.sample_rows, forest.seed))


def _find_clique_centres(
    sample: np.ndarray, n_rows: int, least_cosine: float, block_rows: int
) -> np.ndarray:
    """Find the centres of clusters too large for a leaf, estimated from a sample of the ``n_rows`` vectors."""
    centres = [sample[:0]]
    unassigned = np.ones(len(sample), bool)
    for point in sample:
        is_neighbour = unassigned & (sample @ point >= least_cosine)
        if np.count_nonzero(is_neighbour) >= max(2, block_rows * len(sample) / n_rows):
            vector_sum = sample[is_neighbour].sum(axis=0)
            centres.append(vector_sum / np.linalg.norm(vector_sum))
            unassigned &= ~is_neighbour & (sample @ centres[-1] < least_cosine)
    return np.vstack(centres)


def _with_leaves(
    nodes: DataFrame, trees: _SpillForest, centres: np.ndarray, least_cosine: float
) -> DataFrame:
    """Add each vector's ``leaves`` across all trees, and its ``clique`` if it belongs to one."""

    def assign_leaves_and_cliques(batches):
        for batch in batches:
            for chunk in (
                batch.slice(start, _DESCENDING_ROWS)
                for start in range(0, len(batch), _DESCENDING_ROWS)
            ):
                points = to_unit_vectors(chunk["vector"])
                row_idx, leaf_ids = map(
                    np.concatenate,
                    zip(
                        *(
                            trees.descend(points, tree_idx)
                            for tree_idx in range(trees.count)
                        )
                    ),
                )
                chunk = chunk.append_column(
                    "leaves",
                    to_list_array(
                        leaf_ids[np.argsort(row_idx)],
                        lengths_to_offsets(np.bincount(row_idx)),
                    ),
                )
                clique_ids = np.column_stack(
                    [np.full(len(points), least_cosine), points @ centres.T]
                ).argmax(axis=1)
                yield chunk.append_column(
                    "clique", pa.array(clique_ids, mask=clique_ids == 0)
                )

    return nodes.mapInArrow(
        assign_leaves_and_cliques,
        f"{nodes.schema.toDDL()}, leaves array<bigint>, clique bigint",
    )


def _count_clique_edges(nodes: DataFrame) -> DataFrame:
    """Return each clique member's intra-clique edge count and the smallest node id in its clique."""
    members_df = nodes.where("clique IS NOT NULL").select("node", "copies", "clique")
    cliques_df = members_df.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    # Safe to broadcast: the number of cliques is bounded by the sample size.
    return members_df.join(broadcast(cliques_df), "clique").selectExpr(
        "node", "size - copies AS n_links", "root"
    )


def _tiles(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to its tiles in every leaf it reaches, tagged with ``tile`` and ``block``."""
    members_df = nodes.selectExpr("*", "explode(leaves) AS bucket")
    unsplit_defaults = {"outer_blocks": 1, "core_blocks": 0}
    split_leaves_df = compute_block_counts(
        members_df, "clique", lit(1), block_rows
    ).where("outer_blocks > 1 OR core_blocks > 0")
    return replicate_to_tiles(
        join_lookup(members_df, staged(split_leaves_df), ["bucket"], "left").fillna(
            unsplit_defaults
        ),
        "clique",
    ).selectExpr(
        "struct(bucket AS leaf, low, high) AS tile",
        "block",
        "node",
        "copies",
        "clique",
        "vector",
    )


def _compare_tile(tile: pa.Table, trees: _SpillForest, threshold: float) -> pa.Table:
    """Return the edge count and smallest reachable node for each vector with edges attributed to this tile."""
    tile, tile_key = tile.sort_by("node"), tile["tile"][0].as_py()
    node_ids, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low_idx = np.flatnonzero(blocks == tile_key["low"])
    high_idx = np.flatnonzero(blocks == tile_key["high"])
    points = to_unit_vectors(tile["vector"])
    clique_ids = tile["clique"].fill_null(0).to_numpy()
    adjacency = points[low_idx] @ points[high_idx].T >= threshold
    if clique_ids.any():
        adjacency &= (clique_ids[low_idx, None] != clique_ids[high_idx]) | (
            clique_ids[high_idx] == 0
        )
    if tile_key["low"] == tile_key["high"]:
        adjacency = np.triu(adjacency, 1)

    # Drop pairs counted in an earlier leaf. Only vectors with remaining edges traverse the earlier trees again.
    for tree_idx in range((tile_key["leaf"] >> _PATH_BITS) + 1):
        low_mask = adjacency.any(axis=1)
        high_mask = adjacency.any(axis=0)
        low_idx = low_idx[low_mask]
        high_idx = high_idx[high_mask]
        adjacency = adjacency[low_mask][:, high_mask]
        if not adjacency.size:
            break
        adjacency &= ~_share_earlier_leaf(
            tile_key["leaf"],
            trees.descend(points[low_idx], tree_idx),
            trees.descend(points[high_idx], tree_idx),
        )

    src, dst = np.nonzero(adjacency)
    src, dst = low_idx[src], high_idx[dst]
    degrees = (
        np.bincount(src, copies[dst], len(node_ids))
        + np.bincount(dst, copies[src], len(node_ids))
    ).astype(np.int64)
    result = pa.table(
        {
            "node": node_ids,
            "n_links": degrees,
            "root": node_ids[min_reachable_nodes(len(node_ids), src, dst)],
        }
    )
    return result.filter(pa.array(degrees > 0))


def _share_earlier_leaf(
    leaf_id: int,
    first: tuple[np.ndarray, np.ndarray],
    second: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Return a boolean matrix of the point pairs from two traversals that share a leaf with id below ``leaf_id``."""
    (row_idx, row_leaves), (col_idx, col_leaves) = first, second
    unique_leaves, leaf_idx = np.unique(
        np.concatenate([row_leaves, col_leaves]), return_inverse=True
    )
    membership = np.zeros((len(unique_leaves), col_idx.max() + 1), bool)
    membership[leaf_idx[len(row_idx) :], col_idx] = col_leaves < leaf_id
    membership_bits = np.packbits(membership, axis=1)
    shared_leaf_bits = np.zeros((row_idx.max() + 1, membership_bits.shape[1]), np.uint8)
    np.bitwise_or.at(
        shared_leaf_bits, row_idx, membership_bits[leaf_idx[: len(row_idx)]]
    )
    return np.unpackbits(shared_leaf_bits, axis=1, count=membership.shape[1]).view(bool)
