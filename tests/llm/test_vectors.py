import tracemalloc
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import count

from cardsieve.llm import embedding_dedup, permutation_index
from cardsieve.llm.embedding_dedup import ForestConfig, find_near_duplicate_vectors
from cardsieve.llm.permutation_index import build_index, measure_recall, search
from cardsieve.llm.queries import deduplicate_embeddings, nearest_neighbours
from cardsieve.runtime import files
from tests.llm.corpus import embeddings, find_connected_components
from tests.support import (
    INF,
    NAN,
    collect_by_key,
    get_physical_plan,
    collect_records,
    stored,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [NAN, 1.0],
    [INF, 1.0],
    [1.0, -INF],
    [1.0, 0.0, 0.0],
]


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def assert_matches_brute_force(result_df, points):
    adjacency = (l2_normalize(points) @ l2_normalize(points).T >= 0.9) & ~np.eye(
        len(points), dtype=bool
    )
    components = find_connected_components(
        range(len(points)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), component_id, component_id == vec_id)
        for vec_id, component_id in components.items()
    ]
    assert sorted(result_df.collect()) == expected


def test_sample_neighbours_have_exact_distances_and_high_recall(spark, data_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in stored(data_dir, "embeddings")
    }
    actual = collect_by_key(nearest_neighbours(spark, data_dir), "query_id", "rank")
    n_true_positives = 0
    assert set(actual) == {
        (vec_id, rank)
        for vec_id in vectors
        if vec_id % 100 == 0
        for rank in range(1, 11)
    }
    for query_id in {vec_id for vec_id, _ in actual}:
        distances = {
            vec_id: np.linalg.norm(vector - vectors[query_id])
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        ids, scores = (
            [actual[query_id, rank][column] for rank in range(1, 11)]
            for column in ("vec_id", "score")
        )
        assert (
            scores
            == sorted(scores)
            == pytest.approx([distances[vec_id] for vec_id in ids], rel=1e-14)
        )
        n_true_positives += len(
            set(ids) & set(sorted(distances, key=distances.get)[:10])
        )
    assert n_true_positives >= 0.9 * len(actual)


def test_recall_with_one_third_of_vectors_in_single_cluster(spark):
    points = np.random.default_rng(1).standard_normal((9000, 48))
    points[::3] = points[0] + 0.05 * points[::3]
    vectors_df = embeddings(spark, enumerate(points))
    index = build_index(vectors_df)
    assert index.shards.selectExpr("sum(size(vec_ids))", "count(*)").first() == (
        9000,
        3,
    )
    assert measure_recall(index, vectors_df.where("vec_id % 25 = 0")) >= 0.9


def test_recall_with_outlier_vector_norms(spark):
    points = l2_normalize(np.random.default_rng(3).standard_normal((4000, 64)))
    points[1:8] *= np.array([1e-20, 1e-3, 0.1, 0.3, 0.5, 10, 1e30])[:, None]
    vectors_df = embeddings(spark, enumerate(points))
    assert (
        measure_recall(build_index(vectors_df), vectors_df.where("vec_id % 50 = 0"))
        >= 0.95
    )


def test_search_handles_ties_duplicates_and_invalid_vectors(spark):
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (9, [1.0, 1.0]),
        (4, [1.0, 2.0]),
        (3, [2.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = embeddings(spark, [*rows, *enumerate(INVALID_VECTORS, 20)])
    result_df = search(
        build_index(vectors_df, shard_rows=2),
        vectors_df.where("NOT vec_id BETWEEN 3 AND 9"),
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 9, 0.0),
        (1, 2, 3, 1.0),
        (1, 3, 4, 1.0),
    ]

    duplicates_df = embeddings(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(700)])
    result_df = search(
        build_index(duplicates_df), duplicates_df.where("vec_id = 2"), k=3
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 1, 3]


@pytest.mark.parametrize(
    ("scale", "shift"),
    [(1, 0), (0.1, 0), (1e-3, 1e6), (1e-161, 0), (2e153, 0), (1e300, 0)],
)
def test_pivots_follow_farthest_first_traversal(scale, shift):
    sample = shift + scale * np.random.default_rng(8).integers(-3, 4, (200, 4)).astype(
        float
    )
    with np.errstate(all="ignore"):
        min_sq_distances = np.full(len(sample), INF)
        for pivot in permutation_index._select_farthest_first(sample, len(sample)):
            assert min_sq_distances.max() > 0 and np.array_equal(
                pivot, sample[min_sq_distances.argmax()]
            )
            min_sq_distances = np.minimum(
                min_sq_distances, np.square(sample - pivot).sum(axis=1)
            )
    assert min_sq_distances.max() == 0


def test_pivot_selection_prunes_distance_computations(monkeypatch):
    distance_spy = Mock(wraps=permutation_index._squared_distances)
    monkeypatch.setattr(permutation_index, "_squared_distances", distance_spy)
    permutation_index._select_farthest_first(
        np.random.default_rng(9).standard_normal((1000, 16)), 200
    )
    assert (
        1000
        <= sum(len(call.args[1]) for call in distance_spy.call_args_list)
        < 1000 * 200 / 10
    )


@pytest.mark.parametrize("n_pivots", [255, 256, 257, 768])
def test_pivot_ranking_holds_one_distance_matrix_in_memory(n_pivots):
    points, vectors = np.split(
        np.random.default_rng(7).standard_normal((n_pivots + 2001, 4)), [n_pivots]
    )
    tracemalloc.start()
    nearest = permutation_index.Pivots(points, np.zeros(4), 20).nearest(vectors)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(
        nearest,
        [np.linalg.norm(points - vector, axis=1).argsort()[:20] for vector in vectors],
    )
    assert peak_bytes < 1.5 * len(vectors) * n_pivots * vectors.itemsize


@pytest.mark.parametrize("prefix", [3, 15, 16, 96, 256])
def test_candidates_are_sorted_by_footrule_distance_within_each_shell(
    spark, monkeypatch, prefix
):
    points = np.random.default_rng(6).standard_normal((400, 8))
    index = build_index(
        embeddings(spark, enumerate(points), "double"), n_pivots=300, prefix=prefix
    )
    monkeypatch.setattr(
        permutation_index, "_nearest", lambda index, queries, k, candidates: candidates
    )
    candidate_orders = search(index, None)(
        index.shards.toArrow().to_struct_array()[0], points, points[:5]
    )

    pivot_ranks = np.full((400, 300), prefix)
    shells = index.pivots.shells(points)
    np.put_along_axis(
        pivot_ranks, index.pivots.nearest(points), np.arange(prefix), axis=1
    )
    for query_ranks, (order, _) in zip(pivot_ranks[:5], candidate_orders, strict=True):
        footrule = np.abs(pivot_ranks - query_ranks).sum(axis=1)
        assert (
            sorted(order, key=shells.__getitem__)
            == np.lexsort((footrule, shells)).tolist()
        )


def test_each_reranking_round_sorts_only_potential_top_k_rows(monkeypatch):
    # Round two ties with round one and round three adds no candidates, so the true nearest neighbour is never evaluated.
    vectors = np.full((64, 1), 9.0)
    order = np.arange(64)[::-1]
    vectors[[63, 62, 50, 0], 0] = 1.0, 2.0, -2.0, 0.5
    monkeypatch.setattr(np, "lexsort", lexsort_spy := Mock(wraps=np.lexsort))
    rows, distances = permutation_index._rerank_candidates(
        vectors, np.zeros(1), order, depth=8, k=2
    )
    assert (rows.tolist(), distances.tolist()) == ([63, 50], [1.0, 2.0])
    assert [len(call.args[0][0]) for call in lexsort_spy.call_args_list] == [8, 3, 2]


def test_each_shard_is_written_as_separate_row_group(spark):
    index = build_index(
        embeddings(
            spark, enumerate(np.random.default_rng(10).standard_normal((12_000, 4)))
        )
    )
    paths = index.shards.inputFiles()
    assert (
        len(paths)
        < sum(files.row_group_count(spark, path) for path in paths)
        == index.n_shards
        == 3
    )
    assert spark.conf.get("parquet.block.size", None) is None


def test_search_cogroups_shards_and_queries_without_join(spark):
    vectors_df = embeddings(spark, [(1, [1.0, 1.0]), (2, [1.0, 2.0])])
    plan = get_physical_plan(search(build_index(vectors_df), vectors_df))
    assert "Join" not in plan and plan.count("FlatMapCoGroupsInArrow") == 1


def test_query_partitioning_and_empty_shards_do_not_affect_results(spark, monkeypatch):
    rows = [(vec_id, [float(vec_id), 1.0]) for vec_id in range(12)]
    vectors_df = embeddings(
        spark,
        [
            *rows,
            *rows,
            (3, [-5.0, 1.0]),
            (None, [1.0, 1.0]),
            *enumerate(INVALID_VECTORS, 20),
        ],
    )
    index = build_index(vectors_df, shard_rows=1)
    assert index.shards.count() < index.n_shards
    expected = [(vec_id, 1, abs(vec_id - 1), 1.0) for vec_id in range(12)]
    assert sorted(search(index, vectors_df, k=1).collect()) == expected
    monkeypatch.setattr(permutation_index, "_BLOCK_QUERIES", 2)
    monkeypatch.setattr(permutation_index, "_VALUES_PER_LANE", 8)
    assert sorted(search(index, vectors_df, k=1).collect()) == expected
    assert search(index, vectors_df.where("vec_id >= 20")).collect() == []


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_handles_fewer_than_two_vectors(spark, rows):
    vectors_df = embeddings(spark, rows)
    assert search(build_index(vectors_df), vectors_df).isEmpty()
    assert find_near_duplicate_vectors(vectors_df).collect() == [(0, 0, 0, True)] * len(
        rows
    )


def test_sample_near_duplicates_match_brute_force(spark, tiny_data_dir):
    rows = sorted(stored(tiny_data_dir, "embeddings"), key=lambda row: row["vec_id"])
    assert_matches_brute_force(
        deduplicate_embeddings(spark, tiny_data_dir),
        np.array([row["embedding"] for row in rows]),
    )


def test_deep_trees_and_tiled_leaves_count_each_edge_once(spark, as_if_large):
    rng = np.random.default_rng(2)
    bases, noise = l2_normalize(rng.standard_normal((2, 400, 32)))
    orthogonal = l2_normalize(
        noise - bases * np.sum(noise * bases, axis=1, keepdims=True)
    )
    cosines = rng.uniform(0.88, 0.93, (400, 1))
    angles = 0.4 * np.arange(1, 8)[:, None]
    points = np.vstack(
        [
            bases,
            7 * (cosines * bases + np.sqrt(1 - cosines**2) * orthogonal),
            bases[0] + 0.33 * l2_normalize(rng.standard_normal((300, 32))),
            np.tile(bases[1], (100, 1)),
            np.cos(angles) * bases[2] + np.sin(angles) * orthogonal[2],
        ]
    )
    points = rng.permutation(points)
    # Use a very low miss probability: tens of thousands of pairs are near the threshold, and all must be found.
    forest = ForestConfig(leaf_rows=48, miss=1e-8)
    assert_matches_brute_force(
        find_near_duplicate_vectors(
            embeddings(spark, enumerate(points), "double"), forest=forest
        ),
        points,
    )


def test_skips_pairwise_comparison_within_large_near_duplicate_clique(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    points = l2_normalize(rng.standard_normal((3000, 32)))
    points[1:1001] = points[0] + 0.1 * points[1:1001]
    points[1001:1030] = points[0] + 0.45 * points[1001:1030]
    captured_dfs = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: captured_dfs.append(original_tiles(*args)) or captured_dfs[0],
    )
    result_df = find_near_duplicate_vectors(
        embeddings(spark, enumerate(points), "double"),
        forest=ForestConfig(100, miss=1e-8),
    )
    assert_matches_brute_force(result_df, points)
    tile_sizes_df = (
        captured_dfs[0]
        .groupBy("tile")
        .agg(count("*").alias("n"), count("clique").alias("in_clique"))
    )
    assert (
        tile_sizes_df.selectExpr(
            "max(n) < 500", "max(in_clique) > 100", "bool_and(in_clique < n)"
        ).first()
        == (True,) * 3
    )


def test_tree_depth_increases_only_when_it_reduces_cost():
    depths = [
        ForestConfig().depth(400_000, 0.9, cosine)
        for cosine in (-0.1, 0.0, 0.01, 0.4, 0.6, 0.95, 1.0)
    ]
    assert (
        depths[:3] == [10] * 3 and 10 < depths[3] < depths[4] and depths[5:] == [10] * 2
    )


def test_anisotropic_vectors_use_deeper_trees_without_missing_edges(spark, monkeypatch):
    rng = np.random.default_rng(5)
    points = l2_normalize(rng.standard_normal((3000, 64))) + 1.2 * np.eye(64)[0]
    points[:300] = points[300:600] + rng.uniform(0.1, 0.8, (300, 1)) * l2_normalize(
        rng.standard_normal((300, 64))
    )
    captured_forests = []
    original_with_leaves = embedding_dedup._with_leaves
    monkeypatch.setattr(
        embedding_dedup,
        "_with_leaves",
        lambda *args: captured_forests.append(args[1]) or original_with_leaves(*args),
    )
    forest = ForestConfig(leaf_rows=24, miss=1e-6)
    assert_matches_brute_force(
        find_near_duplicate_vectors(
            embeddings(spark, enumerate(points), "double"), forest=forest
        ),
        points,
    )
    assert captured_forests[0].depth > forest.depth(len(points), 0.9)


def test_deduplication_handles_invalid_vectors_extreme_norms_and_duplicate_rows(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0])]
    rows += [(2, [1e300, 1e299]), (3, [1e-320, 0.0]), (4, [-1.0, 0.0])]
    actual = collect_records(
        find_near_duplicate_vectors(
            embeddings(spark, [*rows, *enumerate(INVALID_VECTORS * 2, 20)], "double")
        )
    )
    expected = {1: (2, 1), 2: (2, 1), 3: (2, 1)} | {
        vec_id: (0, vec_id) for vec_id in (4, *range(20, 36))
    }
    assert len(actual) == len(expected)
    assert {
        row["vec_id"]: (row["n_links"], row["component_id"]) for row in actual
    } == expected
