"""Tests that approximate queries stay within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from cardsieve.defaults import FEATURES
from cardsieve.operators import binned_ranking, density, ranking
from cardsieve.operators import profiling as profiling_operators
from cardsieve.queries import evaluation, profiling, relations
from tests import brute_force
from tests.support import collect_by_key, collect_records, stored


def finite_values(txns, column_name):
    return np.array(
        [txn[column_name] for txn in txns if brute_force.is_finite(txn[column_name])]
    )


def assert_curve_within_one_percent(points, values):
    points = sorted(points, key=lambda point: point["point_no"])
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    exact_density = np.array(
        [np.exp(-(((values - x) / bandwidth) ** 2) / 2).mean() for x in grid]
    ) / (bandwidth * np.sqrt(2 * np.pi))
    assert [point["grid_value"] for point in points] == pytest.approx(grid, rel=1e-12)
    assert [point["bandwidth"] for point in points] == pytest.approx(
        [bandwidth] * 200, rel=1e-9
    )
    assert [point["density"] for point in points] == pytest.approx(
        exact_density, abs=0.01 * exact_density.max()
    )


def test_approx_quartiles_handle_edge_case_columns(spark, awkward_dir):
    actual = collect_by_key(
        profiling.approx_quartiles(spark, awkward_dir), "column_name"
    )
    txns = stored(awkward_dir, "card_txns")
    assert set(actual) == set(FEATURES)
    for name, row in actual.items():
        values = finite_values(txns, name)
        n_values = row["n_values"]
        assert n_values == len(values)
        assert (row["min_value"], row["max_value"]) == (
            min(values, default=None),
            max(values, default=None),
        )
        for quantile, estimate in (
            (0.25, row["p25"]),
            (0.5, row["p50"]),
            (0.75, row["p75"]),
        ):
            assert (
                estimate is None
                if n_values == 0
                else np.sum(values < estimate)
                <= quantile * n_values
                <= np.sum(values <= estimate)
            )


def test_approx_quartiles_stay_accurate_beyond_sketch_capacity(spark):
    (row,) = profiling_operators.approx_quartiles(
        spark.range(2_000_000), ["id"]
    ).collect()
    assert [row.p25, row.p50, row.p75] == pytest.approx(
        [500_000, 1_000_000, 1_500_000], abs=2000
    )


def test_approx_distinct_counts_are_within_two_percent(spark, data_dir, awkward_dir):
    for source_dir in (data_dir, awkward_dir):
        txns = stored(source_dir, "card_txns")
        for row in collect_records(profiling.approx_unique_counts(spark, source_dir)):
            values = [
                txn[row["column_name"]]
                for txn in txns
                if txn[row["column_name"]] is not None
            ]
            assert row["n_values"] == len(values)
            assert row["approx_unique"] == pytest.approx(len(set(values)), rel=0.02)


def test_per_class_density_curves_approximate_exact_kde(
    spark, awkward_dir, as_if_large
):
    curves = defaultdict(list)
    txns = stored(awkward_dir, "card_txns")
    for point in collect_records(relations.approx_density_curves(spark, awkward_dir)):
        curves[point["label"], point["feature"]].append(point)
    values_by_group = {
        (label, name): finite_values(
            [txn for txn in txns if txn["label"] == label], name
        )
        for label in {txn["label"] for txn in txns} - {None}
        for name in FEATURES
    }
    assert set(curves) == {
        group for group, values in values_by_group.items() if len(set(values)) > 1
    }
    for group, points in curves.items():
        assert_curve_within_one_percent(points, values_by_group[group])


def test_binned_kde_handles_values_concentrated_between_two_grid_points(spark):
    ids_df = spark.range(0, 100_000, numPartitions=8)
    values_df = ids_df.selectExpr(
        "CASE id WHEN 0 THEN -1000 WHEN 1 THEN 1000 ELSE rand(1) END AS x"
    )
    points = collect_records(density.binned_kde_curves(values_df, ["x"]))
    assert_curve_within_one_percent(points, values_df.toPandas().x.to_numpy())


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_auc_bounds_contain_exact_auc(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    actual = collect_by_key(evaluation.approx_roc_auc(spark, source_dir), "run_id")
    runs = brute_force.load_runs_with_both_classes(source_dir)
    assert set(actual) == set(runs)
    for run_id, (y, margins) in runs.items():
        row = actual[run_id]
        assert (row["n_pos"], row["n_neg"]) == (y.sum(), len(y) - y.sum())
        assert (
            0
            <= row["auc_low"]
            <= row["auc_estimate"]
            <= row["auc_high"]
            <= min(row["auc_low"] + 0.005, 1)
        )
        assert (
            row["auc_low"] - 1e-9
            <= brute_force.roc_auc(y, margins)
            <= row["auc_high"] + 1e-9
        )


def test_auc_bounds_hold_for_margins_clustered_at_multiple_scales(spark, as_if_large):
    margin_expr = (
        "5 + (randn(1) + id % 2) * array(1e-3, 1e-8, 1e-13)[int(id % 3)] AS margin"
    )
    scores_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id % 1 AS run_id", "int(id % 2) AS y_true", margin_expr
    )
    bounds = binned_ranking.bounded_auc(scores_df).first()
    exact_auc = ranking.compute_auc_metrics(scores_df).first().roc_auc
    assert bounds.auc_low <= exact_auc <= bounds.auc_high <= bounds.auc_low + 0.005


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_downsampled_roc_curves_approximate_exact_curves(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    actual = collect_by_key(
        evaluation.thinned_roc_curve(spark, source_dir), "run_id", "point_no"
    )
    runs = brute_force.load_runs_with_both_classes(source_dir)
    assert len(actual) == 101 * len(runs)
    for run_id, (y, margins) in runs.items():
        fpr, tpr = (
            np.array(
                [np.mean(margins[y == label] >= threshold) for threshold in margins]
            )
            for label in (0, 1)
        )
        actual_tprs = [actual[run_id, point_no]["tpr"] for point_no in range(101)]
        assert actual_tprs == sorted(actual_tprs) and actual_tprs[-1] == 1
        for point_no, actual_tpr in enumerate(actual_tprs):
            low, high = (
                tpr[fpr <= point_no / 100 + tolerance].max(initial=0) + tolerance
                for tolerance in (-0.002, 0.002)
            )
            assert (
                actual[run_id, point_no]["fpr"] == point_no / 100
                and low <= actual_tpr <= high
            )
