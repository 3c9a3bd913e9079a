"""Tests for numerical edge cases in quantiles, correlations and p-values."""

import math

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.functions.significance import two_sided_p_value
from cardsieve.operators import correlation, profiling
from cardsieve.queries import relations
from cardsieve.runtime.session import configured
from tests.support import collect_by_key, collect_records, run_sql, get_reference_sql


def student_t_p_value(r, n_pairs):
    """Compute the two-sided p-value by numerically integrating the null density of arcsin(r)."""

    def integrate_tail(start):
        angles = np.linspace(
            start, min(start + 12 / math.sqrt(n_pairs), math.pi / 2), 200_001
        )
        return np.trapezoid(
            np.exp(
                (n_pairs - 3)
                / 2
                * np.log1p(-np.minimum(np.sin(angles) ** 2, 1 - 1e-16))
            ),
            angles,
        )

    return integrate_tail(math.asin(abs(r))) / integrate_tail(0)


def test_quartiles_are_exact_when_single_histogram_is_insufficient(spark, as_if_large):
    rng, n_rows = np.random.default_rng(0), 1002
    columns = {
        "bunched": 1e15 + rng.integers(0, 500, n_rows),
        "neighbours": 1 + rng.integers(0, 4, n_rows) * np.finfo(float).eps,
        "every_scale": rng.choice([-1, 1], n_rows)
        * 10 ** rng.uniform(-320, 150, n_rows),
        "nested": 1 + rng.random(n_rows) * 10.0 ** rng.choice([-2, -6, -10], n_rows),
        "mostly_zero": np.where(rng.random(n_rows) < 0.7, 0.0, rng.random(n_rows)),
        "two_sides": np.repeat([-1.0, 3.0], n_rows // 2),
    }
    actual = collect_by_key(
        profiling.describe_numeric(
            spark.createDataFrame(pa.table(columns)), list(columns)
        ),
        "column_name",
    )
    for name, values in columns.items():
        quartiles = [
            actual[name][statistic]
            for statistic in ("min_value", "p25", "p50", "p75", "max_value")
        ]
        assert quartiles == pytest.approx(
            np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), rel=1e-15, abs=0
        )


def test_correlations_merge_across_batches_and_partitions(spark):
    rng = np.random.default_rng(0)
    x = np.sort(rng.normal(size=600))
    columns = {
        "x": x,
        "stepped": np.repeat([0.1, 0.2, 0.7], 200),
        "far_start": np.concatenate([[1e12], x[1:] + rng.normal(size=599)]),
        "late": np.where(np.arange(600) < 400, np.nan, rng.normal(size=600)),
        "gap_first": np.concatenate([[np.nan], -3 * x[1:]]),
    }
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        df = spark.createDataFrame(pa.table(columns)).coalesce(3)
        actual = collect_by_key(
            correlation.column_correlations(df, list(columns)), "feature_1", "feature_2"
        )
    for (feature_1, feature_2), row in actual.items():
        finite_mask = np.isfinite(columns[feature_1] + columns[feature_2])
        a = columns[feature_1][finite_mask]
        b = columns[feature_2][finite_mask]
        expected = (
            pytest.approx(np.corrcoef(a, b)[0, 1], rel=1e-9)
            if np.ptp(a) and np.ptp(b)
            else None
        )
        assert (row["n_pairs"], row["r"]) == (finite_mask.sum(), expected)
    assert actual["stepped", "late"]["r"] is None


@pytest.mark.parametrize(
    "n_pairs", [3, 4, 10, 102, 5000, 100_002, 100_003, 10**7, 10**12]
)
@pytest.mark.parametrize("t", [0.01, 1, 1.73, 2, 6, 20])
def test_p_values_match_numerical_integration(n_pairs, t):
    r = -t / math.sqrt(t * t + n_pairs - 2)
    assert two_sided_p_value(r, n_pairs) == pytest.approx(
        student_t_p_value(r, n_pairs), rel=1e-6, abs=0
    )


def test_p_values_handle_boundary_cases():
    cases = [(None, 9), (0.5, 2), (0.0, 9), (-1.0, 9), (0.9, 10**6)]
    assert [two_sided_p_value(*case) for case in cases] == [None, None, 1.0, 0.0, 0.0]


def test_correlation_significance_matches_reference_for_all_pairs(spark, awkward_dir):
    actual = collect_records(relations.correlation_significance(spark, awkward_dir))
    reference_rows = run_sql(
        get_reference_sql(relations.correlation_matrix), awkward_dir
    )
    reference_matrix = {
        (row["feature_1"], row["feature_2"]): row for row in reference_rows
    }
    assert len(actual) == 435
    for row in actual:
        expected = reference_matrix[row["feature_1"], row["feature_2"]]
        assert (row["n_pairs"], row["r"]) == (
            expected["n_pairs"],
            pytest.approx(expected["r"]),
        )
        p_value = (
            None
            if expected["r"] is None
            else student_t_p_value(expected["r"], expected["n_pairs"])
        )
        assert row["p_value"] == (
            None if p_value is None else pytest.approx(p_value, rel=1e-5, abs=1e-100)
        )
        assert row["significant"] == (p_value is not None and p_value <= 0.05)
        assert row["significant_r"] == (row["r"] if row["significant"] else None)


def test_correlations_are_stable_at_extreme_magnitudes(spark):
    x, y = np.random.default_rng(0).normal(size=(2, 400))
    y += x
    columns = {
        "y": y,
        "x": x,
        "huge": x * 1e200,
        "tiny": x * 1e-200,
        "outlier": np.append(1e160, x[1:]),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    expected = dict.fromkeys(["x", "huge", "tiny"], np.corrcoef(x, y)[0, 1])
    expected["outlier"] = np.corrcoef(np.arange(400) == 0, y)[0, 1]
    pairwise_corr_df = correlation.column_correlations(df, list(columns)).where(
        "i = 0 AND j > 0"
    )
    assert dict(pairwise_corr_df.select("feature_2", "r").collect()) == pytest.approx(
        expected, rel=1e-9
    )
    label_corr_df = correlation.label_correlations(df, list(expected), "y")
    assert dict(label_corr_df.select("feature", "r").collect()) == pytest.approx(
        expected, rel=1e-9
    )


def test_label_correlation_is_null_for_constant_or_all_null_features(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr(
        "id % 3 AS y", "0.1D AS stuck", "double(NULL) AS empty"
    )
    actual = correlation.label_correlations(df, ["stuck", "empty", "y"], "y").collect()
    assert actual == [
        ("y", 1000, pytest.approx(1), 1),
        ("stuck", 1000, None, 2),
        ("empty", 0, None, 3),
    ]
