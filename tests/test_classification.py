"""Tests for classification metrics against known expected values."""

import numpy as np
import pytest

from cardsieve.functions import outcomes
from cardsieve.operators import classification, ranking, thresholds
from tests import brute_force

GOOD_MODEL_COUNTS = (42196, 452, 717, 41930)
ALWAYS_FRAUD_COUNTS = (0, 42648, 0, 42647)


def make_confusion_df(spark, counts):
    return spark.createDataFrame(
        [(1, *counts)], "run_id bigint, tn bigint, fp bigint, fn bigint, tp bigint"
    )


@pytest.mark.parametrize(
    ("counts", "accuracy", "f1_weighted", "precision_macro"),
    [
        (GOOD_MODEL_COUNTS, 0.9862946245383668, 0.9862944917452622, 0.9863134357361578),
        (
            ALWAYS_FRAUD_COUNTS,
            0.49999413799167597,
            0.3333268200111145,
            0.24999706899583798,
        ),
        ((5, 0, 0, 0), 1.0, 1.0, 1.0),
        ((4 * 10**12, 10**12, 10**12, 4 * 10**12), 0.8, 0.8, 0.8),
    ],
)
def test_binary_and_multiclass_metrics_match_known_values(
    spark, counts, accuracy, f1_weighted, precision_macro
):
    confusion_df = make_confusion_df(spark, counts)
    metric_names = ("accuracy", *classification.AVERAGED_METRICS)
    summary = (
        classification.class_summary(classification.counts_from_outcomes(confusion_df))
        .select(*metric_names)
        .first()
    )
    assert confusion_df.select(
        *outcomes.metric_columns(*metric_names)
    ).first() == pytest.approx(summary, abs=1e-15)
    actual = (summary.accuracy, summary.f1_weighted, summary.precision_macro)
    assert actual == pytest.approx((accuracy, f1_weighted, precision_macro), abs=1e-15)


def test_format_report_aligns_columns_with_four_decimals(spark):
    summary_df = classification.class_summary(
        classification.counts_from_outcomes(make_confusion_df(spark, (6, 2, 1, 3)))
    )
    assert summary_df.select(classification.format_report()).first()[0].split("\n") == [
        "              precision    recall  f1-score   support",
        "",
        "           0     0.8571    0.7500    0.8000         8",
        "           1     0.6000    0.7500    0.6667         4",
        "",
        "    accuracy                         0.7500        12",
        "   macro avg     0.7286    0.7500    0.7333        12",
        "weighted avg     0.7714    0.7500    0.7556        12",
    ]


def test_exit_step_is_correct_at_threshold_boundaries(spark):
    boundary_margins = np.log(
        np.array(brute_force.THRESHOLDS) / (1 - np.array(brute_force.THRESHOLDS))
    )
    margins = [
        *(boundary_margins[:, None] + [-1e-15, 0, 1e-15]).ravel(),
        0.0,
        -800.0,
        800.0,
    ]
    margins_df = spark.createDataFrame(
        [(float(margin),) for margin in margins], "margin double"
    )
    for probability, step in (
        thresholds.flagged(margins_df, 0.0)
        .select("prob_pos", thresholds.exit_step())
        .collect()
    ):
        assert step == sum(
            probability >= threshold for threshold in brute_force.THRESHOLDS
        )


@pytest.mark.parametrize(("surplus", "chosen"), [(-1, 0), (0, 1)])
def test_positive_class_index_is_exact_for_trillions_of_rows(spark, surplus, chosen):
    totals_df = spark.sql(
        f"SELECT {10**12}L AS n_pos, {10**12}L AS n_neg, {10**24 + surplus}BD AS pair_score"
    )
    assert totals_df.selectExpr(ranking.AUC, ranking.CHOSEN_POS_INDEX).first() == (
        0.5,
        chosen,
    )


def run_threshold_sweep(spark, groups):
    """Return the best threshold and its metrics for (label, probability, row count) groups."""
    counts_df = spark.createDataFrame(groups, "y_true int, p double, n int")
    scores_df = counts_df.selectExpr(
        "1 AS run_id", "y_true", "ln(p / (1 - p)) AS margin", "explode(sequence(1, n))"
    )
    return (
        thresholds.best_thresholds(thresholds.count_by_exit_step(scores_df))
        .drop("run_id", "step_no")
        .first()
    )


def test_threshold_sweep_finds_known_operating_point(spark):
    normal = [(0, 0.075, 41933), (0, 0.49, 263), (0, 0.995, 452)]
    fraud = [(1, 0.075, 347), (1, 0.085, 370), (1, 0.995, 41930)]
    expected = (
        0.08,
        0.9875488631793892,
        0.983377891433221,
        0.9918634370530166,
        0.9875490943197139,
    )
    assert run_threshold_sweep(spark, normal + fraud) == pytest.approx(
        expected, abs=1e-15
    )


def test_threshold_sweep_returns_first_threshold_when_no_fraud_is_predicted(spark):
    expected = (0.01, 0.33333984669627886, 0, 0, 0.5000058620083241)
    assert run_threshold_sweep(
        spark, [(0, 0.001, 42648), (1, 0.001, 42647)]
    ) == pytest.approx(expected, abs=1e-15)
