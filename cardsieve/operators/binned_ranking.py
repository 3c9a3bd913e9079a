"""Approximate ROC AUC and ROC curves with guaranteed error bounds, using histograms to avoid shuffling scores.

Only the order of rows within a bin is unknown. That error is negligible if the bin has a single distinct
value or very few rows of one class. All other bins are split until they meet one of these conditions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from cardsieve.functions.sql_text import literal
from cardsieve.operators.bins import Histogram
from cardsieve.operators.classification import RUN_KEYS
from cardsieve.operators.ranking import HAS_BOTH_CLASSES, class_counts
from cardsieve.runtime.workspace import materialize

TOLERANCE = 0.002
CURVE_INTERVALS = 100

_SIGNIFICANT_BITS = 7
_PARTS = 256


def bin_scores(
    scores: DataFrame, by: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """Bin the scores of each run that has both classes, with cumulative ``tp`` and ``fp`` in descending score order.

    No bin with multiple distinct values holds more than a ``tolerance`` fraction of both classes. Each pass
    splits at most 1 / tolerance bins per run, so the bin count is bounded regardless of run size.
    """
    values = scores.select(*by, "y_true", expr("margin AS value"))
    histogram = Histogram(values, by, _SIGNIFICANT_BITS, _PARTS, few_rows=_PARTS)
    run_window = Window.partitionBy(*by)
    class_totals = {
        "n_pos": F.sum("pos").over(run_window),
        "n_neg": F.sum("neg").over(run_window),
    }
    bins = histogram.refined(
        materialize(
            histogram.coarse_bins(*class_counts())
            .withColumns(class_totals)
            .where(HAS_BOTH_CLASSES)
        ),
        is_too_coarse=expr(
            f"pos > {literal(tolerance)} * n_pos AND neg > {literal(tolerance)} * n_neg"
        ),
        adopt=lambda children: children.withColumnsRenamed(
            {"parent_n_pos": "n_pos", "parent_n_neg": "n_neg"}
        ),
        aggregates=class_counts(),
    )
    descending_window = run_window.orderBy(desc("low"))
    return bins.withColumns(
        {
            "tp": F.sum("pos").over(descending_window),
            "fp": F.sum("neg").over(descending_window),
        }
    )


def bounded_auc(
    scores: DataFrame, by: Sequence[str] = RUN_KEYS, tolerance: float = TOLERANCE
) -> DataFrame:
    """Estimate each run's ROC AUC, with guaranteed lower and upper bounds at most ``2 * tolerance`` apart."""
    runs = (
        bin_scores(scores, by, tolerance)
        .groupBy(*by, "n_pos", "n_neg")
        .agg(
            expr(
                "least(sum(neg * (tp - pos / 2)) / n_pos / n_neg, 1D) AS auc_estimate"
            ),
            expr("sum(if(low < high, neg * (pos / 2), 0D)) / n_pos / n_neg AS doubt"),
        )
    )
    bounds = (
        "greatest(auc_estimate - doubt, 0D) AS auc_low",
        "least(auc_estimate + doubt, 1D) AS auc_high",
    )
    return runs.selectExpr("*", *bounds).drop("doubt")


def downsampled_roc_curve(
    scores: DataFrame,
    by: Sequence[str] = RUN_KEYS,
    intervals: int = CURVE_INTERVALS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the maximum TPR at evenly spaced FPR values, accurate to within ``tolerance`` on one axis."""
    # Each bin emits the grid points in the FPR range spanned by its negatives, using the TPR before the
    # bin. The bin containing the last negative also emits the final point.
    start, end = (
        f"({count} * {intervals} + n_neg - 1) div n_neg"
        for count in ("(fp - neg)", "fp")
    )
    bins = bin_scores(scores, by, tolerance).where("neg > 0")
    spans = bins.selectExpr(
        "*",
        f"int({start}) AS first_point",
        f"int({end}) + int(fp = n_neg) AS end_point",
    )
    points = spans.where("first_point < end_point")
    points = points.withColumn(
        "point_no", expr("explode(sequence(first_point, end_point - 1))")
    )
    tpr = expr(f"if(point_no = {intervals}, 1D, (tp - pos) / n_pos) AS tpr")
    return points.select(*by, "point_no", expr(f"point_no / {intervals} AS fpr"), tpr)
