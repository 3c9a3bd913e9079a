"""Ranking metrics for fraud scores: exact ROC and precision-recall curves and the areas under them.

Inputs are binary classification rows with ``y_true`` and ``margin``. MLlib's evaluator is not used:
it handles one run at a time, bins the scores and interpolates the precision-recall area.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, size, struct, when

from cardsieve.functions import logits
from cardsieve.operators import ordered
from cardsieve.operators.classification import RUN_KEYS

HAS_BOTH_CLASSES = "n_pos > 0 AND n_neg > 0"

# Each point's contribution to the AUC sums. A positive-negative pair scores 2 if the positive row ranks
# higher and 1 on a tie; the score is a decimal because it overflows 64 bits at billions of rows.
# Reversed precision is the precision with the same scores ranked in ascending order.
AUC_TERMS = {
    "n_pos": "pos",
    "n_neg": "neg",
    "pair_score": "cast(neg AS decimal(18, 0)) * cast(2 * tp - pos AS decimal(18, 0))",
    "precision_sum": "pos * (tp / (tp + fp))",
    "reversed_precision_sum": "pos * ((n_pos - tp + pos) / (n_pos - tp + pos + n_neg - fp + neg))",
}
_N_PAIRS = "cast(n_pos AS decimal(18, 0)) * cast(n_neg AS decimal(18, 0))"
AUC = f"CASE WHEN {HAS_BOTH_CLASSES} THEN double(pair_score) / (2D * n_pos * n_neg) END"
# Treat column 0 as positive only if its AUC is strictly higher. Comparing integers avoids rounding error.
CHOSEN_POS_INDEX = f"if(pair_score < {_N_PAIRS}, 0, 1)"


def with_margin(scores: DataFrame) -> DataFrame:
    """Filter to rows with exactly two finite ``logits`` and add their ``margin``."""
    margin = logits.margin("logits")
    return scores.where(
        (size("logits") == 2) & (F.abs(margin) < float("inf"))
    ).withColumn("margin", margin)


def filter_binary_rows(scores: DataFrame) -> DataFrame:
    """Return the rows of ``with_margin`` whose true label is 0 or 1."""
    return with_margin(scores.where("y_true IN (0, 1)"))


def class_counts() -> list[Column]:
    """Return aggregates that count a group's positive and negative rows as ``pos`` and ``neg``."""
    return [expr("count_if(y_true = 1) AS pos"), expr("count_if(y_true = 0) AS neg")]


def ranked_points(
    rows: DataFrame,
    by: Sequence[str] = RUN_KEYS,
    **extra_measures: ordered.BlockWindowFunction,
) -> ordered.OrderedGroups:
    """Return one point per distinct margin in descending order, so that tied rows share a point.

    Each point has its ``pos`` and ``neg`` counts, the cumulative ``tp`` and ``fp``, and the run's
    ``n_pos`` and ``n_neg``. ``extra_measures`` require another shuffle for runs that are split into blocks.
    """
    labelled_df = rows.select(
        *by, "margin", expr("y_true AS pos"), expr("1 - y_true AS neg")
    )
    ordered_scores = ordered.ordered_groups(labelled_df, by, ["-margin"])
    return ordered_scores.merged(
        ["margin"], expr("sum(pos) AS pos"), expr("sum(neg) AS neg")
    ).with_measures(
        None if extra_measures else ordered_scores,
        tp=ordered.running_sum("pos"),
        fp=ordered.running_sum("neg"),
        n_pos=ordered.group_sum("pos"),
        n_neg=ordered.group_sum("neg"),
        **extra_measures,
    )


def compute_auc_metrics(rows: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Compute each run's class counts, argmax confusion counts, ``roc_auc`` and ``average_precision``.

    Both metrics use column 1 and are null if either class is missing. ``chosen_pos_index`` is 0 for an inverted model.
    """
    sum_exprs = [expr(f"sum({term}) AS {name}") for name, term in AUC_TERMS.items()]
    totals = (
        ranked_points(rows, by)
        .rows.groupBy(*by)
        .agg(*sum_exprs, *argmax_confusion_counts())
    )
    return totals.withColumns(
        {
            "roc_auc": expr(AUC),
            "average_precision": expr(
                f"CASE WHEN {HAS_BOTH_CLASSES} THEN precision_sum / n_pos END"
            ),
            "chosen_pos_index": expr(CHOSEN_POS_INDEX),
        }
    ).drop("pair_score", "precision_sum", "reversed_precision_sum")


def argmax_confusion_counts() -> list[Column]:
    """Return confusion matrix aggregates over points, predicting 1 when the margin is positive."""
    cells = {
        "tn": ("<=", "neg"),
        "fp": (">", "neg"),
        "fn": ("<=", "pos"),
        "tp": (">", "pos"),
    }
    return [
        expr(f"sum(if(margin {op} 0, {count_col}, 0)) AS {name}")
        for name, (op, count_col) in cells.items()
    ]


def curve_points(
    rows: DataFrame, by: Sequence[str] = RUN_KEYS
) -> ordered.OrderedGroups:
    """Return ``ranked_points`` with ``point_no``, ``n_points`` and the previous and next points' class counts."""
    point_counts = struct("pos", "neg")
    neighbours = {
        "previous_point": ordered.lag_value(point_counts),
        "next_point": ordered.following(point_counts),
    }
    return ranked_points(
        rows,
        by,
        point_no=ordered.row_number(),
        n_points=ordered.group_sum(lit(1)),
        **neighbours,
    )


def invert_curve_points(points: ordered.OrderedGroups) -> ordered.OrderedGroups:
    """Derive the ``curve_points`` for negated margins from the existing points, without re-ranking."""
    return points.mirrored(
        margin=-col("margin"),
        tp=expr("n_pos - tp + pos"),
        fp=expr("n_neg - fp + neg"),
        point_no=expr("n_points - point_no + 1"),
        previous_point=col("next_point"),
        next_point=col("previous_point"),
    )


def roc_curve(points: ordered.OrderedGroups) -> DataFrame:
    """Compute the ROC curve from ``curve_points``, dropping evenly spaced collinear intermediate points."""
    is_corner = "tp + fp = pos + neg OR NOT next_point <=> struct(pos, neg)"
    corners = points.where(is_corner).with_measures(point_no=ordered.row_number())
    curve = _with_threshold_and_origin(corners)
    return curve.selectExpr(
        "* EXCEPT (n_pos, n_neg)", "fp / n_neg AS fpr", "tp / n_pos AS tpr"
    )


def precision_recall_curve(points: ordered.OrderedGroups) -> DataFrame:
    """Compute precision and recall at all ``curve_points``, prepending the endpoint (precision 1, recall 0)."""
    curve = _with_threshold_and_origin(points)
    precision_sql = "nvl(try_divide(tp, tp + fp), 1D) AS precision"
    return curve.selectExpr(
        "* EXCEPT (n_pos, n_neg)", precision_sql, "tp / n_pos AS recall"
    )


def _with_threshold_and_origin(points: ordered.OrderedGroups) -> DataFrame:
    """Add each point's threshold and prepend the origin (point 0) to each run."""
    point = struct(
        "point_no", logits.sigmoid(col("margin")).alias("threshold"), "tp", "fp"
    )
    origin = expr(
        "struct(0L AS point_no, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    )
    point_array = when(col("point_no") == 1, array(origin, point)).otherwise(
        array(point)
    )
    return points.rows.where(HAS_BOTH_CLASSES).select(
        *points.by, inline(point_array), "n_pos", "n_neg"
    )
