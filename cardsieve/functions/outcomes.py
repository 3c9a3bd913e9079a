"""Binary classification metrics computed from the confusion matrix columns ``tn``, ``fp``, ``fn`` and ``tp``.

Class 1 is the positive class, and every ratio is 0 on division by zero.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cardsieve.functions.numeric import safe_divide_sql

OUTCOMES = ("tn", "fp", "fn", "tp")
FRAUD_METRICS = ("accuracy", "precision", "recall", "f1")

_N_ROWS = "(tn + fp + fn + tp)"
_N_OBSERVED_CLASSES = "(sign(tp + fp + fn) + sign(tn + fp + fn))"
_PRECISION_1 = safe_divide_sql("tp", "tp + fp")
_PRECISION_0 = safe_divide_sql("tn", "tn + fn")
_RECALL_1 = safe_divide_sql("tp", "tp + fn")
_RECALL_0 = safe_divide_sql("tn", "tn + fp")
_F1_DENOMINATOR_1 = "greatest(2D * tp + fp + fn, 1D)"
_F1_DENOMINATOR_0 = "greatest(2D * tn + fp + fn, 1D)"

_FORMULAS = {
    "support_pos": "tp + fn",
    "support_neg": "tn + fp",
    "accuracy": safe_divide_sql("tp + tn", _N_ROWS),
    "precision": _PRECISION_1,
    "recall": _RECALL_1,
    "f1": f"2 * tp / {_F1_DENOMINATOR_1}",
    "precision_weighted": safe_divide_sql(
        f"(tp + fn) * {_PRECISION_1} + (tn + fp) * {_PRECISION_0}", _N_ROWS
    ),
    "recall_weighted": safe_divide_sql("tp + tn", _N_ROWS),
    # Use a single division of whole numbers so that mathematically tied thresholds also tie in floating point.
    "f1_weighted": safe_divide_sql(
        f"2D * tp * (tp + fn) * {_F1_DENOMINATOR_0} + 2D * tn * (tn + fp) * {_F1_DENOMINATOR_1}",
        f"{_F1_DENOMINATOR_1} * {_F1_DENOMINATOR_0} * {_N_ROWS}",
    ),
    "precision_macro": safe_divide_sql(
        f"{_PRECISION_1} + {_PRECISION_0}", _N_OBSERVED_CLASSES
    ),
    "recall_macro": safe_divide_sql(f"{_RECALL_1} + {_RECALL_0}", _N_OBSERVED_CLASSES),
    "f1_macro": safe_divide_sql(
        f"2 * tp / {_F1_DENOMINATOR_1} + 2 * tn / {_F1_DENOMINATOR_0}",
        _N_OBSERVED_CLASSES,
    ),
}


def metric_column(name: str) -> Column:
    """Return the expression for a named metric, such as ``accuracy`` or ``f1_weighted``."""
    return expr(_FORMULAS[name])


def metric_columns(*names: str) -> list[Column]:
    """Return one column per metric, aliased to the metric name."""
    return [metric_column(name).alias(name) for name in names]


def outcome_counts(actual: str = "y_true", predicted: str = "y_pred") -> list[Column]:
    """Return aggregates for the four confusion matrix counts of two 0/1 expressions."""
    labels_by_outcome = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    return [
        expr(
            f"count_if({actual} = {actual_label} AND {predicted} = {predicted_label}) AS {name}"
        )
        for name, (actual_label, predicted_label) in labels_by_outcome.items()
    ]
