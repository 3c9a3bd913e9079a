"""Classification metrics at 99 decision thresholds from 0.01 to 0.99, in one pass over the scores.

Each row is counted once, at its exit step: the first step at which it is no longer predicted positive.
Cumulative sums over these counts (at most 100 per run) then give the confusion matrix at every step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, row_number, when

from cardsieve.functions import logits, outcomes
from cardsieve.functions.sql_text import literal
from cardsieve.operators.classification import RUN_KEYS
from cardsieve.operators.ranking import HAS_BOTH_CLASSES, class_counts

N_STEPS = 99
FIRST_THRESHOLD = 0.01
STEP_WIDTH = 0.98 / (N_STEPS - 1)
STEP_METRICS = ("f1_weighted", "precision", "recall", "accuracy")


def flagged(df: DataFrame, threshold: float) -> DataFrame:
    """Return the rows whose probability is at least ``threshold``, with ``prob_pos`` and the argmax ``y_pred``."""
    scored_df = df.withColumns(
        {"prob_pos": logits.sigmoid(col("margin")), "y_pred": expr("int(margin > 0)")}
    )
    return scored_df.where(col("prob_pos") >= threshold)


def exit_step(margin_sql: str = "margin") -> Column:
    """Return the first step whose threshold exceeds the probability derived from ``margin_sql``.

    Division only locates the nearest step; an exact comparison with its threshold determines the result.
    """
    probability = f"(1 / (1 + exp(-({margin_sql}))))"
    fractional_step = (
        f"({probability} - {literal(FIRST_THRESHOLD)}) / {literal(STEP_WIDTH)}"
    )
    nearest_step = f"int(least(greatest(rint({fractional_step}), 0), {N_STEPS - 1}))"
    return expr(
        f"{nearest_step} + int({probability} >= {_threshold_sql(nearest_step)})"
    )


def count_by_exit_step(df: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Count ``pos`` and ``neg`` rows per run and ``exit_step``. Counts are additive across batches."""
    return df.groupBy(*by, exit_step().alias("exit_step")).agg(*class_counts())


def sweep_thresholds(counts: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Compute confusion counts and ``STEP_METRICS`` at every step, for each run with both classes.

    ``counts`` is the output of ``count_by_exit_step``.
    """
    metrics_df = _measured(
        _with_step_ranges(counts, by).where(HAS_BOTH_CLASSES),
        steps="sequence(_first, _last)",
    )
    return metrics_df.select(
        *by, "step_no", "threshold", "tp", "fp", "fn", "tn", *STEP_METRICS
    )


def sweep_candidate_thresholds(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Evaluate only the steps that can be optimal: those at which the confusion counts change.

    Unlike ``sweep_thresholds``, this preserves all runs and the other columns of ``counts``.
    A run may have multiple rows for the same exit step.
    """
    return _measured(
        _with_step_ranges(counts, by),
        steps="array_distinct(array(_first, least(exit_step, _last)))",
    )


def best_step() -> Column:
    """Return an aggregate that selects the step with the highest weighted F1, taking the lowest step on ties.

    The result is a struct of ``step_no``, ``best_threshold`` and ``STEP_METRICS``, or null if either class is missing.
    """
    step_sql = (
        f"struct(step_no, threshold AS best_threshold, {', '.join(STEP_METRICS)})"
    )
    return expr(
        f"max_by({step_sql}, struct(f1_weighted, -step_no)) FILTER (WHERE tp + fn > 0 AND tn + fp > 0)"
    )


def best_thresholds(counts: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Return the best step for each run with both classes, given the output of ``count_by_exit_step``."""
    runs = (
        sweep_candidate_thresholds(counts, by)
        .where(HAS_BOTH_CLASSES)
        .groupBy(*by)
        .agg(best_step().alias("best"))
    )
    return runs.select(*by, "best.*")


def _with_step_ranges(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each row's step range up to the next exit step, cumulative predicted negatives and class totals."""
    step_window = Window.partitionBy(*by).orderBy("exit_step")
    cumulative_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        "n_pos": F.sum("pos").over(run_window),
        "n_neg": F.sum("neg").over(run_window),
        "_pos_out": F.sum("pos").over(cumulative_window),
        "_neg_out": F.sum("neg").over(cumulative_window),
        "_first": when(row_number().over(step_window) > 1, col("exit_step")).otherwise(
            0
        ),
        "_last": lead("exit_step", default=N_STEPS).over(step_window) - 1,
    }
    return counts.withColumns(columns).where("_first <= _last")


def _measured(step_ranges: DataFrame, steps: str) -> DataFrame:
    """Compute confusion counts and metrics at the given ``steps`` of each range.

    A run's first range also covers the steps before its exit step.
    """
    predicted_negatives_df = step_ranges.selectExpr(
        "*", f"explode({steps}) AS step_no"
    ).selectExpr(
        "* EXCEPT (_pos_out, _neg_out, _first, _last, exit_step, pos, neg)",
        f"{_threshold_sql('step_no')} AS threshold",
        "if(step_no >= exit_step, _pos_out, 0) AS fn",
        "if(step_no >= exit_step, _neg_out, 0) AS tn",
    )
    confusion_df = predicted_negatives_df.selectExpr(
        "*", "n_pos - fn AS tp", "n_neg - tn AS fp"
    )
    return confusion_df.select("*", *outcomes.metric_columns(*STEP_METRICS))


def _threshold_sql(step: str) -> str:
    return f"{literal(FIRST_THRESHOLD)} + {step} * {literal(STEP_WIDTH)}"
