"""Views over the append-only run log. If a key is logged more than once, the latest entry is used."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_extract

from cardsieve.defaults import EARLY_STOPPING_PATIENCE
from cardsieve.functions.numeric import finite_or_null, finite_sql
from cardsieve.operators import ordered
from cardsieve.runtime.workspace import materialize

RECENCY_COLUMNS = ("logged_at", "entry_id")
# Epoch metric names consist of one of these prefixes followed by the epoch number.
TRAIN_LOSS_PREFIX = "train_loss_epoch_"
VAL_ACCURACY_PREFIX = "val_acc_epoch_"

_RECENCY_KEY_SQL = f"struct({', '.join(RECENCY_COLUMNS)})"
_DASHBOARD_KEYS = {
    "phase": "tag",
    "optimizer": "param",
    "hidden_size": "param",
    "learning_rate": "param",
    "val_f1": "metric",
    "val_loss": "metric",
}


def get_latest_entries(entries: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest entry for each key, using partial aggregation before the shuffle."""
    value_cols_sql = ", ".join(name for name in entries.columns if name not in key_cols)
    latest_df = entries.groupBy(*key_cols).agg(
        expr(f"max_by(struct({value_cols_sql}), {_RECENCY_KEY_SQL}) AS latest")
    )
    return latest_df.select(*key_cols, "latest.*")


def epoch_entries(run_log: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Return epoch metric entries with their parsed ``epoch`` and a ``num_value`` that is finite or null."""
    pattern = rf"\A(?:{'|'.join(prefixes)})([0-9]{{1,9}})\z"
    # The prefix filter is redundant with the regex, but it can be pushed down to the scan.
    has_prefix = " OR ".join(
        f"startswith(entry_key, '{prefix}')" for prefix in prefixes
    )
    entries = run_log.where(
        expr(f"kind = 'metric' AND ({has_prefix})") & col("entry_key").rlike(pattern)
    )
    epoch = regexp_extract("entry_key", pattern, 1).try_cast("int")
    return entries.withColumns(
        {"epoch": epoch, "num_value": finite_or_null("num_value")}
    )


def epoch_progress(run_log: DataFrame) -> DataFrame:
    """Return ``train_loss``, ``val_accuracy`` and the running ``best_accuracy`` per run and logged epoch."""
    prefixes = {"train_loss": TRAIN_LOSS_PREFIX, "val_accuracy": VAL_ACCURACY_PREFIX}
    latest_metrics = [
        expr(
            f"max_by(num_value, {_RECENCY_KEY_SQL}) FILTER (WHERE startswith(entry_key, '{prefix}')) AS {name}"
        )
        for name, prefix in prefixes.items()
    ]
    entries = ordered.ordered_groups(
        epoch_entries(run_log, list(prefixes.values())), ["run_id"], ["epoch"]
    )
    return (
        entries.merged(["epoch"], *latest_metrics)
        .with_measures(best_accuracy=ordered.running_max("val_accuracy"))
        .rows
    )


def validation_entries(run_log: DataFrame) -> DataFrame:
    """Return every logged ``val_accuracy`` with its ``run_id``, ``epoch`` and ``RECENCY_COLUMNS``."""
    entries = epoch_entries(run_log, [VAL_ACCURACY_PREFIX])
    return entries.select(
        "run_id", "epoch", expr("num_value AS val_accuracy"), *RECENCY_COLUMNS
    )


def detect_early_stopping(
    entries: DataFrame, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Find where each run in ``validation_entries`` stops after ``patience`` consecutive epochs without improvement.

    Epochs with the same running best accuracy form a plateau. A run stops within the first
    plateau that exhausts the patience, or otherwise at the end of its last plateau.
    """
    latest_accuracy = expr(f"max_by(val_accuracy, {_RECENCY_KEY_SQL}) AS val_accuracy")
    accuracy_curves = ordered.ordered_groups(entries, ["run_id"], ["epoch"]).merged(
        ["epoch"], latest_accuracy
    )
    ranking_key = expr(
        "CASE WHEN val_accuracy > 0 THEN struct(val_accuracy, -epoch AS minus_epoch) END"
    )
    running_best_df = accuracy_curves.with_measures(
        position=ordered.row_number(), best=ordered.running_max(ranking_key)
    ).rows
    plateau_sql = "struct(set_at, best_accuracy, best_epoch)"
    stopping_plateau_sql = (
        f"min({plateau_sql}) FILTER (WHERE last_position - set_at >= {patience})"
    )
    final_plateaus = (
        running_best_df.selectExpr(
            "*",
            "nvl(best.val_accuracy, 0D) AS best_accuracy",
            "-best.minus_epoch AS best_epoch",
        )
        .groupBy("run_id", "best_accuracy", "best_epoch")
        .agg(
            expr("min(if(best IS NULL, 0, position)) AS set_at"),
            expr("max(position) AS last_position"),
        )
        .groupBy("run_id")
        .agg(
            expr("max(last_position) AS logged"),
            expr(f"nvl({stopping_plateau_sql}, max({plateau_sql})) AS final"),
        )
    )
    return final_plateaus.selectExpr(
        "run_id",
        "int(logged) AS epochs_logged",
        f"int(least(logged, final.set_at + {patience})) AS epochs_used",
        "final.best_accuracy",
        "final.best_epoch",
        f"final.set_at + {patience} <= logged AS stopped_early",
    )


def build_dashboard(run_log: DataFrame) -> DataFrame:
    """Return one row per run with its time range, latest settings and metrics, and F1 rank within its experiment."""
    runs = materialize(_summarize_runs(run_log))
    ordered_runs = ordered.ordered_groups(
        runs, ["experiment"], ["nvl(-val_f1, double('inf'))", "run_id"]
    )
    f1_rank = expr("CASE WHEN val_f1 IS NOT NULL THEN int(place) END")
    return ordered_runs.with_rank("place").rows.withColumn("place", f1_rank)


def _summarize_runs(run_log: DataFrame) -> DataFrame:
    is_dashboard_key = " OR ".join(
        f"(kind = '{kind}' AND entry_key = '{key}')"
        for key, kind in _DASHBOARD_KEYS.items()
    )
    # Drop values that the dashboard does not use, such as long notes, before the shuffle.
    entries = run_log.selectExpr(
        "run_id",
        *RECENCY_COLUMNS,
        "experiment",
        f"CASE WHEN {is_dashboard_key} THEN entry_key END AS shown_key",
        f"CASE WHEN {is_dashboard_key} THEN text_value END AS shown_text",
        f"CASE WHEN {is_dashboard_key} THEN {finite_sql('num_value')} END AS shown_number",
    )
    aggregates = [
        f"max_by(experiment, {_RECENCY_KEY_SQL}) AS experiment",
        "count(*) AS n_entries",
        "min(logged_at) AS started_at",
        "max(logged_at) AS ended_at",
    ]
    for key, kind in _DASHBOARD_KEYS.items():
        value_col = "shown_number" if kind == "metric" else "shown_text"
        aggregates.append(
            f"max_by({value_col}, {_RECENCY_KEY_SQL}) FILTER (WHERE shown_key = '{key}') AS {key}"
        )
    return (
        ordered.distinct_by_group(entries, ["run_id"], "entry_id")
        .groupBy("run_id")
        .agg(*map(expr, aggregates))
    )
