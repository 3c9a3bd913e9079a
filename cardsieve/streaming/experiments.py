"""Streaming jobs over search trials and run logs: best trials, current run state and early-stopping signals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardsieve.defaults import EARLY_STOPPING_PATIENCE
from cardsieve.functions.numeric import finite_or_null
from cardsieve.operators import studies, tracking
from cardsieve.runtime.session import reused
from cardsieve.sources.batch_tables import KeyedTable
from cardsieve.streaming.curves import stream_updated_pages
from cardsieve.streaming.job import StreamJob

_STUDIES_SCHEMA = "study_id bigint, n_trials bigint, n_scored bigint, best_trial_number bigint, best_value double"
_RUN_STATE_SCHEMA = """
    run_id bigint, kind string, entry_key string, entry_id bigint, experiment string,
    text_value string, num_value double, step bigint, logged_at timestamp
"""
_EPOCHS_SCHEMA = "run_id bigint, epoch int, val_accuracy double, logged_at timestamp, entry_id bigint"
_EARLY_STOPPING_SCHEMA = """
    run_id bigint, epochs_logged int, epochs_used int, best_accuracy double, best_epoch int, stopped_early boolean
"""


def build_best_trials_job(trials_df: DataFrame, output_dir: str) -> StreamJob:
    """Build a job tracking each study's trial counts and best trial. Trial keys stay in state for deduplication."""
    table = KeyedTable(
        trials_df.sparkSession, f"{output_dir}/studies", _STUDIES_SCHEMA, ["study_id"]
    )
    deduplicated_df = studies.trial_results(trials_df).dropDuplicates(
        ["study_id", "trial_number"]
    )
    totals_df = deduplicated_df.groupBy("study_id").agg(
        expr("count(*) AS n_trials"),
        expr("count(objective) AS n_scored"),
        studies.winner().alias("best"),
    )
    best_trial_exprs = (
        "best.trial_number AS best_trial_number",
        "best.objective AS best_value",
    )
    best_trials_df = totals_df.selectExpr("* EXCEPT (best)", *best_trial_exprs)
    return StreamJob(
        best_trials_df, table.upsert, table.read, output_dir, "update", large_state=True
    )


def build_run_state_job(log_df: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that maintains the latest entry for each run, kind and key.

    The table resolves versions of a key by log time, so a micro-batch can upsert without looking up existing rows.
    """
    key_cols = ["run_id", "kind", "entry_key"]
    table = KeyedTable(
        log_df.sparkSession,
        f"{output_dir}/state",
        _RUN_STATE_SCHEMA,
        key_cols,
        newest_by=tracking.RECENCY_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(tracking.get_latest_entries(batch_df, key_cols), batch_id)

    return StreamJob(
        log_df.withColumn("num_value", finite_or_null("num_value")),
        process_batch,
        table.read,
        output_dir,
    )


def build_early_stopping_job(
    log_df: DataFrame,
    output_dir: str,
    patience: int = EARLY_STOPPING_PATIENCE,
    epochs_per_page: int = 4096,
) -> StreamJob:
    """Build a job tracking each run's early-stopping status. Late epochs can change it, so full curves are stored.

    The stateful operator emits each page updated by a micro-batch, which for most runs is the entire curve.
    Other pages are read from the curves table only for runs known to extend beyond their first page.
    """
    spark = log_df.sparkSession
    curves = KeyedTable(
        spark, f"{output_dir}/epochs", _EPOCHS_SCHEMA, ["run_id", "epoch"]
    )
    long_runs = KeyedTable(
        spark, f"{output_dir}/long_runs", "run_id bigint", ["run_id"]
    )
    signals = KeyedTable(
        spark, f"{output_dir}/signals", _EARLY_STOPPING_SCHEMA, ["run_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df) as epochs_df:
            curves.upsert(epochs_df, batch_id)
            long_runs.upsert(
                epochs_df.where(col("epoch") >= epochs_per_page)
                .select("run_id")
                .distinct(),
                batch_id,
            )
            multi_page_runs_df = long_runs.read(
                batch_id + 1, keys=epochs_df.select("run_id")
            )
            if not multi_page_runs_df.isEmpty():
                epochs_df = epochs_df.unionByName(
                    curves.read(batch_id, keys=multi_page_runs_df)
                )
            signals.upsert(
                tracking.detect_early_stopping(epochs_df, patience), batch_id
            )

    pages_df = stream_updated_pages(
        tracking.validation_entries(log_df), epochs_per_page
    )
    return StreamJob(
        pages_df, process_batch, signals.read, output_dir, "update", large_state=True
    )
