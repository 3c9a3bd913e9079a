"""Streaming jobs over labelled scores: daily metrics and the best threshold for each run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, histogram_numeric, inline, lit

from cardsieve.functions import outcomes
from cardsieve.functions.numeric import utc_date
from cardsieve.operators import ranking, thresholds
from cardsieve.sources.batch_tables import KeyedTable
from cardsieve.streaming.job import StreamJob

_DAILY_METRICS_SCHEMA = """
    run_id bigint, score_day date, tn bigint, fp bigint, fn bigint, tp bigint,
    accuracy double, precision double, recall double, f1 double
"""
_THRESHOLDS_SCHEMA = """
    run_id bigint, step_no int, best_threshold double, f1_weighted double, precision double, recall double,
    accuracy double
"""


def build_daily_metrics_job(scores: DataFrame, output_dir: str) -> StreamJob:
    """Upsert confusion counts and fraud-class metrics per run and UTC day. State is four counters per group."""
    table = KeyedTable(
        scores.sparkSession,
        f"{output_dir}/days",
        _DAILY_METRICS_SCHEMA,
        ["run_id", "score_day"],
    )
    valid_df = ranking.filter_binary_rows(scores.where("scored_at IS NOT NULL"))
    daily_counts = valid_df.groupBy("run_id", utc_date("scored_at").alias("score_day"))
    daily_counts = daily_counts.agg(
        *outcomes.outcome_counts(predicted="int(margin > 0)")
    )
    metrics_df = daily_counts.select(
        "*", *outcomes.metric_columns(*outcomes.FRAUD_METRICS)
    )
    return StreamJob(metrics_df, table.upsert, table.read, output_dir, "update")


def build_best_thresholds_job(scores: DataFrame, output_dir: str) -> StreamJob:
    """Upsert each run's best threshold, computed exactly from a state of at most 200 counts per run."""
    table = KeyedTable(
        scores.sparkSession, f"{output_dir}/thresholds", _THRESHOLDS_SCHEMA, ["run_id"]
    )
    # With one bin per (exit step, class) pair, the histogram never merges bins, so its counts are exact.
    bin_index = (2 * thresholds.exit_step() + col("y_true")).cast("double")
    histogram = histogram_numeric(bin_index, lit(2 * (thresholds.N_STEPS + 1))).alias(
        "cells"
    )
    histograms_df = ranking.filter_binary_rows(scores).groupBy("run_id").agg(histogram)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bins = batch_df.select("run_id", inline("cells")).selectExpr(
            "run_id", "int(rint(x)) AS cell", "bigint(y) AS n"
        )
        counts = bins.groupBy("run_id", expr("int(cell DIV 2) AS exit_step")).agg(
            expr("sum(n * (cell % 2)) AS pos"), expr("sum(n * (1 - cell % 2)) AS neg")
        )
        table.upsert(thresholds.best_thresholds(counts), batch_id)

    return StreamJob(
        histograms_df, process_batch, table.read, output_dir, "update", large_state=True
    )
