"""Streaming jobs that process all available input and stop. Reusing ``output_dir`` resumes the previous run."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.operators.schema import require_columns
from cardsieve.runtime.workspace import resolve_output_dir
from cardsieve.sources.model_store import ModelStore
from cardsieve.sources.tables import has_files, read_stream, read_table
from cardsieve.streaming import experiments, monitoring, transactions, uploads


def stream_score_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score transactions with the active model, deduplicating redelivered records."""
    checkpoint = ModelStore(spark, data_dir).load()
    # Validate first: with an explicit schema, a missing feature column would silently be read as nulls.
    if has_files(spark, data_dir, "card_txns"):
        require_columns(
            read_table(spark, data_dir, "card_txns"),
            checkpoint.scaler.features,
            "features",
        )
    txns = read_stream(spark, data_dir, "card_txns", schemas.CARD_TXNS_SCHEMA)
    return transactions.scores(
        txns, checkpoint, resolve_output_dir(spark, "live-scores", output_dir)
    ).catch_up()


def stream_feature_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each feature's counts, mean, standard deviation and range."""
    txns = read_stream(spark, data_dir, "card_txns", schemas.CARD_TXNS_SCHEMA)
    profile = transactions.build_feature_profile_job(
        txns, resolve_output_dir(spark, "live-profile", output_dir)
    ).catch_up()
    return profile.select(
        "feature",
        "n_rows",
        "n_missing",
        "n_values",
        "mean",
        "std",
        "data_min",
        "data_max",
    )


def stream_latest_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's latest ten transactions as a model input sequence, ordered by transaction time."""
    txns = read_stream(spark, data_dir, "card_txns", schemas.CARD_TXNS_SCHEMA)
    return transactions.build_latest_sequences_job(
        txns, resolve_output_dir(spark, "live-sequences", output_dir)
    ).catch_up()


def stream_ingest_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid rows from new uploads, quarantine invalid rows and return the per-upload ingestion summary."""
    csv_uploads = read_stream(
        spark, data_dir, "csv_uploads", schemas.CSV_UPLOADS_SCHEMA
    )
    return uploads.build_ingest_job(
        csv_uploads, resolve_output_dir(spark, "live-uploads", output_dir)
    ).catch_up()


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily fraud-class metrics for each run to monitor model degradation."""
    scores = read_stream(spark, data_dir, "run_scores", schemas.RUN_SCORES_SCHEMA)
    return monitoring.build_daily_metrics_job(
        scores, resolve_output_dir(spark, "live-metrics", output_dir)
    ).catch_up()


def stream_best_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each run's best decision threshold over all labelled scores received so far."""
    scores = read_stream(spark, data_dir, "run_scores", schemas.RUN_SCORES_SCHEMA)
    return monitoring.build_best_thresholds_job(
        scores, resolve_output_dir(spark, "live-thresholds", output_dir)
    ).catch_up()


def stream_best_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the trial count and current best trial for each hyperparameter search."""
    trials = read_stream(spark, data_dir, "search_trials", schemas.SEARCH_TRIALS_SCHEMA)
    return experiments.build_best_trials_job(
        trials, resolve_output_dir(spark, "live-studies", output_dir)
    ).catch_up()


def stream_run_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest value of each parameter, metric and tag for each run."""
    run_log = read_stream(spark, data_dir, "run_log", schemas.RUN_LOG_SCHEMA)
    return experiments.build_run_state_job(
        run_log, resolve_output_dir(spark, "live-runs", output_dir)
    ).catch_up()


def stream_early_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each run's early stopping signal. A late-arriving or corrected epoch can retract the signal."""
    run_log = read_stream(spark, data_dir, "run_log", schemas.RUN_LOG_SCHEMA)
    return experiments.build_early_stopping_job(
        run_log, resolve_output_dir(spark, "live-signals", output_dir)
    ).catch_up()
