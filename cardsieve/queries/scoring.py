"""Queries for scoring transactions with stored models and evaluating the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardsieve.defaults import LABEL, TXN_ID
from cardsieve.functions import outcomes
from cardsieve.models import scoring
from cardsieve.operators import sampling
from cardsieve.operators.classification import AVERAGED_METRICS
from cardsieve.operators.evaluation import DIAGNOSTICS
from cardsieve.operators.schema import require_columns
from cardsieve.plans import compare, evaluate, model_folders
from cardsieve.plans.prepare import complete_rows
from cardsieve.runtime.skew import ensure_parallelism
from cardsieve.runtime.workspace import resolve_output_dir
from cardsieve.sources.model_store import ModelStore
from cardsieve.sources.run_log import RunLog
from cardsieve.sources.tables import read_table, write_table


def score_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each transaction's fraud probability and predicted class from the active model."""
    scored = scoring.score(
        ensure_parallelism(read_table(spark, data_dir, "card_txns")),
        ModelStore(spark, data_dir).load(),
    )
    target_dir = resolve_output_dir(spark, "scores", output_dir)
    return write_table(
        scored.select(TXN_ID, "prob_fraud", "y_pred"), f"{target_dir}/scores"
    )


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction using the account's previous nine transactions as context."""
    scored = scoring.score_in_context(
        read_table(spark, data_dir, "card_txns"), ModelStore(spark, data_dir).load()
    )
    return scored.select("account_id", TXN_ID, "prob_fraud", "y_pred")


def evaluate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the active model's metrics and best threshold, write the full report and log the run."""
    report_dir = resolve_output_dir(spark, "evaluations", output_dir)
    run_log = RunLog.within(spark, report_dir)
    result = evaluate.evaluate_published(
        spark, data_dir, report_dir, run_log, input_path=f"{data_dir}/card_txns.parquet"
    )
    return result.summary.select(
        *("norm_type", "n_skipped", "support_pos", "support_neg", "accuracy"),
        *AVERAGED_METRICS,
        *DIAGNOSTICS,
        *("roc_auc", "average_precision", "best_threshold", "f1_at_best"),
    )


def sampled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active model's metrics from a stratified sample, at a fifth of the full scoring cost."""
    txns = read_table(spark, data_dir, "card_txns")
    checkpoint = ModelStore(spark, data_dir).load()
    features = checkpoint.scaler.features
    require_columns(txns, features, "features")
    complete_txns = complete_rows(
        txns.select(*dict.fromkeys([TXN_ID, LABEL, *features])), features
    )
    sample = sampling.stratified_sample(complete_txns, LABEL, [TXN_ID])
    return (
        scoring.score(sample.rows, checkpoint)
        .agg(*outcomes.outcome_counts(LABEL))
        .select(
            expr(f"{sum(sample.available.values())}L AS rows_available"),
            outcomes.metric_column("support_pos").alias("positives_used"),
            outcomes.metric_column("support_neg").alias("negatives_used"),
            *outcomes.OUTCOMES,
            *outcomes.metric_columns(*outcomes.FRAUD_METRICS),
        )
    )


def compare_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored checkpoint loads, and evaluate the valid ones on the same transactions."""
    return compare.compare_checkpoints(
        read_table(spark, data_dir, "card_txns"), ModelStore(spark, data_dir)
    )


def evaluate_model_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each model on the dataset in its directory, then write and log the reports.

    Return each model's metrics, or the reason it could not be evaluated.
    """
    model_files = read_table(spark, data_dir, "model_files")
    report_dir = resolve_output_dir(spark, "folder-evaluations", output_dir)
    return model_folders.evaluate_folders(
        model_files, ModelStore(spark, data_dir), report_dir
    )
