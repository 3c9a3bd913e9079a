"""Evaluation metrics computed from each run's raw model outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from cardsieve.defaults import OPERATING_THRESHOLD
from cardsieve.functions import outcomes
from cardsieve.operators import (
    binned_ranking,
    classification,
    evaluation,
    ranking,
    thresholds,
)
from cardsieve.plans import compare
from cardsieve.runtime.workspace import materialize, resolve_output_dir, staged
from cardsieve.sources.run_log import RunLog
from cardsieve.sources.tables import read_table, write_table

_SCORE_COLUMNS = ("run_id", "txn_id", "y_true")


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class probabilities and predicted class for each scored row."""
    scores = classification.with_probabilities(
        read_table(spark, data_dir, "run_scores")
    )
    return scores.select(*_SCORE_COLUMNS, "probabilities", "y_pred")


def flag_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows to review: those with a fraud probability at or above the operating threshold."""
    scores = ranking.with_margin(read_table(spark, data_dir, "run_scores"))
    return thresholds.flagged(scores, OPERATING_THRESHOLD).select(
        *_SCORE_COLUMNS, "prob_pos", "y_pred"
    )


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and class-balanced log loss per run."""
    return classification.log_loss(read_table(spark, data_dir, "run_scores"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, with row percentages."""
    return classification.confusion_matrix(_confusion_counts(spark, data_dir))


def argmax_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and its weighted and macro-averaged precision, recall and F1."""
    return classification.class_summary(_confusion_counts(spark, data_dir)).drop(
        "report"
    )


def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each run's per-class and average precision, recall and F1, and write the reports as text."""
    summary = materialize(
        classification.class_summary(_confusion_counts(spark, data_dir)).select(
            "run_id", "report"
        )
    )
    target_dir = resolve_output_dir(spark, "reports", output_dir)
    write_table(
        classification.format_titled_reports(summary, "run_id"),
        f"{target_dir}/classification_reports",
        "text",
    )
    return summary.select("run_id", inline("report"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run."""
    return ranking.compute_auc_metrics(_read_binary_scores(spark, data_dir)).select(
        "run_id", "n_pos", "n_neg", "roc_auc"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per run with guaranteed bounds, without shuffling the scores."""
    return binned_ranking.bounded_auc(_read_binary_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision per run, which is more informative than ROC AUC when fraud is rare."""
    return ranking.compute_auc_metrics(_read_binary_scores(spark, data_dir)).select(
        "run_id", "n_pos", "n_neg", "average_precision"
    )


def positive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which of each run's two outputs is the fraud class, to detect models with swapped classes."""
    auc_df = ranking.compute_auc_metrics(_read_binary_scores(spark, data_dir))
    return auc_df.selectExpr(
        "run_id", "1 - roc_auc AS auc_col0", "roc_auc AS auc_col1", "chosen_pos_index"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve, dropping redundant intermediate points."""
    return ranking.roc_curve(ranking.curve_points(_read_binary_scores(spark, data_dir)))


def thinned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC curve, downsampled to 101 points for plotting."""
    return binned_ranking.downsampled_roc_curve(_read_binary_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact precision-recall curve."""
    return ranking.precision_recall_curve(
        ranking.curve_points(_read_binary_scores(spark, data_dir))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run at 99 thresholds to show the trade-off between false negatives and false positives."""
    return thresholds.sweep_thresholds(
        thresholds.count_by_exit_step(_read_binary_scores(spark, data_dir))
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes weighted F1 for each run."""
    return thresholds.best_thresholds(
        thresholds.count_by_exit_step(_read_binary_scores(spark, data_dir))
    )


def evaluate_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each binary classification run, write its artifact bundle and log its metrics."""
    scores = read_table(spark, data_dir, "run_scores")
    target_dir = resolve_output_dir(spark, "verdicts", output_dir)
    return compare.evaluate_runs(
        scores, target_dir, RunLog.within(spark, target_dir)
    ).select(
        *("run_id", "support_pos", "support_neg", "accuracy", "f1_weighted"),
        *("chosen_pos_index", "roc_auc", "average_precision"),
        *evaluation.SWEEP_METRICS.values(),
    )


def predictions_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return inferred positive-class probabilities and predictions at each run's best threshold; write them as CSV."""
    scores = _read_binary_scores(spark, data_dir)
    metrics = evaluation.evaluate(ranking.ranked_points(scores)).select(
        "run_id", "chosen_pos_index", "best_threshold"
    )
    predictions = evaluation.predictions(scores, materialize(metrics))
    predictions = predictions.select(
        *_SCORE_COLUMNS, "y_pred", "prob_pos", "best_threshold", "y_pred_at_best_t"
    )
    write_table(
        predictions,
        f"{resolve_output_dir(spark, 'predictions', output_dir)}/predictions",
        "csv",
    )
    return predictions


def metrics_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud-class metrics per run and payment channel to find where a model underperforms."""
    scores = _read_binary_scores(spark, data_dir)
    txns = read_table(spark, data_dir, "card_txns")
    # Materialize the join because ranking scans its input more than once.
    segments = ranking.compute_auc_metrics(
        staged(evaluation.with_segment(scores, txns, "channel")), ["run_id", "channel"]
    )
    metric_columns = outcomes.metric_columns(*outcomes.FRAUD_METRICS)
    return segments.select(
        "run_id", "channel", *outcomes.OUTCOMES, *metric_columns, "roc_auc"
    )


def _read_binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.filter_binary_rows(read_table(spark, data_dir, "run_scores"))


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "run_scores")
    return classification.confusion_counts(classification.labelled_predictions(scores))
