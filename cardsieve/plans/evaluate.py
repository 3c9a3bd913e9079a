"""Evaluate a model on a table: score the rows once, compute metrics, and publish the report."""

import logging
import uuid
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cardsieve.defaults import EVALUATION_EXPERIMENT, LABEL, N_CLASSES, TXN_ID
from cardsieve.errors import CheckpointError, MissingInputError
from cardsieve.functions import logits, outcomes
from cardsieve.functions.sql_text import quoted
from cardsieve.models import scoring
from cardsieve.models.base import Checkpoint
from cardsieve.operators import classification, evaluation, ranking
from cardsieve.operators.schema import TrainingSchema
from cardsieve.plans import report
from cardsieve.runtime import files
from cardsieve.runtime.session import run_concurrently, create_local_df
from cardsieve.runtime.skew import ensure_parallelism
from cardsieve.runtime.workspace import materialize, staged
from cardsieve.sources.datasets import PreparedDataset
from cardsieve.sources.model_store import ModelStore
from cardsieve.sources.run_log import RunLog, stable_id
from cardsieve.sources.tables import read_csv_or_parquet, write_table

logger = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """An evaluation's output folder, single-row summary and predictions."""

    folder: str
    summary: DataFrame
    predictions: DataFrame


class _EvaluationResult(NamedTuple):
    """Metrics as both a dict and a single-row DataFrame, with the underlying predictions."""

    verdict: dict[str, Any]
    summary: DataFrame
    predictions: DataFrame


def evaluate_published(
    spark: SparkSession,
    model_dir: str,
    output_dir: str,
    run_log: RunLog,
    dataset_dir: str | None = None,
    input_path: str | None = None,
    positive_column: int | None = None,
) -> Evaluation:
    """Evaluate the active model in ``model_dir`` using its sidecar settings, in any supported format.

    The input is the raw table at ``input_path``. It defaults to the prepared dataset's first
    available split, in the order test, val, train.
    """
    store = ModelStore(spark, model_dir)
    settings = store.settings()
    checkpoint = store.load()
    features = checkpoint.scaler.features
    if tuple(settings.get("feature_names", features)) != features:
        raise CheckpointError(
            f"Sidecar and model in {model_dir} disagree about the feature order"
        )

    if input_path is not None:
        schema_fields = (
            f"{quoted(name)} double"
            for name in (*features, settings.get("label_col", LABEL))
        )
        df = read_csv_or_parquet(spark, input_path, ", ".join(schema_fields))
    elif dataset_dir is not None:
        dataset = PreparedDataset.open(spark, dataset_dir)
        split_name = dataset.held_out_split(spark)
        df = dataset.split(spark, split_name)
        input_path = f"{dataset.splits_path(dataset_dir)}/split={split_name}"
        checkpoint = checkpoint._replace(
            scaler=checkpoint.scaler.after(ModelStore(spark, dataset_dir).load_scaler())
        )
    else:
        raise MissingInputError(
            "Name an input table or a prepared dataset to evaluate on"
        )
    provenance = report.Provenance(input_path, model_dir, settings)
    return evaluate_table(
        df, checkpoint, output_dir, run_log, provenance, positive_column
    )


def evaluate_table(
    df: DataFrame,
    checkpoint: Checkpoint,
    output_dir: str,
    run_log: RunLog,
    provenance: report.Provenance,
    positive_column: int | None = None,
) -> Evaluation:
    """Evaluate a checkpoint on ``df`` and write the report to a new subdirectory of ``output_dir``.

    Rows with an unknown class label or a non-finite feature are counted in ``n_skipped``.
    For binary models, the output that ranks fraud better is the positive class unless ``positive_column`` is set.
    AUC and threshold metrics are not computed for multiclass models.
    """
    schema = TrainingSchema(
        checkpoint.scaler.features, provenance.settings.get("label_col", LABEL)
    )
    schema.check(df)
    mismatch = schema.mismatch(df.columns)
    if mismatch["extra"]:
        logger.info(
            "Columns that the model does not use: %s", ", ".join(mismatch["extra"])
        )
    report_dir = (
        f"{output_dir}/{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    )
    run_id = stable_id(report_dir)
    model_info = checkpoint.model.describe()

    tasks = [
        lambda: _score_and_materialize(df, checkpoint, schema.label, run_id),
        df.count,
    ]
    scores, n_rows = run_concurrently(df.sparkSession, tasks)
    if model_info["num_classes"] == N_CLASSES:
        metrics, summary, predictions = _evaluate_binary(
            scores, run_id, positive_column, report_dir
        )
        n_evaluated = metrics["support_pos"] + metrics["support_neg"]
    else:
        metrics, summary, predictions = _evaluate_multiclass(
            scores, model_info["num_classes"], report_dir
        )
        n_evaluated = metrics["n_rows"]

    bundle = report.build_metrics_bundle(
        metrics, checkpoint, schema, mismatch, provenance
    )
    files.write_document(df.sparkSession, f"{report_dir}/metrics.json", bundle)
    experiment = provenance.settings.get("experiment_name", EVALUATION_EXPERIMENT)
    run_log.append_runs(
        [report.build_run_record(run_id, bundle, provenance)], experiment
    )
    metadata_cols = {
        name: lit(model_info[name]) for name in ("norm_type", "num_classes")
    }
    summary = summary.withColumns(
        metadata_cols | {"n_skipped": expr(f"{n_rows - n_evaluated}L")}
    )
    return Evaluation(report_dir, summary, predictions)


def _score_and_materialize(
    df: DataFrame, checkpoint: Checkpoint, label: str, run_id: int
) -> DataFrame:
    """Score the valid rows as a single run, returning margins (binary) or predicted classes (multiclass).

    The result is materialized so that inference runs only once.
    """
    n_classes = checkpoint.model.describe()["num_classes"]
    labelled = ensure_parallelism(df.where(col(quoted(label)).isin(*range(n_classes))))
    id_cols = [TXN_ID] if TXN_ID in df.columns else []
    base_cols = [
        expr(f"{run_id}L AS run_id"),
        *id_cols,
        expr(f"int({quoted(label)}) AS y_true"),
    ]
    if n_classes == N_CLASSES:
        return staged(
            labelled.select(*base_cols, scoring.margin(checkpoint).alias("margin"))
        ).where("margin IS NOT NULL")
    logits_col = checkpoint.model.logits(
        [feature_range.scaled_sql() for feature_range in checkpoint.scaler.ranges]
    ).alias("logits")
    predictions = labelled.select(*base_cols, logits_col).withColumn(
        "y_pred", logits.argmax("logits")
    )
    return staged(predictions.drop("logits")).where("y_pred IS NOT NULL")


def _evaluate_binary(
    scores: DataFrame, run_id: int, positive_column: int | None, report_dir: str
) -> _EvaluationResult:
    """Compute binary metrics and write the predictions, curves, threshold sweep and classification report."""
    points = ranking.curve_points(scores).stored()
    metrics_df = evaluation.evaluate(points, positive_column)
    metric_rows = metrics_df.collect()
    metrics = (
        metric_rows[0].asDict()
        if metric_rows
        else _empty_metrics(run_id, metrics_df.columns)
    )
    summary = create_local_df(
        scores.sparkSession, [tuple(metrics.values())], metrics_df.schema.toNullable()
    )

    decision_params = {
        name: lit(metrics[name]).cast("double")
        for name in ("chosen_pos_index", "best_threshold")
    }
    predictions = scores.withColumns(decision_params).select(
        *scores.drop("run_id", "margin").columns,
        expr("int(margin > 0) AS y_pred"),
        *evaluation.tuned_decisions(),
    )
    tasks = [
        lambda: write_table(predictions, f"{report_dir}/predictions", "csv"),
        lambda: report.write_curves(
            scores, points, metrics["chosen_pos_index"], report_dir
        ),
        lambda: report.write_class_report(
            classification.counts_from_outcomes(summary), report_dir
        ),
    ]
    run_concurrently(scores.sparkSession, tasks)
    return _EvaluationResult(metrics, summary, predictions)


def _evaluate_multiclass(
    scores: DataFrame, n_classes: int, report_dir: str
) -> _EvaluationResult:
    """Summarize multiclass metrics with a ``confusion`` matrix, and write the predictions and classification report."""
    counts = materialize(classification.confusion_counts(scores))
    predictions = scores.select("y_true", "y_pred")
    metrics_df = classification.class_summary(counts).drop("run_id", "report")
    tasks = [
        metrics_df.collect,
        counts.collect,
        lambda: write_table(predictions, f"{report_dir}/predictions", "csv"),
        lambda: report.write_class_report(counts, report_dir),
    ]
    metric_rows, count_rows, *_ = run_concurrently(scores.sparkSession, tasks)
    metrics = (
        metric_rows[0].asDict() if metric_rows else dict.fromkeys(metrics_df.columns, 0)
    )
    confusion = [[0] * n_classes for _ in range(n_classes)]
    for row in count_rows:
        confusion[row.actual][row.predicted] = row.n_rows
    schema = f"{metrics_df.schema.toNullable().toDDL()}, confusion array<array<bigint>>"
    return _EvaluationResult(
        metrics,
        create_local_df(scores.sparkSession, [(*metrics.values(), confusion)], schema),
        predictions,
    )


def _empty_metrics(run_id: int, columns: list[str]) -> dict[str, Any]:
    zero_cols = (
        *outcomes.OUTCOMES,
        "support_pos",
        "support_neg",
        "accuracy",
        *classification.AVERAGED_METRICS,
    )
    return (
        dict.fromkeys(columns)
        | dict.fromkeys(zero_cols, 0)
        | {"run_id": run_id, "chosen_pos_index": 1}
    )
