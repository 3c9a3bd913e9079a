"""Queries for validating, loading and scoring CSV files uploaded for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import uploads
from cardsieve.plans import uploads as upload_plans
from cardsieve.plans.findings import quarantine_rows
from cardsieve.runtime.workspace import resolve_output_dir
from cardsieve.sources.model_store import ModelStore
from cardsieve.sources.tables import read_table


def check_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against the training schema and report missing and extra columns."""
    return _read_checked_uploads(spark, data_dir).select(
        "upload_id", "status", "n_columns", "missing", "extra", "label_guess"
    )


def infer_upload_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and non-null count for each column of each uploaded file."""
    return uploads.infer_types(_read_checked_uploads(spark, data_dir))


def load_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return all valid rows as one typed table, and quarantine the rest with rejection reasons."""
    return upload_plans.load(
        read_table(spark, data_dir, "csv_uploads"),
        resolve_output_dir(spark, "uploads", output_dir),
    )


def scale_known_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale the expected feature columns within each file, and warn about missing columns."""
    checked_uploads = _read_checked_uploads(spark, data_dir)
    target_dir = resolve_output_dir(spark, "uploads", output_dir)
    quarantine_rows(
        uploads.absent_columns(checked_uploads),
        f"{target_dir}/absent_columns",
        "uploads lack wanted columns",
    )
    return uploads.scale_per_file(checked_uploads)


def evaluate_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the active model on a stratified sample of each file and write a report per file."""
    csv_uploads = read_table(spark, data_dir, "csv_uploads")
    model = ModelStore(spark, data_dir).load_model()
    return upload_plans.evaluate(
        csv_uploads, model, resolve_output_dir(spark, "upload-reports", output_dir)
    )


def score_uploads_by_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score valid rows with each stored model whose features are present in the file, and write the scores."""
    csv_uploads = read_table(spark, data_dir, "csv_uploads")
    target_dir = resolve_output_dir(spark, "upload-scores", output_dir)
    return upload_plans.score_by_model(
        csv_uploads, ModelStore(spark, data_dir), target_dir
    )


def _read_checked_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.check_headers(read_table(spark, data_dir, "csv_uploads"))
