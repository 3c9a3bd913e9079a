"""Jobs that ingest and score uploaded CSV files and evaluate a model on each file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit, when

from cardsieve.defaults import DEFAULT_CHECKPOINT, LABEL, SAMPLE_PERCENT, UPLOAD_LABEL
from cardsieve.errors import CheckpointError
from cardsieve.functions import logits, outcomes
from cardsieve.models import scoring
from cardsieve.models.base import Model
from cardsieve.operators import classification, sampling, uploads
from cardsieve.operators.schema import TrainingSchema
from cardsieve.plans.findings import quarantine_rows
from cardsieve.runtime.session import reused, run_concurrently
from cardsieve.runtime.workspace import materialize, staged
from cardsieve.sources.model_store import ModelStore, TensorListing
from cardsieve.sources.tables import write_table

_UPLOAD_KEY = ("upload_id",)


def load(
    uploads_df: DataFrame,
    output_dir: str,
    schema: TrainingSchema = uploads.UPLOAD_SCHEMA,
) -> DataFrame:
    """Write valid rows to ``rows`` and return them; write rejected files and lines to ``quarantine`` with a reason."""
    with reused(
        uploads.parse_lines(uploads.check_headers(uploads_df, schema), schema)
    ) as parsed_df:
        valid_df = write_table(uploads.accepted_rows(parsed_df), f"{output_dir}/rows")
        quarantine_rows(
            uploads.rejected_rows(parsed_df),
            f"{output_dir}/quarantine",
            "files or lines were set aside",
        )
    return valid_df


def published_schema(store: ModelStore) -> TrainingSchema | None:
    """Return the published model's upload schema in sidecar order, or None if the sidecar has no ``feature_names``."""
    settings = store.settings()
    if "feature_names" not in settings:
        return None
    return uploads.to_upload_schema(
        TrainingSchema(settings["feature_names"], settings.get("label_col", LABEL))
    )


def evaluate_published(
    uploads_df: DataFrame, store: ModelStore, output_dir: str
) -> DataFrame:
    """Run ``evaluate`` with the store's active model, using its sidecar's features or falling back to its scaler's."""
    schema = published_schema(store) or uploads.to_upload_schema(
        TrainingSchema(store.load_scaler().features, LABEL)
    )
    return evaluate(uploads_df, store.load_model(), output_dir, schema)


def score_by_model(
    uploads_df: DataFrame, store: ModelStore, output_dir: str
) -> DataFrame:
    """Score each valid row with every loadable checkpoint whose features are present in the row's file.

    Write and return the ``scores`` table, and quarantine incompatible (file, checkpoint) pairs in ``refused``.
    """
    sidecar_schema = published_schema(store)
    schemas = {}
    listings = []
    for listing, scaler in store.catalog():
        schema = TrainingSchema(
            tuple(name.upper() for name in scaler.features), UPLOAD_LABEL
        )
        schema = (
            sidecar_schema
            if sidecar_schema and listing.name == DEFAULT_CHECKPOINT
            else schema
        )
        if listing.status(schema.features) == "ok":
            schemas[listing.name] = schema
            listings.append(listing)

    checked_df = uploads.with_header(uploads_df.select("upload_id", "body")).withColumn(
        "uses", uploads.check_checkpoint_schemas(schemas)
    )
    rejected_df = checked_df.select("upload_id", "header", inline("uses")).where(
        "status != 'ok'"
    )
    rejected_df = rejected_df.selectExpr(
        "upload_id",
        "checkpoint_name",
        "status",
        "array_except(features, header) AS missing",
    )
    quarantine_rows(
        rejected_df,
        f"{output_dir}/refused",
        "pairs of upload and checkpoint were refused",
    )

    compatible_df = checked_df.withColumn(
        "uses", expr("filter(uses, use -> use.status = 'ok')")
    )
    logits_df = score_and_materialize(
        uploads.parse_rows_per_model(compatible_df, "upload_id"), store, listings
    )
    scores = scoring.with_prediction(logits_df, logits.margin("logits")).drop(
        "logits", "margin"
    )
    return write_table(scores, f"{output_dir}/scores")


def score_and_materialize(
    df: DataFrame, store: ModelStore, listings: Sequence[TensorListing]
) -> DataFrame:
    """Score and materialize ``uploads.parse_rows_per_model`` rows, replacing features with checkpoint ``logits``."""
    df = staged(df)
    scored_df = (
        df.limit(0)
        .drop("features")
        .withColumn("logits", lit(None).cast("array<double>"))
    )
    for models in store.fetch_in_passes(listings):
        scored_df = scored_df.union(staged(scoring.with_own_logits(df, models)))
    return scored_df


def evaluate(
    uploads_df: DataFrame,
    model: Model,
    output_dir: str,
    schema: TrainingSchema = uploads.UPLOAD_SCHEMA,
) -> DataFrame:
    """Evaluate a model on a stratified sample of each file. Features must already be scaled.

    Quarantine rejected files, and write a confusion matrix and classification report for each accepted file.
    """
    scoring.require_two_classes(model)
    input_size = model.describe()["input_size"]
    if input_size != len(schema.features):
        raise CheckpointError(
            f"The model takes {input_size} features, but uploads bring {len(schema.features)}"
        )
    sample_percent = expr(
        f"if(sample_percent BETWEEN 1 AND 100, sample_percent, {SAMPLE_PERCENT})"
    )
    checked_df = uploads.check_headers(uploads_df, schema).withColumn(
        "percent_used", sample_percent
    )
    is_valid = expr("status = 'ok'")

    counts = checked_df.join(
        _sampled_confusion_counts(checked_df.where(is_valid), model, schema),
        "upload_id",
        "left",
    )
    metrics = {
        "percent_used": col("percent_used"),
        "rows_available": col("rows_available"),
        "rows_used": expr("tn + fp + fn + tp"),
        "positives_used": expr("fn + tp"),
        **{name: col(name) for name in outcomes.OUTCOMES},
        **{name: outcomes.metric_column(name) for name in outcomes.FRAUD_METRICS},
    }
    report = counts.fillna(0, ["rows_available", *outcomes.OUTCOMES]).select(
        "upload_id",
        "status",
        "missing",
        *(when(is_valid, value).alias(name) for name, value in metrics.items()),
    )
    report = materialize(report)
    _write_reports(report, output_dir)
    return report.drop("missing")


def _sampled_confusion_counts(
    uploads_df: DataFrame, model: Model, schema: TrainingSchema
) -> DataFrame:
    """For each file with valid rows, return the valid row count and confusion counts on a stratified sample."""
    keep_columns = ["percent_used"]
    valid_df = staged(
        uploads.accepted_rows(
            uploads.parse_lines(uploads_df, schema, keep_columns), keep_columns
        )
    )
    sample_df = sampling.sample_strata(
        valid_df, ["upload_id", "label"], key="row_no", percent="percent_used"
    )
    margin = model.margin(
        [f"features[{index}]" for index in range(len(schema.features))]
    )
    counts = (
        scoring.with_prediction(sample_df, margin)
        .groupBy("upload_id")
        .agg(*outcomes.outcome_counts("label"))
    )
    return (
        valid_df.groupBy("upload_id")
        .agg(expr("count(*) AS rows_available"))
        .join(counts, "upload_id", "left")
    )


def _write_reports(report: DataFrame, output_dir: str) -> None:
    counts = classification.counts_from_outcomes(report, _UPLOAD_KEY)
    text_reports = classification.format_titled_reports(
        classification.class_summary(counts, _UPLOAD_KEY), "upload_id"
    )
    rejected_df = report.where("status != 'ok'").select(
        "upload_id", "status", "missing"
    )
    write_actions = [
        lambda: quarantine_rows(
            rejected_df, f"{output_dir}/refused", "uploads were refused"
        ),
        lambda: write_table(
            classification.confusion_matrix(counts, _UPLOAD_KEY),
            f"{output_dir}/confusion_matrices",
        ),
        lambda: write_table(
            text_reports, f"{output_dir}/classification_reports", "text"
        ),
    ]
    run_concurrently(report.sparkSession, write_actions)
