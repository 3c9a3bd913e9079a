"""Register trained models for evaluation by writing a sidecar and a checkpoint alias for each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cardsieve.defaults import EVALUATION_EXPERIMENT
from cardsieve.operators import bundles, registry
from cardsieve.plans.findings import quarantine_rows
from cardsieve.runtime.session import run_concurrently
from cardsieve.runtime.workspace import materialize
from cardsieve.sources.batch_tables import KeyedTable
from cardsieve.sources.tables import (
    find_first_existing_path,
    read_output_table,
    write_table,
)


def alias_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table mapping each model to its checkpoint. Models absent from a later run keep their alias."""
    return KeyedTable(
        spark,
        f"{output_dir}/aliases",
        "model_id bigint, checkpoint_path string",
        ["model_id"],
    )


def register_models(model_files: DataFrame, output_dir: str) -> DataFrame:
    """Extract each model's metadata, write the ``sidecars``, upsert the ``aliases``, and return the metadata."""
    spark = model_files.sparkSession
    models = materialize(registry.extract_model_metadata(model_files))
    sidecars = models.select(
        "model_id",
        expr("struct(hidden_size, num_layers, dropout) AS best_params"),
        "num_classes",
        lit(EVALUATION_EXPERIMENT).alias("experiment_name"),
        *("feature_names", "label_col", "checkpoint_path"),
    )
    issues = models.selectExpr(
        "model_id", "study_unreadable", "checkpoint_path IS NULL AS checkpoint_missing"
    )
    issues = issues.where("study_unreadable OR checkpoint_missing")
    tasks = [
        lambda: write_table(sidecars, f"{output_dir}/sidecars", "json"),
        lambda: _upsert_aliases(models, alias_table(spark, output_dir)),
        lambda: quarantine_rows(
            issues,
            f"{output_dir}/warnings",
            "models have an unreadable study or no checkpoint",
        ),
    ]
    run_concurrently(spark, tasks)
    return models.drop("study_unreadable")


def registered_models(spark: SparkSession, registry_dir: str) -> DataFrame:
    """Read each model's ``feature_names`` and ``checkpoint_path`` from the output of ``register_models``."""
    path = find_first_existing_path(spark, [f"{registry_dir}/sidecars"])
    sidecars = read_output_table(
        spark, path, "model_id bigint, feature_names array<string>", "json"
    )
    return sidecars.join(alias_table(spark, registry_dir).read(), "model_id", "left")


def read_sidecar_files(spark: SparkSession, registry_dir: str) -> DataFrame:
    """Read stored sidecars as model file rows, with a far-future timestamp so they supersede other versions."""
    return spark.read.text(
        find_first_existing_path(spark, [f"{registry_dir}/sidecars"])
    ).select(
        expr("0L AS file_id"),
        expr("bigint(get_json_object(value, '$.model_id')) AS model_id"),
        lit(registry.SIDECAR).alias("file_path"),
        expr("timestamp'9999-01-01' AS modified_at"),
        expr("value AS body"),
    )


def diagnose_evaluations(
    reports: DataFrame, model_files: DataFrame, registry_dir: str
) -> DataFrame:
    """Check metrics bundles against the models registered in ``registry_dir`` and their tuning studies."""
    models = registered_models(reports.sparkSession, registry_dir)
    models = models.join(registry.best_trial_values(model_files), "model_id", "full")
    return bundles.diagnoses(reports, materialize(models))


def _upsert_aliases(models: DataFrame, aliases: KeyedTable) -> None:
    current = models.where("checkpoint_path IS NOT NULL").select(
        "model_id", "checkpoint_path"
    )
    changed = current.join(aliases.read(), current.columns, "left_anti")
    if not changed.isEmpty():
        aliases.upsert(changed, aliases.next_batch_id())
