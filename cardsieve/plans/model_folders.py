"""Evaluate each model on the dataset in its working folder, using its resolved settings.

All models are evaluated in a single plan. Models that cannot be evaluated get a status giving the reason.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    expr,
    lit,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from cardsieve.defaults import DEVICE, N_CLASSES
from cardsieve.functions import logits
from cardsieve.operators import (
    bundles,
    classification,
    evaluation,
    ranking,
    registry,
    uploads,
)
from cardsieve.plans.register import read_sidecar_files
from cardsieve.plans.uploads import score_and_materialize
from cardsieve.runtime.joins import join_lookup
from cardsieve.runtime.session import run_concurrently, create_local_df
from cardsieve.runtime.workspace import materialize, staged
from cardsieve.sources.model_store import ModelStore, TensorListing
from cardsieve.sources.run_log import RunLog
from cardsieve.sources.tables import write_table

_MODEL_KEY = ("model_id",)
_MODEL_DIMENSIONS = ("input_size", "hidden_size", "num_layers", "num_classes")
_HYPERPARAMETERS = ("hidden_size", "num_layers", "dropout", "num_classes")
_CLASSIFICATION_METRICS = (
    "n_rows",
    "support_pos",
    "support_neg",
    "accuracy",
    *classification.AVERAGED_METRICS,
)
_RANKING_METRICS = (
    *evaluation.DIAGNOSTICS,
    "roc_auc",
    "average_precision",
    *evaluation.SWEEP_METRICS.values(),
)


def evaluate_folders(
    model_files: DataFrame,
    store: ModelStore,
    output_dir: str,
    registry_dir: str | None = None,
) -> DataFrame:
    """Return one row per model with its ``status`` and, when that is ``ok``, its metrics.

    Each model uses the first checkpoint in ``store`` with matching dimensions. Sidecars written to
    ``registry_dir`` by ``register_models`` take precedence over those in the model folders. Writes ``bundles``
    and ``predictions`` for the evaluated models, and logs a run under each model's experiment.
    """
    spark = model_files.sparkSession
    if registry_dir is not None:
        model_files = model_files.unionByName(
            read_sidecar_files(spark, registry_dir), allowMissingColumns=True
        )
    listings = {}
    for listing, _ in store.catalog():
        if listing.status(n_classes=None) == "ok":
            listings.setdefault(
                tuple(listing.describe()[name] for name in _MODEL_DIMENSIONS), listing
            )

    models = staged(
        _with_status(registry.resolve_evaluation_configs(model_files), listings)
    )
    valid_models = models.where("status = 'ok'")
    checkpoint_specs = expr("array(struct(checkpoint_name, features, label_col))")
    logits_df = score_and_materialize(
        uploads.parse_rows_per_model(
            valid_models.withColumn("uses", checkpoint_specs), "model_id"
        ),
        store,
        [*listings.values()],
    )
    scores = logits_df.select(
        *("model_id", "row_no", expr("label AS y_true")),
        logits.argmax("logits").alias("y_pred"),
        when(size("logits") == N_CLASSES, logits.margin("logits")).alias("margin"),
    )
    metrics = materialize(
        _compute_model_metrics(valid_models.select(*_MODEL_KEY), scores)
    )
    _publish_reports(
        valid_models.drop("body").join(metrics, "model_id"), scores, output_dir
    )

    has_data_and_settings = "status NOT IN ('no_data', 'no_settings')"
    return models.join(metrics, "model_id", "left").selectExpr(
        *("model_id", "source", "experiment_name", "tracking_run_id", "status"),
        *(
            f"CASE WHEN {has_data_and_settings} THEN {name} END AS {name}"
            for name in ("label_col", "features", "missing")
        ),
        *(
            "CASE WHEN status = 'ok' THEN checkpoint_name END AS checkpoint_name",
            "n_rows",
            "accuracy",
            "f1_weighted",
        ),
    )


def _with_status(configs: DataFrame, listings: dict[tuple, TensorListing]) -> DataFrame:
    """Join models to checkpoints by their dimensions, and set ``status`` to the first failed check or ``ok``."""
    lookup_schema = ", ".join(
        [
            *(f"{name} int" for name in _MODEL_DIMENSIONS),
            "checkpoint_name string, norm_type string",
        ]
    )
    lookup_rows = [
        (*dimensions, listing.name, listing.norm_type)
        for dimensions, listing in listings.items()
    ]
    models = configs.withColumn("input_size", array_size("features"))
    return join_lookup(
        models,
        create_local_df(configs.sparkSession, lookup_rows, lookup_schema),
        _MODEL_DIMENSIONS,
        "left",
    ).selectExpr(
        "*",
        """CASE WHEN size(header) = 0 THEN 'no_data'
                WHEN source = 'none' THEN 'no_settings'
                WHEN size(missing) > 0 THEN 'missing_features'
                WHEN NOT array_contains(header, label_col) THEN 'no_label'
                WHEN checkpoint_name IS NULL THEN 'no_weights'
                ELSE 'ok' END AS status""",
    )


def _compute_model_metrics(models: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute argmax metrics per model (0 if it has no rows), plus AUC and threshold metrics for binary models."""
    class_metrics = classification.class_summary(
        classification.confusion_counts(scores, _MODEL_KEY), _MODEL_KEY
    )
    ranking_metrics = evaluation.evaluate(
        ranking.ranked_points(scores.where("margin IS NOT NULL"), _MODEL_KEY)
    )
    metrics = models.join(
        class_metrics.select(*_MODEL_KEY, *_CLASSIFICATION_METRICS), "model_id", "left"
    ).fillna(0, _CLASSIFICATION_METRICS)
    return metrics.join(
        ranking_metrics.select(*_MODEL_KEY, *_RANKING_METRICS), "model_id", "left"
    )


def _publish_reports(
    evaluated_models: DataFrame, scores: DataFrame, output_dir: str
) -> None:
    _, *metric_sections = evaluation.bundle_sections()
    bundle = struct(
        *(
            "model_id",
            "dataset",
            expr("checkpoint_name AS model_checkpoint"),
            lit(DEVICE).alias("device"),
        ),
        *("input_size", "norm_type"),
        struct(
            *_HYPERPARAMETERS, "label_col", expr("features AS feature_names_used")
        ).alias("hparams"),
        struct(
            expr("struct(missing, extra) AS feature_mismatch"), *evaluation.DIAGNOSTICS
        ).alias("diagnostics"),
        *metric_sections,
    )
    # The run ID is a content hash, so re-evaluating an unchanged model does not log a duplicate run.
    runs = evaluated_models.withColumn("body", to_json(bundle)).withColumnRenamed(
        "experiment_name", "experiment"
    )
    runs = materialize(
        runs.withColumn("run_id", shiftrightunsigned(xxhash64("body"), 1))
    )
    source_tags = runs.where("tracking_run_id IS NOT NULL").selectExpr(
        "run_id",
        "experiment",
        "'tag' AS kind",
        "'source_run_id' AS entry_key",
        "tracking_run_id AS text_value",
    )
    entries = bundles.log_entries(runs, ["run_id", "experiment"]).unionByName(
        source_tags, allowMissingColumns=True
    )

    scores_with_thresholds = join_lookup(
        scores,
        runs.select(*_MODEL_KEY, "chosen_pos_index", "best_threshold"),
        _MODEL_KEY,
    )
    predictions = scores_with_thresholds.select(
        *scores.drop("margin").columns, *evaluation.tuned_decisions()
    )
    tasks = [
        lambda: write_table(runs.select("body"), f"{output_dir}/bundles", "text"),
        lambda: write_table(predictions, f"{output_dir}/predictions", "csv"),
        lambda: RunLog.within(scores.sparkSession, output_dir).append(entries),
    ]
    run_concurrently(scores.sparkSession, tasks)
