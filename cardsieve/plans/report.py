"""Build and write the report artifacts for a single evaluation."""

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsieve.defaults import DEVICE
from cardsieve.models.base import Checkpoint
from cardsieve.operators import classification, evaluation, ranking, thresholds
from cardsieve.operators.ordered import OrderedGroups
from cardsieve.operators.schema import TrainingSchema
from cardsieve.runtime import files
from cardsieve.runtime.session import run_concurrently
from cardsieve.sources.run_log import Metric, Run
from cardsieve.sources.tables import write_table


@dataclass(frozen=True)
class Provenance:
    """The dataset and model sources of an evaluation. ``settings`` holds a published model's settings."""

    dataset: str
    model: str
    settings: dict[str, Any] = field(default_factory=dict)


def write_curves(
    scores: DataFrame, points: OrderedGroups, chosen_pos_index: int, report_dir: str
) -> None:
    """Write the threshold sweep and ROC and PR curves. ``points`` rank column 1 and are inverted for column 0."""
    if chosen_pos_index == 0:
        scores = scores.withColumn("margin", -col("margin"))
        points = ranking.invert_curve_points(points)
    sweep = thresholds.sweep_thresholds(thresholds.count_by_exit_step(scores))
    tasks = [
        lambda: write_table(
            sweep.drop("run_id"), f"{report_dir}/threshold_sweep", "csv"
        ),
        lambda: write_table(
            ranking.roc_curve(points).drop("run_id"), f"{report_dir}/roc_curve"
        ),
        lambda: write_table(
            ranking.precision_recall_curve(points).drop("run_id"),
            f"{report_dir}/pr_curve",
        ),
    ]
    run_concurrently(scores.sparkSession, tasks)


def write_class_report(counts: DataFrame, report_dir: str) -> None:
    """Write the text classification report and the confusion matrix from a single run's confusion counts."""
    spark = counts.sparkSession

    def write_text() -> None:
        rows = (
            classification.class_summary(counts)
            .select(classification.format_report())
            .collect()
        )
        files.write_text(
            spark,
            f"{report_dir}/classification_report.txt",
            "".join(f"{text}\n" for (text,) in rows),
        )

    matrix = classification.confusion_matrix(counts).drop("run_id")
    run_concurrently(
        spark,
        [
            write_text,
            lambda: write_table(matrix, f"{report_dir}/confusion_matrix", "csv"),
        ],
    )


def build_metrics_bundle(
    metrics: dict[str, Any],
    checkpoint: Checkpoint,
    schema: TrainingSchema,
    mismatch: dict,
    provenance: Provenance,
) -> dict[str, Any]:
    """Build the metrics bundle for an evaluation, omitting missing or null metrics."""
    model_info = checkpoint.model.describe()
    sweep = {
        key: metrics.get(column) for key, column in evaluation.SWEEP_METRICS.items()
    }
    return {
        "dataset": provenance.dataset,
        "model_checkpoint": f"{provenance.model}/{checkpoint.name}",
        "device": DEVICE,
        "input_size": model_info["input_size"],
        "norm_type": model_info["norm_type"],
        "hparams": {
            "hidden_size": model_info["hidden_size"],
            "num_layers": model_info["num_layers"],
            "dropout": provenance.settings.get("dropout"),
            "num_classes": model_info["num_classes"],
            "label_col": schema.label,
            "feature_names_used": schema.features,
        },
        "diagnostics": {"feature_mismatch": mismatch}
        | {name: metrics.get(name) for name in evaluation.DIAGNOSTICS},
        "metrics_argmax": {
            name: metrics[name]
            for name in evaluation.ARGMAX_METRICS
            if metrics.get(name) is not None
        },
        "metrics_threshold_sweep": {
            key: value for key, value in sweep.items() if value is not None
        },
    }


def build_run_record(
    run_id: int, bundle: dict[str, Any], provenance: Provenance
) -> Run:
    """Build the run log record for an evaluation, linked to the model's training run."""
    tags = {
        "phase": "evaluation",
        "dataset": provenance.dataset.rpartition("/")[2],
        "norm_type": bundle["norm_type"],
        "source_run_id": provenance.settings.get("tracking_run_id"),
    }
    params = {
        name: bundle["hparams"][name]
        for name in ("hidden_size", "num_layers", "dropout", "num_classes")
    }
    params |= {name: bundle[name] for name in ("input_size", "device")}
    params["checkpoint"] = bundle["model_checkpoint"].rpartition("/")[2]
    sweep = {
        evaluation.SWEEP_PREFIX + key: value
        for key, value in bundle["metrics_threshold_sweep"].items()
    }
    return Run(
        run_id,
        tags,
        params,
        [Metric(*item) for item in (bundle["metrics_argmax"] | sweep).items()],
    )
