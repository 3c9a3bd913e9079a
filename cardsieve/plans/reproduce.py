"""Resumable end-to-end pipeline: prepare, search, publish and evaluate.

Each stage reads the previous stage's output and writes a completion marker. The marker stores
a fingerprint of the stage's parameters and upstream output, so a rerun resumes from the
first stage that is incomplete or whose inputs have changed.
"""

from __future__ import annotations

import json
import logging
import tomllib
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardsieve.errors import ConfigurationError, TrainingError
from cardsieve.models.space import parse_space
from cardsieve.operators.sampling import SplitRatios
from cardsieve.plans.evaluate import evaluate_published
from cardsieve.plans.prepare import PrepareSettings, prepare, read_raw
from cardsieve.plans.search import SearchSettings, publish, search
from cardsieve.plans.trials import COMPLETE
from cardsieve.runtime import files
from cardsieve.sources.run_log import RunLog, stable_id
from cardsieve.sources.tables import compute_listing_checksum, read_output_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Parameters:
    """Pipeline configuration loaded from a parameter file."""

    input_path: str
    output_dir: str
    prepare: PrepareSettings
    search: SearchSettings
    multi_line: bool = False

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Parameters:
        """Read a TOML or JSON file with input and output paths and optional ``prepare`` and ``search`` sections."""
        try:
            config = (json.loads if path.endswith(".json") else tomllib.loads)(
                files.read_text(spark, path)
            )
            prepare_config = {
                "file_format": "parquet",
                "complete_rows_only": True,
            } | config.pop("prepare", {})
            prepare_config["ratios"] = SplitRatios(**prepare_config.get("ratios", {}))
            search_config = config.pop("search", {})
            search_config["space"] = parse_space(search_config.get("space", {})) or None
            return cls(
                prepare=PrepareSettings(**prepare_config),
                search=SearchSettings(**search_config),
                **config,
            )
        except (TypeError, ValueError) as error:
            raise ConfigurationError(
                f"Invalid parameter file {path}: {error}"
            ) from error


def reproduce(spark: SparkSession, parameter_file: str) -> DataFrame:
    """Run any incomplete or stale stages and return the published model's predictions for the held-out rows."""
    parameters = Parameters.read(spark, parameter_file)
    root = parameters.output_dir
    dataset_dir = f"{root}/dataset"
    study_dir = f"{root}/study"
    model_dir = f"{root}/model"
    run_log = RunLog.within(spark, root)

    def run_prepare() -> None:
        raw_df = read_raw(
            spark, parameters.input_path, parameters.prepare, parameters.multi_line
        )
        prepare(raw_df, dataset_dir, parameters.prepare, keep_whole=False)

    def run_search() -> None:
        if (
            search(spark, dataset_dir, study_dir, parameters.search, run_log).best.state
            != COMPLETE
        ):
            raise TrainingError("Every trial of the search failed")

    def run_evaluate() -> dict[str, str]:
        # This pipeline trained the model on the same labels, so output index 1 is known to be the fraud class.
        result = evaluate_published(
            spark,
            model_dir,
            f"{root}/evaluations",
            run_log,
            dataset_dir,
            positive_column=1,
        )
        return {
            "folder": result.folder,
            "columns": result.predictions.schema.toNullable().toDDL(),
        }

    tracker = _StageTracker(
        spark, f"{root}/stages", compute_listing_checksum(spark, parameters.input_path)
    )
    tracker.run("prepare", [parameters.prepare, parameters.multi_line], run_prepare)
    tracker.run("search", parameters.search, run_search)
    tracker.run("publish", None, lambda: publish(spark, study_dir, model_dir))
    eval_result = tracker.run("evaluate", None, run_evaluate)
    return read_output_table(
        spark, f"{eval_result['folder']}/predictions", eval_result["columns"], "csv"
    )


@dataclass
class _StageTracker:
    """Track completion markers for sequential stages. ``upstream`` identifies the next stage's input."""

    spark: SparkSession
    folder: str
    upstream: int | str

    def run(self, name: str, settings: Any, action: Callable[[], Any]) -> Any:
        """Return the stage's JSON-serializable result, running the stage only if its marker is missing or stale."""
        fingerprint = stable_id(self.upstream, settings)
        marker_path = f"{self.folder}/{name}.json"
        marker = files.read_document(self.spark, marker_path)
        if marker and marker["fingerprint"] == fingerprint:
            logger.info("Stage %s is up to date", name)
        else:
            files.truncate_document(self.spark, marker_path)
            marker = {
                "fingerprint": fingerprint,
                "output_id": uuid.uuid4().hex,
                "result": action(),
            }
            files.write_document(self.spark, marker_path, marker)
        self.upstream = marker["output_id"]
        return marker["result"]
