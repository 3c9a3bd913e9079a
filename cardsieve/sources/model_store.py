"""Model persistence, using a tensor table and a scaler range table in the same directory.

A model must fit in memory, so tensor sizes are checked before any weights are loaded.
"""

import json
import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import batched, groupby, islice
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_size, col

from cardsieve.defaults import DEFAULT_CHECKPOINT, N_CLASSES
from cardsieve.errors import CheckpointError, SizeLimitError, MissingInputError
from cardsieve.models import logistic
from cardsieve.models.base import Checkpoint, Model
from cardsieve.models.network import Architecture, Network, infer_norm_type
from cardsieve.operators.registry import sidecar_settings
from cardsieve.operators.scaling import Scaler
from cardsieve.runtime import files
from cardsieve.runtime.session import run_concurrently, create_local_df
from cardsieve.schemas import FIXED_SCHEMAS
from cardsieve.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)

# Per-checkpoint limits on rows (tensors and features) and parameters. MAX_PARAMETERS also caps the total per pass.
MAX_CATALOG_ROWS = 100_000
MAX_PARAMETERS = 16_000_000

_WEIGHTS = "model_weights"
_SCALERS = "saved_scalers"
_SIDECAR = "model_info.json"
_MOST_MODELS_PER_PASS = 16

Shapes = dict[str, tuple[int, ...]]


@dataclass(frozen=True)
class TensorListing:
    """Tensor metadata for one checkpoint: declared shapes and stored element counts."""

    name: str
    shapes: Shapes
    sizes: dict[str, int]

    @classmethod
    def from_rows(cls, name: str, rows: Sequence[Row]) -> "TensorListing":
        """Build a listing from rows with ``tensor``, ``shape`` and ``size`` fields."""
        return cls(
            name,
            {row.tensor: tuple(row.shape) for row in rows},
            {row.tensor: row.size for row in rows},
        )

    @property
    def norm_type(self) -> str:
        """The normalisation type inferred from the tensor names."""
        return infer_norm_type(self.shapes)

    @property
    def n_parameters(self) -> int:
        """The total number of stored parameters."""
        return sum(self.sizes.values())

    def tensor_problem(self) -> str | None:
        """Return an error message if the tensors do not form a valid model, otherwise ``None``."""
        expected = self._expected_shapes()
        if not expected:
            return "there is no usable input layer"
        errors = {
            "missing": [name for name in expected if name not in self.shapes],
            "surplus": [name for name in self.shapes if name not in expected],
            "misshapen": [
                name
                for name, shape in expected.items()
                if name in self.shapes
                and (self.shapes[name] != shape or self.sizes[name] != math.prod(shape))
            ],
        }
        return (
            "; ".join(
                f"{kind} tensors: {', '.join(names)}"
                for kind, names in errors.items()
                if names
            )
            or None
        )

    def describe(self) -> dict[str, Any]:
        """Return the inferred model architecture as a dict. The tensors must be valid."""
        architecture = Architecture.infer(self.shapes) or Architecture(
            self.shapes[logistic.WEIGHT][1], 0, 0, "none"
        )
        return asdict(architecture)

    def width_problem(self, features: Sequence[str]) -> str | None:
        """Return an error message if the feature count differs from the input size. The tensors must be valid."""
        input_size = self.describe()["input_size"]
        if input_size != len(features):
            return f"it was trained on {input_size} features but its scaler lists {len(features)}"
        return None

    def status(
        self, features: Sequence[str] | None = None, n_classes: int | None = N_CLASSES
    ) -> str:
        """Return ``ok`` if the model is loadable and its feature and class counts match; warn on any other status."""
        if error := self.tensor_problem():
            status = "bad_tensors"
        elif n_classes not in (None, self.describe()["num_classes"]):
            status = "bad_tensors"
            error = f"it does not have {n_classes} outputs"
        elif features is not None and (error := self.width_problem(features)):
            status = "bad_features"
        elif self.n_parameters > MAX_PARAMETERS:
            status = "too_large"
            error = f"it has more than {MAX_PARAMETERS} parameters"
        else:
            return "ok"
        logger.warning("Checkpoint '%s' is left out: %s", self.name, error)
        return status

    def assemble(self, weights: dict[str, np.ndarray]) -> Model:
        """Build the model from flattened ``weights``. The tensors must be valid."""
        tensors = {
            name: weights[name].reshape(shape) for name, shape in self.shapes.items()
        }
        architecture = Architecture.infer(self.shapes)
        return (
            Network(architecture, tensors)
            if architecture
            else logistic.Logistic(tensors)
        )

    def _expected_shapes(self) -> Shapes:
        """Return the expected tensor shapes for the inferred model, starting with the input weight matrix."""
        if len(weight_shape := self.shapes.get(logistic.WEIGHT, ())) == 2:
            return logistic.Logistic.shapes(n_inputs=weight_shape[1])
        architecture = Architecture.infer(self.shapes)
        return architecture.shapes() if architecture else {}


@dataclass(frozen=True)
class ModelStore:
    """Reads and writes model checkpoints in a directory."""

    spark: SparkSession
    folder: str

    def load(self, name: str = DEFAULT_CHECKPOINT) -> Checkpoint:
        """Load a model and its scaler, raising ``CheckpointError`` with the reason if validation fails."""
        listing, scaler = run_concurrently(
            self.spark, [lambda: self._sound_listing(name), lambda: self._scaler(name)]
        )
        if error := listing.width_problem(scaler.features):
            raise self._refusal(name, error)
        return Checkpoint(name, self.fetch([listing])[name], scaler)

    def load_model(self, name: str = DEFAULT_CHECKPOINT) -> Model:
        """Load a model without its scaler."""
        return self.fetch([self._sound_listing(name)])[name]

    def load_scaler(self, name: str = DEFAULT_CHECKPOINT) -> Scaler:
        """Load a scaler without its model."""
        scaler = self._scaler(name)
        if not scaler.features:
            raise self._refusal(name, "it has no scaler")
        return scaler

    def save(self, checkpoint: Checkpoint) -> None:
        """Save a checkpoint, overwriting the existing weight and scaler tables."""
        tensor_rows = [
            (checkpoint.name, name, tensor.shape, tensor.astype(np.float32).ravel())
            for name, tensor in checkpoint.model.tensors.items()
        ]
        writes = [
            lambda: self._write(_WEIGHTS, tensor_rows),
            lambda: self.save_scaler(checkpoint.scaler, checkpoint.name),
        ]
        run_concurrently(self.spark, writes)

    def publish(self, checkpoint: Checkpoint, sidecar: dict[str, Any]) -> None:
        """Save a checkpoint with its metadata sidecar. The sidecar is written last and acts as a commit marker."""
        files.truncate_document(self.spark, f"{self.folder}/{_SIDECAR}")
        self.save(checkpoint)
        files.write_document(self.spark, f"{self.folder}/{_SIDECAR}", sidecar)

    def sidecar(self) -> dict[str, Any]:
        """Return the published model's metadata, or an empty dict if there is no sidecar file."""
        sidecar = files.read_document(self.spark, f"{self.folder}/{_SIDECAR}")
        if not sidecar and files.exists(self.spark, f"{self.folder}/{_SIDECAR}"):
            raise MissingInputError(
                f"The model in {self.folder} was not published to the end"
            )
        return sidecar or {}

    def settings(self) -> dict[str, Any]:
        """Return the sidecar's model settings under canonical names, regardless of its schema."""
        if not (sidecar := self.sidecar()):
            return {}
        settings_row = sidecar_settings(
            create_local_df(self.spark, [(json.dumps(sidecar),)], "body string")
        ).first()
        return {
            name: value
            for name, value in settings_row.asDict().items()
            if value not in (None, [])
        }

    def save_scaler(self, scaler: Scaler, name: str = DEFAULT_CHECKPOINT) -> None:
        """Save a scaler, overwriting the existing one."""
        self._write(
            _SCALERS,
            [
                (name, index, *feature_range)
                for index, feature_range in enumerate(scaler.ranges)
            ],
        )

    def catalog(self) -> Iterator[tuple[TensorListing, Scaler]]:
        """Yield each checkpoint's tensor listing and scaler in name order, without loading weights.

        A checkpoint with more than ``MAX_CATALOG_ROWS`` rows yields an empty listing, which fails validation.
        """
        catalog_df = self._measured().unionByName(
            read_table(self.spark, self.folder, _SCALERS), allowMissingColumns=True
        )
        for name, group in groupby(
            catalog_df.orderBy("checkpoint_name").toLocalIterator(),
            lambda row: row.checkpoint_name,
        ):
            rows = list(islice(group, MAX_CATALOG_ROWS + 1))
            if len(rows) > MAX_CATALOG_ROWS:
                yield TensorListing.from_rows(name, []), Scaler()
            elif tensor_rows := [row for row in rows if row.tensor is not None]:
                scaler = Scaler.from_rows(row for row in rows if row.tensor is None)
                yield TensorListing.from_rows(name, tensor_rows), scaler

    def fetch_in_passes(
        self, listings: Sequence[TensorListing]
    ) -> Iterator[dict[str, Model]]:
        """Load models in batches that fit in memory. Every listing must be loadable."""
        max_model_size = max((listing.n_parameters for listing in listings), default=1)
        return map(
            self.fetch,
            batched(
                listings, min(MAX_PARAMETERS // max_model_size, _MOST_MODELS_PER_PASS)
            ),
        )

    def fetch(self, listings: Sequence[TensorListing]) -> dict[str, Model]:
        """Load the models for validated listings, keyed by checkpoint name."""
        if sum(listing.n_parameters for listing in listings) > MAX_PARAMETERS:
            raise SizeLimitError(
                f"More than {MAX_PARAMETERS} parameters cannot be sent to every task"
            )
        is_requested = col("checkpoint_name").isin(
            [listing.name for listing in listings]
        )
        weights = defaultdict(dict)
        for row in (
            read_table(self.spark, self.folder, _WEIGHTS)
            .where(is_requested)
            .toArrow()
            .to_pandas()
            .itertuples()
        ):
            weights[row.checkpoint_name][row.tensor] = row.weights
        return {
            listing.name: listing.assemble(weights[listing.name])
            for listing in listings
        }

    def _measured(self) -> DataFrame:
        return (
            read_table(self.spark, self.folder, _WEIGHTS)
            .withColumn("size", array_size("weights"))
            .drop("weights")
        )

    def _scaler(self, name: str) -> Scaler:
        return Scaler.from_rows(
            _collect_checkpoint_rows(
                read_table(self.spark, self.folder, _SCALERS), name
            )
        )

    def _sound_listing(self, name: str) -> TensorListing:
        listing = TensorListing.from_rows(
            name, _collect_checkpoint_rows(self._measured(), name)
        )
        if error := listing.tensor_problem():
            raise self._refusal(name, error if listing.shapes else "it does not exist")
        return listing

    def _refusal(self, name: str, reason: str) -> CheckpointError:
        return CheckpointError(
            f"Cannot load checkpoint '{name}' from {self.folder}: {reason}"
        )

    def _write(self, table: str, rows: list[tuple]) -> None:
        df = create_local_df(self.spark, rows, FIXED_SCHEMAS[table])
        write_table(df.coalesce(1), f"{self.folder}/{table}.parquet")


def _collect_checkpoint_rows(table: DataFrame, name: str) -> list[Row]:
    rows = table.where(col("checkpoint_name") == name).head(MAX_CATALOG_ROWS + 1)
    if len(rows) > MAX_CATALOG_ROWS:
        raise SizeLimitError(
            f"A checkpoint may have at most {MAX_CATALOG_ROWS} tensors or features"
        )
    return rows
