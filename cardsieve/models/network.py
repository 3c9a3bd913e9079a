"""The fraud detection network: its architecture and a NumPy forward pass over Arrow batches.

An input layer feeds a stack of GRU layers, whose last output goes through three dense
layers. Without GRU layers it is a plain feed-forward network.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from cardsieve.defaults import N_CLASSES
from cardsieve.functions.shipping import register_module_by_value

RECURRENT_INPUT = "input_projection"
DENSE_INPUT = "dense_input"
NORM_EPSILON = 1e-5

# Layer name prefix and tensor names for each normalization type, in order of precedence.
_NORMS = {
    "batch": ("bn", ("weight", "bias", "running_mean", "running_var")),
    "layer": ("ln", ("weight", "bias")),
}
# Small enough for a batch's activations to fit in the CPU cache.
_BATCH_ROWS = 512
# Scaled inputs are roughly in [0, 1]. In float32, a magnitude above this could round away a sequence's other inputs.
_SINGLE_PRECISION_INPUT = 100

register_module_by_value(__name__)


def infer_norm_type(tensor_names: Iterable[str]) -> str:
    """Infer the normalization type (``batch``, ``layer`` or ``none``) from tensor names."""
    layers = {name.partition(".")[0] for name in tensor_names if "." in name}
    return next(
        (
            kind
            for kind, (prefix, _) in _NORMS.items()
            if layers & {f"{prefix}1", f"{prefix}2"}
        ),
        "none",
    )


@dataclass(frozen=True)
class Architecture:
    """The hyperparameters that determine a network's tensor shapes."""

    input_size: int
    hidden_size: int
    num_layers: int
    norm_type: str = "layer"
    num_classes: int = N_CLASSES

    @classmethod
    def infer(cls, shapes: dict[str, tuple[int, ...]]) -> Architecture | None:
        """Infer the architecture from tensor shapes, or return None if there is no valid input layer."""
        is_dense = f"{DENSE_INPUT}.weight" in shapes
        shape = shapes.get(f"{DENSE_INPUT if is_dense else RECURRENT_INPUT}.weight", ())
        if len(shape) != 2 or not all(shape):
            return None
        layers = {
            match[1]
            for name in shapes
            if (match := re.fullmatch(r"gru\.\w+_l(\d+)", name))
        }
        num_classes = max([N_CLASSES, *shapes.get("fc3.weight", ())[:1]])
        return cls(
            shape[1],
            shape[0],
            0 if is_dense else max(len(layers), 1),
            infer_norm_type(shapes),
            num_classes,
        )

    @property
    def input_layer(self) -> str:
        """The name of the first layer, which identifies a saved network as feed-forward or recurrent."""
        return RECURRENT_INPUT if self.num_layers else DENSE_INPUT

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return each tensor's shape, starting with the input weights. Weight matrices are [outputs, inputs]."""
        hidden = self.hidden_size
        widths = (self.input_size, hidden, hidden // 2, hidden // 4, self.num_classes)
        shapes = {}
        for name, inputs, outputs in zip(
            (self.input_layer, "fc1", "fc2", "fc3"),
            widths[:-1],
            widths[1:],
            strict=True,
        ):
            shapes |= {f"{name}.weight": (outputs, inputs), f"{name}.bias": (outputs,)}
        for suffix in (
            f"{kind}_l{layer}"
            for layer in range(self.num_layers)
            for kind in ("ih", "hh")
        ):
            shapes |= {
                f"gru.weight_{suffix}": (3 * hidden, hidden),
                f"gru.bias_{suffix}": (3 * hidden,),
            }
        prefix, tensor_names = _NORMS.get(self.norm_type, ("", ()))
        return shapes | {
            f"{prefix}{layer}.{name}": (widths[layer + 1],)
            for layer in (1, 2)
            for name in tensor_names
        }


@dataclass(frozen=True)
class Network:
    """A network and its weights. It is serialized to the executors in the UDF closure."""

    architecture: Architecture
    tensors: dict[str, np.ndarray]

    def describe(self) -> dict[str, Any]:
        """Return the architecture metadata used in reports."""
        return asdict(self.architecture)

    def logits(self, inputs: Sequence[str]) -> Column:
        """Return one logit per class for a single-step sequence."""

        def predict_logits(sequences: pa.Array) -> pa.Array:
            logits = self._logits_of(sequences)
            offsets = pa.array(range(0, logits.size + 1, logits.shape[1]), pa.int32())
            return pa.ListArray.from_arrays(
                offsets, logits.ravel(), mask=pa.array(np.isnan(logits).any(axis=1))
            )

        return arrow_udf(predict_logits, "array<double>")(_single_step_input(inputs))

    def margin(self, inputs: Sequence[str]) -> Column:
        """Return the margin for a single-step sequence."""
        return self.sequence_margin(_single_step_input(inputs))

    def sequence_margin(self, steps: Column) -> Column:
        """Return the margins of equal-length sequences, each given as a flattened array, oldest step first."""

        def predict_margins(sequences: pa.Array) -> pa.Array:
            return pa.array(
                logits_to_margins(self._logits_of(sequences)), from_pandas=True
            )

        return arrow_udf(predict_margins, "double")(steps)

    def forward(self, sequences: np.ndarray) -> np.ndarray:
        """Compute logits for a [sequence, step, feature] array, without clipping. A sequence with NaN yields NaN."""
        logits = np.full((len(sequences), self.architecture.num_classes), np.nan)
        max_abs = np.abs(sequences).max(axis=(1, 2))
        dtype_masks = {
            np.float32: max_abs <= _SINGLE_PRECISION_INPUT,
            np.float64: max_abs > _SINGLE_PRECISION_INPUT,
        }
        for dtype, mask in dtype_masks.items():
            for batch_indices in np.split(
                np.flatnonzero(mask), range(_BATCH_ROWS, mask.sum(), _BATCH_ROWS)
            ):
                # With one column per sequence, each gate is a contiguous block of rows.
                steps = (
                    sequences[batch_indices].transpose(1, 2, 0).astype(dtype, order="C")
                )
                logits[batch_indices] = self._head(self._last_output(steps)).T
        return logits

    def _logits_of(self, sequences: pa.Array) -> np.ndarray:
        logits = np.full((len(sequences), self.architecture.num_classes), np.nan)
        is_valid = sequences.is_valid().to_numpy(zero_copy_only=False)
        if is_valid.any():
            values = sequences.flatten().to_numpy(zero_copy_only=False)
            logits[is_valid] = self.forward(
                values.reshape(is_valid.sum(), -1, self.architecture.input_size)
            )
        return logits

    def _last_output(self, steps: np.ndarray) -> np.ndarray:
        states: list[np.ndarray | None] = [None] * self.architecture.num_layers
        for step in steps:
            x = np.maximum(
                self._affine(f"{self.architecture.input_layer}.{{}}", step), 0
            )
            for layer, state in enumerate(states):
                x = states[layer] = self._recurrent_step(layer, x, state)
        return x

    def _recurrent_step(
        self, layer: int, x: np.ndarray, state: np.ndarray | None
    ) -> np.ndarray:
        """Compute the next hidden state. The all-zero initial state is passed as None to skip a matrix product."""
        size = self.architecture.hidden_size
        input_proj = self._affine(f"gru.{{}}_ih_l{layer}", x)
        hidden_proj = self._affine(f"gru.{{}}_hh_l{layer}", state)
        gates = sigmoid(input_proj[: 2 * size] + hidden_proj[: 2 * size])
        candidate = np.tanh(
            input_proj[2 * size :] + gates[:size] * hidden_proj[2 * size :]
        )
        return candidate - gates[size:] * (
            candidate if state is None else candidate - state
        )

    def _head(self, x: np.ndarray) -> np.ndarray:
        for layer in (1, 2):
            x = np.maximum(
                self._normalised(layer, self._affine(f"fc{layer}.{{}}", x)), 0
            )
        return self._affine("fc3.{}", x)

    def _normalised(self, layer: int, x: np.ndarray) -> np.ndarray:
        if self.architecture.norm_type == "none":
            return x
        prefix, tensor_names = _NORMS[self.architecture.norm_type]
        weight, bias, *running_stats = (
            self.tensors[f"{prefix}{layer}.{name}"][:, None] for name in tensor_names
        )
        mean, variance = running_stats or (x.mean(axis=0), x.var(axis=0))
        return (x - mean) / np.sqrt(variance + NORM_EPSILON) * weight + bias

    def _affine(self, name_template: str, x: np.ndarray | None) -> np.ndarray:
        bias = self.tensors[name_template.format("bias")][:, None]
        return (
            bias
            if x is None
            else self.tensors[name_template.format("weight")] @ x + bias
        )


def logits_to_margins(logits: np.ndarray) -> np.ndarray:
    """Return the class 1 logit minus the class 0 logit for each row."""
    return logits[:, 1] - logits[:, 0]


def sigmoid(x: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(np.multiply(x, 0.5, out=out), out=out)
    result *= 0.5
    result += 0.5
    return result


def _single_step_input(inputs: Sequence[str]) -> Column:
    return expr(f"array({', '.join(f'double({sql})' for sql in inputs)})")
