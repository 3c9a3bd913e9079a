"""Interfaces and data types shared by all model families."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field
from threading import Lock
from typing import Any, NamedTuple, Protocol, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cardsieve.errors import TrainingError
from cardsieve.operators.scaling import Scaler
from cardsieve.operators.schema import TrainingSchema

T = TypeVar("T")


class Model(Protocol):
    """A model whose entire state is a set of named tensors."""

    tensors: dict[str, np.ndarray]

    def logits(self, inputs: Sequence[str]) -> Column:
        """Return one logit per class, given a SQL expression per scaled feature. Null if any input is null."""

    def margin(self, inputs: Sequence[str]) -> Column:
        """Return the class 1 logit minus the class 0 logit."""

    def describe(self) -> dict[str, Any]:
        """Return ``input_size``, ``hidden_size``, ``num_layers``, ``norm_type`` and ``num_classes`` for reports."""


class Checkpoint(NamedTuple):
    """A model and the scaler fitted on its training data. The scaler also defines the feature order."""

    name: str
    model: Model
    scaler: Scaler


class EpochResult(NamedTuple):
    """Metrics for one training epoch."""

    train_loss: float
    train_accuracy: float | None = None
    val_loss: float | None = None
    val_accuracy: float | None = None


# Callback invoked at the end of each epoch with the epoch number and its metrics.
EpochListener = Callable[[int, EpochResult], None]


class FitResult(NamedTuple):
    """The model after the final epoch, and its training history."""

    model: Model
    epochs: list[EpochResult]


@dataclass(frozen=True)
class TrainingData:
    """Scaled training and validation sets with no missing values. ``class_sizes`` counts training rows per class."""

    train: DataFrame
    val: DataFrame
    schema: TrainingSchema
    class_sizes: dict[int, int]
    _derived: dict[Hashable, Any] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )
    _deriving: Lock = field(default_factory=Lock, init=False, compare=False, repr=False)

    def shared(self, compute: Callable[..., T], *args: Hashable) -> T:
        """Return ``compute(self, *args)``, memoized across all fits on this data, including concurrent ones."""
        with self._deriving:
            if (compute, args) not in self._derived:
                self._derived[compute, args] = compute(self, *args)
            return self._derived[compute, args]

    def class_weights(self) -> tuple[float, ...]:
        """Return balanced weights for classes 0 and 1, giving each class present the same total weight."""
        sizes = [self.class_sizes.get(label, 0) for label in (0, 1)]
        n_present = sum(size > 0 for size in sizes)
        if n_present == 0:
            raise TrainingError("There are no rows to train on")
        return tuple(sum(sizes) / (n_present * size) if size else 1.0 for size in sizes)

    def weight(self) -> Column:
        """Return a column with each row's class weight."""
        normal_weight, fraud_weight = self.class_weights()
        return when(col(self.schema.label) == 1, fraud_weight).otherwise(normal_weight)
