"""Class-weighted logistic regression, trained with MLlib and scored with a native column expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, lit, when

from cardsieve.defaults import N_CLASSES
from cardsieve.errors import TrainingError
from cardsieve.functions.numeric import vector
from cardsieve.functions.sql_text import literal
from cardsieve.models.base import EpochResult, FitResult, TrainingData

WEIGHT = "linear.weight"
BIAS = "linear.bias"


@dataclass(frozen=True)
class Logistic:
    """A binary logistic regression model."""

    tensors: dict[str, np.ndarray]

    @staticmethod
    def shapes(n_inputs: int) -> dict[str, tuple[int, ...]]:
        """Return the tensor shapes for a model with ``n_inputs`` features."""
        return {WEIGHT: (1, n_inputs), BIAS: (1,)}

    @property
    def coefficients(self) -> list[float]:
        """One coefficient per scaled feature."""
        return self.tensors[WEIGHT][0].tolist()

    @property
    def intercept(self) -> float:
        """The margin of a row whose scaled features are all 0."""
        return self.tensors[BIAS].item()

    def logits(self, inputs: Sequence[str]) -> Column:
        """Return the logits: zero for class 0 and the margin for class 1."""
        margin = self.margin(inputs)
        return when(margin.isNotNull(), array(lit(0.0), margin))

    def margin(self, inputs: Sequence[str]) -> Column:
        """Return the weighted sum of the inputs plus the intercept."""
        terms = [
            f"{literal(weight)} * ({sql})"
            for weight, sql in zip(self.coefficients, inputs, strict=True)
        ]
        return expr(" + ".join([literal(self.intercept), *terms]))

    def describe(self) -> dict[str, Any]:
        """Return the architecture metadata used in reports."""
        sizes = {
            "input_size": len(self.coefficients),
            "hidden_size": 0,
            "num_layers": 0,
        }
        return sizes | {"norm_type": "none", "num_classes": N_CLASSES}


def fit_logistic(
    data: TrainingData,
    penalty: float = 1e-5,
    l1_ratio: float = 0.0,
    max_iterations: int = 200,
    tolerance: float = 1e-4,
) -> FitResult:
    """Minimize the class-weighted mean log loss plus an elastic net penalty, with MLlib standardization disabled.

    Each epoch in the result holds the objective value for one optimizer iteration.
    """
    if not all(data.class_sizes.get(label) for label in (0, 1)):
        raise TrainingError("A logistic model needs rows of both classes")
    train_df = data.train.select(
        array_to_vector(vector(data.schema.features)).alias("features"),
        col(data.schema.label).alias("label"),
        data.weight().alias("weight"),
    )
    fitted = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        elasticNetParam=l1_ratio,
        maxIter=max_iterations,
        tol=tolerance,
        standardization=False,
    ).fit(train_df)
    model = Logistic(
        {
            WEIGHT: fitted.coefficients.toArray()[None, :],
            BIAS: np.array([fitted.intercept]),
        }
    )
    return FitResult(
        model, [EpochResult(objective) for objective in fitted.summary.objectiveHistory]
    )
