"""Validate and align a table's columns against a model's training schema, without reading any data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from cardsieve.defaults import LABEL
from cardsieve.errors import SchemaError
from cardsieve.functions.sql_text import quoted

logger = logging.getLogger(__name__)

NUMERIC = "numeric"
CATEGORICAL = "categorical"
DATETIME = "datetime"
OTHER = "other"


@dataclass(frozen=True)
class TrainingSchema:
    """A model's input features, in order, and its label column."""

    features: tuple[str, ...]
    label: str

    @classmethod
    def capture(
        cls, columns: Sequence[str], label: str = LABEL, ignore: Sequence[str] = ()
    ) -> TrainingSchema:
        """Capture the schema of a training table. If ``label`` is missing, use the last column as the label."""
        label_col = label if label in columns else columns[-1]
        return cls(
            tuple(name for name in columns if name != label_col and name not in ignore),
            label_col,
        )

    def mismatch(self, columns: Sequence[str]) -> dict[str, list[str]]:
        """Return a table's ``missing`` features and ``extra`` columns."""
        return {
            "missing": [name for name in self.features if name not in columns],
            "extra": [
                name
                for name in columns
                if name not in self.features and name != self.label
            ],
        }

    def check(self, df: DataFrame) -> None:
        """Raise ``SchemaError`` if any feature or the label is missing."""
        require_columns(df, self.features, "features")
        require_columns(df, [self.label], "the label")


def align_to_schema(
    df: DataFrame, schema: TrainingSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, the features cast to float in training order, and the label cast to int."""
    schema.check(df)
    feature_exprs = [
        f"float({name}) AS {name}" for name in map(quoted, schema.features)
    ]
    return df.selectExpr(
        *map(quoted, keep),
        *feature_exprs,
        f"int({quoted(schema.label)}) AS {quoted(schema.label)}",
    )


def require_columns(
    df: DataFrame, columns: Sequence[str], description: str = "columns"
) -> None:
    """Raise ``SchemaError`` listing the missing columns, if there are any."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"The table lacks {description}: {', '.join(missing)}")


def select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the requested columns that exist, in the given order, and warn about any that are missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        logger.warning("Going on without absent columns: %s", ", ".join(missing))
    return df.selectExpr(*(quoted(name) for name in columns if name not in missing))


def get_column_kind(data_type: DataType) -> str:
    """Classify a data type by the kind of statistics that apply to it."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    if isinstance(data_type, (StringType, BooleanType)):
        return CATEGORICAL
    if isinstance(data_type, (TimestampType, TimestampNTZType, DateType)):
        return DATETIME
    return OTHER


def columns_of_kind(df: DataFrame, kind: str | None) -> list[str]:
    """Return the columns of the given kind in schema order, or all columns if ``kind`` is None."""
    return [
        field.name
        for field in df.schema
        if kind in (None, get_column_kind(field.dataType))
    ]
