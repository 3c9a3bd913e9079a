"""Min-max scaling. MLlib's scaler is not used because it rejects nulls and maps constant features to 0.5."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from cardsieve.functions.numeric import finite_sql
from cardsieve.functions.sql_text import array_literal, literal, quoted
from cardsieve.operators.profiling import feature_ranges
from cardsieve.operators.reshape import stack_columns
from cardsieve.operators.schema import require_columns
from cardsieve.runtime.joins import join_lookup, estimate_table_bytes

_DATA_RANGE_SQL = "if(data_max = data_min, 1D, data_max - data_min)"


class FeatureRange(NamedTuple):
    """A feature's fitted minimum and maximum. Both are None if it had no finite values."""

    feature: str
    data_min: float | None
    data_max: float | None

    @property
    def span(self) -> float:
        """The scaling divisor. It is 1 for a constant feature, which is therefore only shifted."""
        return self.data_max - self.data_min or 1.0

    def scaled(self, value: float | None) -> float | None:
        """Scale a single value."""
        return (
            None
            if value is None or self.data_min is None
            else (value - self.data_min) / self.span
        )

    def scaled_sql(self) -> str:
        """Return SQL that scales the feature without clipping. Non-finite values become null."""
        if self.data_min is None:
            return "double(NULL)"
        return f"({finite_sql(self.feature)} - {literal(self.data_min)}) / {literal(self.span)}"


@dataclass(frozen=True)
class Scaler:
    """A fitted min-max scaler. Its ranges become literals in the query plan, so applying it needs no join."""

    ranges: tuple[FeatureRange, ...] = ()

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit on the finite values of ``features``."""
        return cls.from_rows(feature_ranges(df, features).collect())

    @classmethod
    def from_rows(cls, rows: Iterable[Row]) -> Scaler:
        """Build a scaler from rows of ``feature_no``, ``feature``, ``data_min`` and ``data_max``."""
        sorted_rows = sorted(rows, key=lambda row: row.feature_no)
        return cls(
            tuple(
                FeatureRange(row.feature, row.data_min, row.data_max)
                for row in sorted_rows
            )
        )

    @classmethod
    def identity(cls, features: Sequence[str]) -> Scaler:
        """Return an identity scaler for features that are already scaled."""
        return cls(tuple(FeatureRange(name, 0.0, 1.0) for name in features))

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in input order."""
        return tuple(bounds.feature for bounds in self.ranges)

    def after(self, applied_scaler: Scaler) -> Scaler:
        """Return an equivalent scaler for values already transformed by ``applied_scaler``."""
        applied_ranges = {bounds.feature: bounds for bounds in applied_scaler.ranges}
        ranges = []
        for feature, data_min, data_max in self.ranges:
            applied_range = applied_ranges.get(feature, FeatureRange(feature, 0.0, 1.0))
            # Constant features are only shifted, so one raw unit must map back to 1.
            effective_max = data_max if data_max != data_min else data_min + 1
            ranges.append(
                FeatureRange(
                    feature,
                    applied_range.scaled(data_min),
                    applied_range.scaled(effective_max),
                )
            )
        return Scaler(tuple(ranges))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their scaled values, leaving other columns unchanged."""
        require_columns(df, self.features, "features")
        scaled_exprs = {
            bounds.feature: f"{bounds.scaled_sql()} AS {quoted(bounds.feature)}"
            for bounds in self.ranges
        }
        return df.selectExpr(
            *(scaled_exprs.get(name, quoted(name)) for name in df.columns)
        )

    def vector(self, element_type: str = "double") -> Column:
        """Return the scaled features as an array column, in input order."""
        return expr(
            f"array({', '.join(f'{element_type}({bounds.scaled_sql()})' for bounds in self.ranges)})"
        )


def fit_scaler_table(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a scaler and return each feature's count, min, max and ``scale_factor`` as a DataFrame."""
    return feature_ranges(df, features).withColumn(
        "scale_factor", expr(f"1 / {_DATA_RANGE_SQL}")
    )


def check_scaler_ranges(
    df: DataFrame, scalers: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Check current data against any number of saved scalers, in one pass over the columns they reference.

    For each scaler row, return the raw and scaled min and max, and the counts below and above its range.
    """
    feature_index_sql = f"int(array_position({array_literal(features)}, feature)) - 1"
    feature_indices, size_bytes = scalers.agg(
        expr(f"collect_set({feature_index_sql})"), estimate_table_bytes(scalers)
    ).first()
    used_features = [
        features[index] for index in sorted(feature_indices) if index >= 0
    ] or features[:1]

    bounds_df = scalers.selectExpr(
        f"int(array_position({array_literal(used_features)}, feature)) - 1 AS column_no",
        "data_min",
        "data_max",
    )
    stacked_df = join_lookup(
        stack_columns(df, used_features),
        bounds_df.distinct(),
        ["column_no"],
        size=size_bytes,
    )
    stats_df = stacked_df.groupBy("column_no", "data_min", "data_max").agg(
        expr("count(value) AS n_values"),
        expr("min(value) AS raw_min"),
        expr("max(value) AS raw_max"),
        expr("count_if(value < data_min) AS n_below"),
        expr("count_if(value > data_max) AS n_above"),
    )
    stats_df = stats_df.withColumn(
        "feature", expr(f"{array_literal(used_features)}[column_no]")
    )
    return scalers.join(
        stats_df, ["feature", "data_min", "data_max"], "left"
    ).selectExpr(
        "checkpoint_name",
        "feature_no",
        "feature",
        "nvl(n_values, 0) AS n_values",
        "raw_min",
        "raw_max",
        f"(raw_min - data_min) / {_DATA_RANGE_SQL} AS scaled_min",
        f"(raw_max - data_min) / {_DATA_RANGE_SQL} AS scaled_max",
        "nvl(n_below, 0) AS n_below",
        "nvl(n_above, 0) AS n_above",
    )
