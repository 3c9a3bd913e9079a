"""Data profiling: types, shape and per-column statistics. No operator needs a separate scan per column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.numeric import finite_or_null, finite_sql
from cardsieve.functions.sql_text import array_literal, quoted, text_at
from cardsieve.operators import quantiles
from cardsieve.operators.missing import missing_counts
from cardsieve.operators.reshape import (
    aggregate_columns,
    stack_columns,
    pad_with_null_cells,
)

# Gives a relative standard error of 0.4%, using 32 KB per column.
_DISTINCT_SKETCH_BITS = 16
# Keeps the standard deviation of the rank error below 0.01%, using about 400 KB per column.
_QUANTILE_SKETCH_SIZE = 16_384


def column_types(df: DataFrame) -> DataFrame:
    """Return each column's position, name, data type, total row count and non-missing count."""
    return missing_counts(df, df.columns).select(
        expr("column_no + 1 AS column_no"),
        "column_name",
        text_at([dtype for _, dtype in df.dtypes], "column_no").alias("data_type"),
        "n_rows",
        expr("n_rows - n_missing AS n_filled"),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row, column and missing value counts."""
    totals = (
        "max(n_rows) AS n_rows",
        "int(count(*)) AS n_columns",
        "sum(n_missing) AS n_missing",
    )
    return missing_counts(df, df.columns).selectExpr(*totals)


def feature_ranges(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, min and max of each column's finite values, per group."""

    def range_aggregates_sql(name: str) -> str:
        value_sql = finite_sql(name)
        return f"count({value_sql}) AS n_values, min({value_sql}) AS data_min, max({value_sql}) AS data_max"

    return aggregate_columns(df, columns, range_aggregates_sql, by).select(
        *by,
        text_at(columns, "column_no").alias("feature"),
        expr("column_no AS feature_no"),
        "n_values",
        "data_min",
        "data_max",
    )


def feature_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, mean, sample variance, min and max per group and column in a single aggregation.

    Also supports streaming DataFrames. Moments use only finite values; a constant column has variance 0.
    """
    long_df = stack_columns(df, columns, by, lambda name: f"double({quoted(name)})")
    aggregates = (
        "count(*) AS n_rows",
        "count_if(value IS NULL OR isnan(value)) AS n_missing",
        "count(x) AS n_values",
        "avg(x) AS mean",
        "if(count(x) > 1 AND min(x) = max(x), 0D, var_samp(x)) AS variance",
        "min(x) AS data_min",
        "max(x) AS data_max",
    )
    moments_df = (
        long_df.withColumn("x", finite_or_null("value"))
        .groupBy(*by, "column_no")
        .agg(*map(expr, aggregates))
    )
    return moments_df.withColumn("feature", text_at(columns, "column_no"))


def describe_numeric(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each column's finite values."""
    long_df = stack_columns(df, columns, by)
    summary_df = quantiles.summarize(
        long_df if by else pad_with_null_cells(long_df, len(columns)),
        [*by, "column_no"],
    )
    return summary_df.select(
        *by, text_at(columns, "column_no").alias("column_name"), *quantiles.STATISTICS
    )


def approx_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate quartiles in one pass with a KLL sketch, within 0.1% rank error. Count, min and max are exact."""
    probabilities = array_literal(quantiles.QUARTILES.values())
    sketch_sql = f"kll_sketch_agg_double(value, {_QUANTILE_SKETCH_SIZE})"
    aggregates = (
        "count(value) AS n_values",
        "min(value) AS min_value",
        f"if(count(value) > 0, kll_sketch_get_quantile_double({sketch_sql}, {probabilities}), NULL) AS quartiles",
        "max(value) AS max_value",
    )
    long_df = pad_with_null_cells(stack_columns(df, columns), len(columns))
    summary_df = long_df.groupBy("column_no").agg(*map(expr, aggregates))
    quartile_columns = [
        expr(f"quartiles[{index}] AS {name}")
        for index, name in enumerate(quantiles.QUARTILES)
    ]
    name = text_at(columns, "column_no").alias("column_name")
    return summary_df.select(
        name, "n_values", "min_value", *quartile_columns, "max_value"
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-null count, exact distinct count and mode (the smallest value on ties)."""
    summary_df = (
        _value_counts(df, columns)
        .groupBy("column_no")
        .agg(
            expr("sum(n) AS n_values"),
            expr("count(value) AS n_unique"),
            expr("min(CASE WHEN n > 0 THEN struct(-n AS minus_n, value) END) AS top"),
        )
    )
    return summary_df.select(
        text_at(columns, "column_no").alias("column_name"),
        "n_values",
        "n_unique",
        expr("top.value AS top_value"),
        expr("-top.minus_n AS top_count"),
    )


def unique_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-null count and exact distinct count."""
    return describe_categorical(df, columns).drop("top_value", "top_count")


def approx_unique_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute non-null and approximate distinct counts. Only HyperLogLog sketches are shuffled, never values."""

    def count_aggregates_sql(name: str) -> str:
        # Hash first to support all data types and to count empty strings, which the sketch would ignore.
        hash_sql = (
            f"CASE WHEN {quoted(name)} IS NOT NULL THEN xxhash64({quoted(name)}) END"
        )
        estimate_sql = (
            f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {_DISTINCT_SKETCH_BITS}))"
        )
        return f"count({quoted(name)}) AS n_values, {estimate_sql} AS approx_unique"

    name = text_at(columns, "column_no").alias("column_name")
    return aggregate_columns(df, columns, count_aggregates_sql).select(
        name, "n_values", "approx_unique"
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    long_df = stack_columns(
        df, columns, cell_sql=lambda name: f"string({quoted(name)})"
    )
    return (
        pad_with_null_cells(long_df, len(columns))
        .groupBy("column_no", "value")
        .agg(expr("count(value) AS n"))
    )
