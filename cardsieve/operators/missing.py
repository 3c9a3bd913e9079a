"""Missing value analysis. Null and NaN count as missing; empty strings and infinity do not."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, StructType

from cardsieve.functions.sql_text import literal, quoted, text_at
from cardsieve.operators.reshape import aggregate_columns
from cardsieve.operators.schema import columns_of_kind, get_column_kind

_BITS_PER_MASK = 31


def missing_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count missing values per group and column.

    The result includes ``column_no`` (0-based), ``column_name``, ``kind``, ``n_rows`` and ``n_missing``.
    """
    counts_df = aggregate_columns(
        df,
        columns,
        lambda name: f"count(*) AS n_rows, count_if({_is_missing_sql(df, name)}) AS n_missing",
        by,
    )
    kinds = [get_column_kind(df.schema[name].dataType) for name in columns]
    return counts_df.withColumns(
        {
            "column_name": text_at(columns, "column_no"),
            "kind": text_at(kinds, "column_no"),
        }
    )


def missing_heatmap(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the fraction of missing values per group and column. Output size is independent of the row count."""
    counts_df = missing_counts(df, columns, by)
    return counts_df.select(
        *by, "column_name", "n_rows", "n_missing", expr("n_missing / n_rows AS share")
    )


def missing_sets(df: DataFrame, kind: str | None = None) -> DataFrame:
    """Return each set of ``columns`` that are missing together, with its ``n_rows`` and the total ``table_rows``.

    Rows are grouped by bitmask, and only the observed masks are decoded to column names. ``kind``
    restricts which columns are checked.
    """
    column_batches = list(batched(columns_of_kind(df, kind), _BITS_PER_MASK)) or [()]
    masks = []
    name_exprs = []
    for index, batch in enumerate(column_batches):
        bit_exprs = [
            f"if({_is_missing_sql(df, name)}, {1 << bit}, 0)"
            for bit, name in enumerate(batch)
        ]
        masks.append(expr(f"{' | '.join(bit_exprs) or 'int(0)'} AS mask_{index}"))
        name_exprs += [
            f"if(getbit(mask_{index}, {bit}) = 1, {literal(name)}, NULL)"
            for bit, name in enumerate(batch)
        ]
    return (
        df.groupBy(*masks)
        .count()
        .select(
            expr(
                f"cast(array_compact(array({', '.join(name_exprs)})) AS array<string>) AS columns"
            ),
            expr("count AS n_rows"),
            df.groupBy().count().scalar().alias("table_rows"),
        )
    )


def missing_patterns(sets_df: DataFrame) -> DataFrame:
    """Format ``missing_sets`` for display, with comma-separated names, a column count and a row percentage."""
    return sets_df.selectExpr(
        "array_join(columns, ',') AS pattern",
        "size(columns) AS n_missing_columns",
        "n_rows",
        "100 * n_rows / table_rows AS percent",
    )


def columns_with_missing_values(sets_df: DataFrame, schema: StructType) -> DataFrame:
    """Summarize each incomplete column's kind and missing values, given a table's ``missing_sets`` and schema."""
    kind_entries_sql = ", ".join(
        f"{literal(field.name)}, {literal(get_column_kind(field.dataType))}"
        for field in schema
    )
    exploded_df = sets_df.selectExpr(
        "explode(columns) AS column_name", "n_rows", "table_rows"
    )
    return exploded_df.groupBy("column_name").agg(
        expr(f"map({kind_entries_sql})[column_name] AS kind"),
        expr("sum(n_rows) AS n_missing"),
        expr("100 * sum(n_rows) / max(table_rows) AS percent_missing"),
    )


def _is_missing_sql(df: DataFrame, name: str) -> str:
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return f"({quoted(name)} IS NULL OR isnan({quoted(name)}))"
    return f"{quoted(name)} IS NULL"
