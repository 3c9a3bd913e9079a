"""Treating the columns of a wide table as rows, so that one pass serves all of them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from cardsieve.functions.numeric import finite_sql
from cardsieve.functions.sql_text import quoted


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    cell_sql: Callable[[str], str] = finite_sql,
) -> DataFrame:
    """One row per cell: ``keep``, the 0-based ``column_no`` and ``value``, by default null unless finite."""
    cells = ", ".join(map(cell_sql, columns))
    return df.selectExpr(
        *map(quoted, keep), f"posexplode(array({cells})) AS (column_no, value)"
    )


def pad_with_null_cells(cells: DataFrame, n_columns: int) -> DataFrame:
    """Add a null cell per column, so that each gets its result row even from an empty table."""
    numbers = cells.sparkSession.range(0, n_columns, numPartitions=1).selectExpr(
        "int(id) AS column_no"
    )
    return cells.unionByName(numbers, allowMissingColumns=True)


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregates_sql: Callable[[str], str],
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per group and column: ``by``, ``column_no`` and the aliased aggregates of that column.

    This is the fastest way for a few simple aggregates per column. With many, the aggregation
    outgrows generated code, and grouping the result of ``stack_columns`` is the better choice.
    """
    structs = ", ".join(
        f"struct({number} AS column_no, {aggregates_sql(name)})"
        for number, name in enumerate(columns)
    )
    return (
        df.groupBy(*by)
        .agg(expr(f"array({structs}) AS _columns"))
        .select(*by, inline("_columns"))
    )
