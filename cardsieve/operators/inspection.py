"""Table profile reports in long format: one row per ``subject`` and ``stat``, with a numeric or text value."""

from functools import reduce

from pyspark.sql import DataFrame

from cardsieve.functions.sql_text import literal
from cardsieve.operators import profiling
from cardsieve.operators.missing import missing_counts
from cardsieve.operators.schema import CATEGORICAL, DATETIME, NUMERIC, columns_of_kind

WHOLE_TABLE = "*"

# Maps each statistic's name in the report to its source column.
_NUMERIC_STATS = {
    "count": "n_values",
    "mean": "mean",
    "std": "std",
    "min": "min_value",
    "p25": "p25",
    "p50": "p50",
    "p75": "p75",
    "max": "max_value",
}
_CATEGORICAL_STATS = {"count": "n_values", "unique": "n_unique", "freq": "top_count"}


def profile_table(df: DataFrame) -> DataFrame:
    """Report the table's shape and each column's kind and missing value count."""
    table_stats = {
        "rows": "columns[0].n_rows",
        "columns": "size(columns)",
        "missing": "aggregate(columns, 0L, (total, one) -> total + one.n_missing)",
        **{
            f"{kind}_columns": literal(len(columns_of_kind(df, kind)))
            for kind in (NUMERIC, CATEGORICAL, DATETIME)
        },
    }
    table_rows_sql = _stat_rows_sql(literal(WHOLE_TABLE), numbers=table_stats, texts={})
    column_rows_sql = _stat_rows_sql(
        "one.column_name",
        numbers={"missing": "one.n_missing"},
        texts={"kind": "one.kind"},
    )
    # Derive table-level and column-level rows from the same array so that the table is scanned once.
    column_stats_df = missing_counts(df, df.columns).selectExpr(
        "collect_list(struct(*)) AS columns"
    )
    return column_stats_df.selectExpr(
        f"inline(concat({table_rows_sql}, flatten(transform(columns, one -> {column_rows_sql}))))"
    )


def statistics_report(df: DataFrame) -> DataFrame:
    """Report summary statistics for every numeric and categorical column."""
    reports = []
    if numeric_columns := columns_of_kind(df, NUMERIC):
        rows_sql = _stat_rows_sql("column_name", numbers=_NUMERIC_STATS, texts={})
        reports.append(
            profiling.describe_numeric(df, numeric_columns).selectExpr(
                f"inline({rows_sql})"
            )
        )
    if categorical_columns := columns_of_kind(df, CATEGORICAL):
        rows_sql = _stat_rows_sql(
            "column_name", numbers=_CATEGORICAL_STATS, texts={"top": "top_value"}
        )
        reports.append(
            profiling.describe_categorical(df, categorical_columns).selectExpr(
                f"inline({rows_sql})"
            )
        )
    return reduce(DataFrame.union, reports) if reports else profile_table(df).limit(0)


def comprehensive_report(df: DataFrame) -> DataFrame:
    """Return the union of ``profile_table`` and ``statistics_report``."""
    return profile_table(df).union(statistics_report(df))


def _stat_rows_sql(
    subject_sql: str, numbers: dict[str, str], texts: dict[str, str]
) -> str:
    """Build SQL for an array of report rows, given SQL expressions for the subject and each statistic."""
    values = {stat: (sql, "NULL") for stat, sql in numbers.items()}
    values |= {stat: ("NULL", sql) for stat, sql in texts.items()}
    structs = [
        f"struct({subject_sql} AS subject, '{stat}' AS stat, double({number}) AS num_value, string({text}) AS text_value)"
        for stat, (number, text) in values.items()
    ]
    return f"array({', '.join(structs)})"
