"""Helpers for numeric columns that may contain null, NaN or infinite values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, nanvl

from cardsieve.functions.sql_text import quoted

SECONDS_PER_DAY = 86_400


def is_finite_sql(name: str) -> str:
    """Build a SQL predicate for finite values. Spark orders NaN above infinity, so one comparison is enough."""
    return f"abs(double({quoted(name)})) < double('inf')"


def finite_sql(name: str) -> str:
    """Build SQL that casts the column to double, replacing non-finite values with null."""
    return f"CASE WHEN {is_finite_sql(name)} THEN double({quoted(name)}) END"


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing non-finite values with null."""
    return expr(finite_sql(name))


def all_finite(columns: Iterable[str]) -> Column:
    """Return true for rows in which all the given columns are finite."""
    return expr(" AND ".join(map(is_finite_sql, columns)) or "true")


def is_finite_array(col_path: str) -> Column:
    """Return true for a non-empty array of finite floats, and false otherwise.

    ``array_contains`` returns null when the array has a null element. Unlike ``forall``, these
    functions support whole-stage code generation.
    """
    return expr(
        f"nvl(array_max({col_path}) < float('inf') AND NOT array_contains({col_path}, float('-inf')), false)"
    )


def nan_to_null(col: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(col, expr("double(NULL)"))


def vector(columns: Iterable[str], element_type: str = "double") -> Column:
    """Assemble the given columns into an array of ``element_type``."""
    return expr(
        f"array({', '.join(f'{element_type}({quoted(name)})' for name in columns)})"
    )


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a division that returns 0 when the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def utc_date(name: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({quoted(name)}) / {SECONDS_PER_DAY})))"
    )
