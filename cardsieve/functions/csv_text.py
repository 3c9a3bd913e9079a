"""Parse whole CSV files stored in string columns. Fields may be quoted but cannot contain commas or line breaks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from cardsieve.functions.sql_text import literal

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FIRST_NON_EMPTY_LINE = r"\A\x{FEFF}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_QUOTED_CELL = r'(?<![^,])"([^,]*)"(?![^,])'


def non_empty_lines(content: Column) -> Column:
    """Split a file on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def header_line(content: Column) -> Column:
    """Return the first of ``non_empty_lines``, or null, without splitting the rest of the file."""
    return nullif(regexp_extract(content, _FIRST_NON_EMPTY_LINE, 1), lit(""))


def cells(line: Column) -> Column:
    """Split a line into fields, removing enclosing double quotes but preserving whitespace."""
    unquoted = when(
        line.contains('"'), regexp_replace(line, _QUOTED_CELL, "$1")
    ).otherwise(line)
    return split(unquoted, ",")


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a double, or returns null if it is not in decimal notation.

    A plain cast would also accept surrounding whitespace, ``NaN``, ``1d`` and hexadecimal notation.
    """
    return f"CASE WHEN {expr} RLIKE {literal(DECIMAL_PATTERN)} THEN double({expr}) END"
