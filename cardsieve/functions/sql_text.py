"""Quote identifiers and literals for SQL expression strings.

When an expression is repeated for every column of a wide table, passing it to Spark as one
string is much cheaper than building it through hundreds of ``Column`` calls.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Backtick-quote a column name so it parses as one identifier even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, columns))


def literal(value: str | int | float) -> str:
    """Format a value as a SQL literal. Floats become full-precision doubles, never decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return f"{int(value)}L"


def array_literal(values: Iterable[str | int | float]) -> str:
    """Format values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def text_at(values: Iterable[str], index_col: str) -> Column:
    """Look up the string in ``values`` at the 0-based index stored in ``index_col``."""
    return expr(f"string({array_literal(values)}[{quoted(index_col)}])")
