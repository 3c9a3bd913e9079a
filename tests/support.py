"""Helpers for comparing query results and building small test tables."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN, INF = math.nan, math.inf


def at(seconds):
    """Return the UTC timestamp the given number of seconds after the start of 2026."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(seconds=int(seconds))


def collect_records(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df, *key_columns):
    """Collect rows into a dictionary keyed by the given columns, asserting that the keys are unique."""
    rows = collect_records(df)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def stored(data_dir, table_name):
    """Read a Parquet table from the data directory as a list of dictionaries, without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_rows(path, schema, rows):
    """Write dictionaries to a single Parquet file, filling missing fields with null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema))), path
    )


def get_reference_sql(query):
    """Return the reference DuckDB SQL for a query function, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), f"{query.__name__.upper()}_SQL", None)
        if find_spec(module_name)
        else None
    )


@contextmanager
def relation(sql, data_dir):
    """Yield a DuckDB relation for a SQL query over the tables in the data directory."""
    with duckdb.connect() as connection:
        for path in (
            path for path in Path(data_dir).glob("*.parquet") if path.stem in sql
        ):
            source = path / "*.parquet" if path.is_dir() else path
            # Materialize a table: with a view, DuckDB would rely on Parquet column statistics, which exclude NaN.
            connection.execute(f"CREATE TABLE {path.stem} AS FROM '{source}'")
        yield connection.sql(sql)


def run_sql(sql, data_dir):
    with relation(sql, data_dir) as result:
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual, expected, rel_tol=1e-9, abs_tol=1e-12):
    """Assert that two lists of dictionaries match, ignoring row order and comparing floats within a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _is_close(
            actual_row, expected_row, rel_tol, abs_tol
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(spark, query, data_dir):
    """Assert that a query matches its reference SQL, including integer column widths, which Python ints do not preserve."""
    result_df = query(spark, data_dir)
    assert_same_rows(
        collect_records(result_df), run_sql(get_reference_sql(query), data_dir)
    )
    with relation(get_reference_sql(query), data_dir) as reference:
        int32_columns = [
            name
            for name, dtype in zip(reference.columns, reference.types, strict=True)
            if str(dtype) == "INTEGER"
        ]
    assert [name for name, dtype in result_df.dtypes if dtype == "int"] == int32_columns


def _iter_leaves(value):
    if isinstance(value, (dict, list)):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _iter_leaves(child)
    else:
        yield value.timestamp() if isinstance(value, datetime) else value


def _sort_key(row):
    """Build a sort key with non-float values first, so that rounding error cannot change which rows are compared."""
    leaves = list(_iter_leaves(row))
    floats = [leaf for leaf in leaves if isinstance(leaf, float)]
    return (
        [repr(leaf) for leaf in leaves if not isinstance(leaf, float)],
        [round(leaf, 7) for leaf in floats],
        floats,
    )


def _is_close(actual, expected, rel_tol, abs_tol):
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, dict):
        return list(actual) == list(expected) and _is_close(
            list(actual.values()), list(expected.values()), rel_tol, abs_tol
        )
    if isinstance(actual, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, rel_tol, abs_tol)
            for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=rel_tol, abs_tol=abs_tol) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
