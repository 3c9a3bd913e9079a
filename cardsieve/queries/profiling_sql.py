"""DuckDB SQL reference implementations of the profiling queries, plus shared fragments for the transaction table."""

from collections.abc import Sequence

from cardsieve.defaults import FEATURES, MEASURES

_TEXT_COLUMNS = ("channel", "merchant", "memo")
_ID_COLUMNS = ("txn_id", "account_id")
_COLUMNS = (*_ID_COLUMNS, "txn_time", "received_at", *_TEXT_COLUMNS, *MEASURES)


def cells(columns: Sequence[str], select_prefix: str = "") -> str:
    """Build an unpivot subquery: ``select_prefix``, ``column_no``, ``column_name`` and ``x`` (null if non-finite)."""
    selects = (
        f"SELECT {select_prefix} {index} AS column_no, '{name}' AS column_name, "
        f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS x FROM card_txns"
        for index, name in enumerate(columns)
    )
    return f"({' UNION ALL '.join(selects)})"


def _text_summary(columns: Sequence[str]) -> str:
    unpivot_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name}::VARCHAR AS x FROM card_txns"
        for name in columns
    )
    return f"""
    SELECT column_name, sum(n)::BIGINT AS n_values, count(x) AS n_unique,
           first(x ORDER BY n DESC, x) AS top_value, nullif(max(n), 0) AS top_count
    FROM (SELECT column_name, x, count(x) AS n FROM ({unpivot_sql}) GROUP BY ALL) GROUP BY ALL"""


def _is_missing(name: str) -> str:
    return (
        f"({name} IS NULL OR isnan({name}))" if name in FEATURES else f"{name} IS NULL"
    )


_MISSING_COUNTS = " UNION ALL ".join(
    f"""SELECT {index} AS column_no, '{name}' AS column_name, lower(typeof(any_value({name}))) AS stored_type,
               count(*) AS n_rows, count(*) FILTER ({_is_missing(name)}) AS n_missing FROM card_txns"""
    for index, name in enumerate(_COLUMNS, start=1)
)
_KIND = """
    CASE WHEN stored_type = 'varchar' THEN 'categorical' WHEN stored_type LIKE 'time%' THEN 'datetime'
         ELSE 'numeric' END
"""
_STATISTICS = """
    count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
"""

TABLE_SHAPE_SQL = f"""
SELECT max(n_rows) AS n_rows, count(*)::INTEGER AS n_columns, sum(n_missing)::BIGINT AS n_missing FROM ({_MISSING_COUNTS})
"""

COLUMN_TYPES_AND_COUNTS_SQL = f"""
SELECT column_no, column_name,
       CASE stored_type WHEN 'varchar' THEN 'string' WHEN 'integer' THEN 'int'
            ELSE split_part(stored_type, ' ', 1) END AS data_type,
       n_rows, n_rows - n_missing AS n_filled
FROM ({_MISSING_COUNTS})
"""

MISSING_VALUES_REPORT_SQL = f"""
SELECT column_name, {_KIND} AS kind, n_missing, 100 * n_missing / n_rows AS percent_missing
FROM ({_MISSING_COUNTS}) WHERE n_missing > 0
"""

MISSING_PATTERNS_SQL = f"""
SELECT concat_ws(',', {", ".join(f"CASE WHEN {_is_missing(name)} THEN '{name}' END" for name in _COLUMNS)}) AS pattern,
       {" + ".join(f"({_is_missing(name)})::INTEGER" for name in _COLUMNS)} AS n_missing_columns,
       count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM card_txns) AS "percent"
FROM card_txns GROUP BY 1, 2
"""

MISSING_MAP_BY_DAY_SQL = " UNION ALL ".join(
    f"""SELECT (txn_time AT TIME ZONE 'UTC')::DATE AS txn_day, '{name}' AS column_name, count(*) AS n_rows,
               count(*) FILTER ({_is_missing(name)}) AS n_missing, n_missing / n_rows AS share
        FROM card_txns GROUP BY 1"""
    for name in MEASURES
)

DESCRIBE_NUMERIC_SQL = (
    f"SELECT column_name, {_STATISTICS} FROM {cells(MEASURES)} GROUP BY ALL"
)

DESCRIBE_BY_CLASS_SQL = f"""
SELECT channel, label, column_name, {_STATISTICS} FROM {cells(FEATURES, "channel, label,")} GROUP BY ALL
"""

DESCRIBE_CATEGORICAL_SQL = _text_summary(_TEXT_COLUMNS)

UNIQUE_COUNTS_SQL = f"SELECT column_name, n_values, n_unique FROM ({_text_summary([*_ID_COLUMNS, *_TEXT_COLUMNS])})"

INSPECT_DATASET_SQL = f"""
WITH gaps AS (SELECT *, {_KIND} AS kind FROM ({_MISSING_COUNTS})),
numbers AS (SELECT column_name, {_STATISTICS} FROM {cells([*_ID_COLUMNS, *MEASURES])} GROUP BY ALL),
texts AS ({_text_summary(_TEXT_COLUMNS)}),
whole AS (
    SELECT [max(n_rows), count(*), sum(n_missing), count(*) FILTER (kind = 'numeric'),
            count(*) FILTER (kind = 'categorical'), count(*) FILTER (kind = 'datetime')]::DOUBLE[] AS totals FROM gaps)
SELECT '*' AS subject,
       unnest(['rows', 'columns', 'missing', 'numeric_columns', 'categorical_columns', 'datetime_columns']) AS stat,
       unnest(totals) AS num_value, NULL::VARCHAR AS text_value FROM whole
UNION ALL SELECT column_name, 'kind', NULL, kind FROM gaps
UNION ALL SELECT column_name, 'missing', n_missing, NULL FROM gaps
UNION ALL SELECT column_name, unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
                 unnest([n_values, mean, std, min_value, p25, p50, p75, max_value]), NULL FROM numbers
UNION ALL SELECT column_name, unnest(['count', 'unique', 'freq']), unnest([n_values, n_unique, top_count]), NULL
          FROM texts
UNION ALL SELECT column_name, 'top', NULL, top_value FROM texts
"""

CLASS_DISTRIBUTION_SQL = """
SELECT label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
       (row_number() OVER (ORDER BY count(*) DESC, label))::INTEGER AS place
FROM card_txns WHERE label IS NOT NULL GROUP BY label
"""
