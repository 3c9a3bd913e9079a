"""DuckDB SQL reference implementations of the preparation queries that do not depend on random sampling."""

from cardsieve.defaults import FEATURES, MODEL_FEATURES
from cardsieve.queries.profiling_sql import cells

_DATA_RANGE = "if(data_min = data_max, 1, data_max - data_min)"

SEQUENCE_STEPS = f"""
    SELECT DISTINCT account_id, txn_id, txn_time, label, [{", ".join(MODEL_FEATURES)}]::FLOAT[] AS features
    FROM card_txns
    WHERE account_id IS NOT NULL AND txn_time IS NOT NULL
      AND {" AND ".join(f"isfinite({name})" for name in MODEL_FEATURES)}
"""


def split_counts(
    table: str,
    label: str,
    test_fraction: tuple[int, int],
    val_fraction: tuple[int, int],
) -> str:
    """Build a query for ``n_rows`` per split and label. Each fraction applies to the rows not yet allocated."""

    def build_allocation_sql(source: str, fraction: tuple[int, int]) -> str:
        return f"""
        SELECT label, n - drawn AS n, drawn FROM (
            SELECT *, places * n // total + (row_number() OVER (ORDER BY places * n % total DESC, label)
                                             <= places - sum(places * n // total) OVER ())::INTEGER AS drawn
            FROM (SELECT label, n, sum(n) OVER () AS total,
                         (total * {fraction[0]} + {fraction[1] - 1}) // {fraction[1]} AS places FROM {source} WHERE n > 0))"""

    return f"""
    WITH classes AS (SELECT {label} AS label, count(*) AS n FROM {table} WHERE {label} IS NOT NULL GROUP BY ALL),
    test AS ({build_allocation_sql("classes", test_fraction)}), val AS ({build_allocation_sql("test", val_fraction)})
    SELECT split, label, n_rows::BIGINT AS n_rows FROM (
        SELECT 'test' AS split, label, drawn AS n_rows FROM test
        UNION ALL SELECT 'val', label, drawn FROM val UNION ALL SELECT 'train', label, n FROM val)
    WHERE n_rows > 0"""


def _minmax_scale_sql(name: str) -> str:
    low, high = (
        f"{aggregate}({name}) FILTER (isfinite({name})) OVER ()"
        for aggregate in ("min", "max")
    )
    return f"CASE WHEN isfinite({name}) THEN if({low} = {high}, 0, ({name} - {low}) / ({high} - {low})) END AS {name}"


PREPROCESS_FEATURES_SQL = f"SELECT txn_id, {', '.join(map(_minmax_scale_sql, MODEL_FEATURES))}, label FROM card_txns"

FIT_MINMAX_SCALER_SQL = f"""
SELECT column_name AS feature, column_no AS feature_no, count(x) AS n_values, min(x) AS data_min, max(x) AS data_max,
       1 / {_DATA_RANGE} AS scale_factor
FROM {cells(FEATURES)} GROUP BY 1, 2
"""

APPLY_SAVED_SCALER_SQL = f"""
SELECT txn_id,
       [list((CASE WHEN isfinite(x) THEN (x - data_min) / {_DATA_RANGE} END)::FLOAT ORDER BY feature_no)] AS model_input,
       label
FROM (SELECT row_no, txn_id, label, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS x
      FROM (SELECT *, row_number() OVER () AS row_no FROM card_txns))
JOIN saved_scalers USING (feature) WHERE checkpoint_name = 'best' GROUP BY row_no, txn_id, label
"""

SCALED_RANGE_CHECK_SQL = f"""
SELECT checkpoint_name, feature_no, feature, count(x) AS n_values, min(x) AS raw_min, max(x) AS raw_max,
       (raw_min - data_min) / {_DATA_RANGE} AS scaled_min, (raw_max - data_min) / {_DATA_RANGE} AS scaled_max,
       count(*) FILTER (x < data_min) AS n_below, count(*) FILTER (x > data_max) AS n_above
FROM saved_scalers LEFT JOIN {cells(FEATURES)} ON feature = column_name
GROUP BY checkpoint_name, feature_no, feature, data_min, data_max
"""

SPLIT_SUMMARY_SQL = f"""
SELECT *, (sum(n_rows) OVER (PARTITION BY split))::BIGINT AS split_rows,
       100 * split_rows / sum(n_rows) OVER () AS split_percent, 100 * n_rows / split_rows AS class_percent
FROM ({split_counts("orders", "o_orderstatus", (1, 8), (1, 7))})
"""

CLASS_WEIGHTS_SQL = """
SELECT label, count(*) AS n_rows, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM card_txns WHERE label IS NOT NULL GROUP BY label
"""

BUILD_SEQUENCES_SQL = f"""
SELECT account_id, txn_id, first_value(txn_id) OVER recent AS first_txn_id, label,
       list(features) OVER recent AS model_input
FROM ({SEQUENCE_STEPS})
WINDOW recent AS (PARTITION BY account_id ORDER BY txn_time, txn_id ROWS 9 PRECEDING)
QUALIFY count(*) OVER recent = 10
"""
