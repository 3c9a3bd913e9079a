"""DuckDB SQL equivalents of the correlation and distribution queries."""

from collections.abc import Sequence

from cardsieve.defaults import FEATURES, MEASURES, MODEL_FEATURES
from cardsieve.queries.profiling_sql import cells

_PEARSON = """
    count(*) FILTER (isfinite(x) AND isfinite(y)) AS n_pairs,
    nullif(corr(x, y) FILTER (isfinite(x) AND isfinite(y)), 'NaN'::DOUBLE) AS r
"""
_CORRELATION_LABELS = """
    CASE WHEN abs(r) >= 0.9 THEN 'Very Strong' WHEN abs(r) >= 0.7 THEN 'Strong'
         WHEN abs(r) >= 0.5 THEN 'Moderate' ELSE 'Weak' END AS strength,
    CASE WHEN r > 0 THEN 'Positive' ELSE 'Negative' END AS direction
"""


def _numbered_cells(columns: Sequence[str]) -> str:
    return f"""
    SELECT row_no, label, unnest(range({len(columns)})) AS column_no, unnest({list(columns)}) AS column_name,
           unnest([{", ".join(columns)}]::DOUBLE[]) AS x
    FROM (SELECT *, row_number() OVER () AS row_no FROM card_txns)"""


def _centred_cells(columns: Sequence[str]) -> str:
    """Build SQL that median-centres each column, which preserves r and limits rounding error in ``corr``."""
    return f"""
    SELECT * REPLACE (x - median(x) FILTER (isfinite(x)) OVER (PARTITION BY column_no) AS x)
    FROM ({_numbered_cells(columns)})"""


def _pairwise_correlations(columns: Sequence[str], group_by_sql: str = "") -> str:
    return f"""
    WITH numbered AS MATERIALIZED ({_centred_cells(columns)})
    SELECT {group_by_sql} i, j, feature_1, feature_2, {_PEARSON}
    FROM (SELECT a.label, a.column_no AS i, b.column_no AS j, a.column_name AS feature_1,
                 b.column_name AS feature_2, a.x, b.x AS y
          FROM numbered a JOIN numbered b USING (row_no))
    GROUP BY ALL"""


_TOP_VARIANCE_FEATURES = f"""
    SELECT column_name, count(x) AS n_values, var_samp(x) AS variance, min(x) AS low, max(x) AS high,
           (row_number() OVER (ORDER BY var_samp(x) DESC, column_no))::INTEGER AS place
    FROM {cells(MEASURES)} GROUP BY column_no, column_name HAVING count(x) > 1 QUALIFY place <= 8
"""

CORRELATION_MATRIX_SQL = (
    f"SELECT feature_1, feature_2, n_pairs, r FROM ({_pairwise_correlations(MEASURES)})"
)

MULTIVARIATE_REPORT_SQL = f"""
SELECT feature_1, feature_2, n_pairs, r, {_CORRELATION_LABELS}, (row_number() OVER (ORDER BY abs(r) DESC, i, j))::INTEGER AS place
FROM ({_pairwise_correlations(MEASURES)}) WHERE i < j AND abs(r) >= 0.7
"""

CORRELATION_STRENGTH_BY_CLASS_SQL = f"""
SELECT label, feature_1, feature_2, n_pairs, r, {_CORRELATION_LABELS}
FROM ({_pairwise_correlations(FEATURES, "label,")}) WHERE i < j AND label IS NOT NULL AND r IS NOT NULL
"""

WIDE_VECTOR_CORRELATIONS_SQL = f"""
WITH elements AS (
    SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INTEGER AS slot, unnest(embedding)::DOUBLE AS x
    FROM embeddings)
SELECT position_1, position_2, {_PEARSON}
FROM (SELECT a.slot AS position_1, b.slot AS position_2, a.x, b.x AS y
      FROM elements a JOIN elements b ON a.vec_id = b.vec_id AND a.slot < b.slot)
GROUP BY ALL
"""

SELECT_BY_LABEL_CORRELATION_SQL = f"""
SELECT column_name AS feature, n_pairs, r,
       (row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, column_no))::INTEGER AS place,
       place <= 12 AND r IS NOT NULL AS selected, column_name IN {MODEL_FEATURES} AS in_use
FROM (SELECT column_no, column_name, {_PEARSON}
      FROM (SELECT *, label::DOUBLE AS y FROM ({_centred_cells(FEATURES)})) GROUP BY ALL)
"""

TOP_VARIANCE_FEATURES_SQL = f"SELECT column_name AS feature, n_values, variance, place FROM ({_TOP_VARIANCE_FEATURES})"

PAIR_DENSITY_SQL = f"""
WITH binned AS MATERIALIZED (
    SELECT row_no, column_no, column_name,
           CASE WHEN low = high THEN 0 ELSE least(floor((x - low) / (high - low) * 20), 19) END::INTEGER AS bin
    FROM ({_numbered_cells(MEASURES)}) JOIN ({_TOP_VARIANCE_FEATURES}) USING (column_name) WHERE isfinite(x))
SELECT a.column_name AS feature_1, b.column_name AS feature_2, a.bin AS bin_1, b.bin AS bin_2, count(*) AS n_rows
FROM binned a JOIN binned b ON a.row_no = b.row_no AND a.column_no < b.column_no GROUP BY ALL
"""

FEATURE_HISTOGRAMS_SQL = f"""
WITH filled AS (SELECT column_name AS feature, x FROM {cells(FEATURES)} WHERE x IS NOT NULL),
ranges AS (SELECT feature, min(x) AS low, max(x) AS high FROM filled GROUP BY ALL),
counts AS (
    SELECT feature,
           CASE WHEN low = high THEN 0 ELSE least(floor((x - low) / (high - low) * 50), 49) END::INTEGER AS bin,
           count(*) AS n
    FROM filled JOIN ranges USING (feature) GROUP BY ALL)
SELECT feature, bin, low + bin * (high - low) / 50 AS lower_edge, low + (bin + 1) * (high - low) / 50 AS upper_edge,
       coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(if(low = high, 1, 50)))::INTEGER AS bin FROM ranges) LEFT JOIN counts USING (feature, bin)
"""

FEATURE_DENSITY_CURVES_SQL = f"""
WITH grid AS (
    SELECT column_name, point_no, low + point_no * (high - low) / 199 AS grid_value,
           sqrt(variance) * pow(n_values, -0.2) AS bandwidth
    FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM ({_TOP_VARIANCE_FEATURES}) WHERE low < high)),
curves AS (
    SELECT column_name AS feature, point_no, grid_value, bandwidth,
           avg(exp(-pow((x - grid_value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM grid JOIN {cells(MEASURES)} USING (column_name) GROUP BY ALL)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves
"""
