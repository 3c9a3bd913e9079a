"""DuckDB SQL equivalents of the CSV upload queries."""

from cardsieve.defaults import UPLOAD_FEATURES

_FEATURES = list(UPLOAD_FEATURES)
_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

UPLOAD_CTES = rf"""
tabled AS (
    SELECT upload_id,
           [[regexp_replace(cell, '(?s)^"(.*)"$', '\1') FOR cell IN string_split(line, ',')]
            FOR line IN string_split_regex(regexp_replace(coalesce(body, ''), '^\x{{FEFF}}', ''), '\r?\n')
            IF line != ''] AS lines
    FROM csv_uploads),
files AS (
    SELECT *, CASE WHEN len(header) = 0 THEN 'empty' WHEN NOT list_contains(header, 'Class') THEN 'no_label'
                   WHEN NOT list_has_all(header, {_FEATURES}) THEN 'missing_features' ELSE 'ok' END AS status
    FROM (SELECT upload_id, coalesce(lines[1], []) AS header, lines[2:] AS lines FROM tabled)),
data_lines AS (
    SELECT upload_id, status, header, generate_subscripts(lines, 1)::INTEGER AS row_no, unnest(lines) AS cells
    FROM files),
accepted AS (
    SELECT upload_id, row_no, [try_cast(cell AS FLOAT) FOR cell IN wanted[:12]] AS features,
           try_cast(try_cast(wanted[13] AS DOUBLE) AS INTEGER) AS label
    FROM (SELECT *, [cells[list_position(header, name)] FOR name IN {[*_FEATURES, "Class"]}] AS wanted FROM data_lines)
    WHERE status = 'ok' AND len(cells) = len(header) AND try_cast(wanted[13] AS DOUBLE) IN (0, 1)
      AND len([cell FOR cell IN wanted
               IF regexp_full_match(cell, {_DECIMAL_PATTERN}) AND isfinite(try_cast(cell AS FLOAT))]) = 13)
"""

CHECK_UPLOAD_SCHEMAS_SQL = f"""
WITH {UPLOAD_CTES}
SELECT upload_id, status, len(header)::INTEGER AS n_columns,
       [name FOR name IN {_FEATURES} IF NOT list_contains(header, name)] AS missing,
       [name FOR name IN header IF NOT list_contains({[*_FEATURES, "Class"]}, name)] AS extra,
       if(list_contains(header, 'Class'), 'Class', header[-1]) AS label_guess
FROM files
"""

LOAD_UPLOADS_SQL = f"WITH {UPLOAD_CTES} SELECT * FROM accepted"

INFER_UPLOAD_TYPES_SQL = f"""
WITH {UPLOAD_CTES},
names AS (
    SELECT upload_id, generate_subscripts(header, 1)::INTEGER AS column_no, unnest(header) AS column_name FROM files)
SELECT upload_id, column_no, column_name,
       CASE WHEN count(row_no) = 0 THEN 'string'
            WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) = count(row_no) THEN 'integer'
            WHEN count(*) FILTER (regexp_full_match(cell, {_DECIMAL_PATTERN}) OR cell IN ('inf', '-inf')) = count(cell)
            THEN 'double' ELSE 'string' END AS inferred_type,
       count(row_no) AS n_rows, count(cell) AS n_filled
FROM (SELECT *, nullif(nullif(cells[column_no], ''), 'NaN') AS cell FROM names LEFT JOIN data_lines USING (upload_id))
GROUP BY ALL
"""

SCALE_KNOWN_COLUMNS_SQL = f"""
WITH {UPLOAD_CTES},
wanted AS (SELECT *, unnest({[*_FEATURES, "Class"]}) AS column_name FROM data_lines WHERE len(cells) = len(header)),
numbers AS (
    SELECT upload_id, row_no, column_name, cells[list_position(header, column_name)] AS cell,
           CASE WHEN regexp_full_match(cell, {_DECIMAL_PATTERN}) AND isfinite(try_cast(cell AS DOUBLE))
                THEN cell::DOUBLE END AS x
    FROM wanted WHERE list_contains(header, column_name))
SELECT upload_id, row_no, column_name,
       CASE WHEN column_name = 'Class' THEN x WHEN min(x) OVER own = max(x) OVER own THEN x - x
            ELSE (x - min(x) OVER own) / (max(x) OVER own - min(x) OVER own) END AS cell_value
FROM numbers WINDOW own AS (PARTITION BY upload_id, column_name)
"""
