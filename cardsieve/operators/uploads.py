"""Parse CSV files with different schemas in parallel, from one (``upload_id``, ``body``) row per file.

Spark's CSV reader applies a single header to all files. Here, column positions are resolved from each
file's own header, and invalid files or lines get a rejection reason instead of failing the job.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    size,
    transform,
    when,
)

from cardsieve.defaults import FEATURES, LABEL, UPLOAD_FEATURES, UPLOAD_LABEL
from cardsieve.functions import csv_text
from cardsieve.functions.barrier import evaluate_once
from cardsieve.functions.numeric import is_finite_array
from cardsieve.functions.sql_text import array_literal, literal, text_at
from cardsieve.operators.schema import TrainingSchema
from cardsieve.runtime.skew import ensure_parallelism

UPLOAD_SCHEMA = TrainingSchema(UPLOAD_FEATURES, UPLOAD_LABEL)

_LINES_PER_CHUNK = 256


def to_upload_schema(schema: TrainingSchema) -> TrainingSchema:
    """Map a model's schema to upload column names. Only transaction table columns are renamed."""
    features = tuple(
        name.upper() if name in FEATURES else name for name in schema.features
    )
    return TrainingSchema(
        features, UPLOAD_LABEL if schema.label == LABEL else schema.label
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` column parsed from ``body``. Empty files get an empty array."""
    header = coalesce(csv_text.cells(csv_text.header_line(col("body"))), array())
    return files.withColumn("header", evaluate_once(header))


def check_headers(
    uploads: DataFrame, schema: TrainingSchema = UPLOAD_SCHEMA
) -> DataFrame:
    """Add each file's ``header`` and validate it against the schema.

    Also adds ``status`` (``empty``, ``no_label``, ``missing_features`` or ``ok``), ``n_columns``, the
    ``missing`` features, the ``extra`` columns and a ``label_guess``.
    """
    features = array_literal(schema.features)
    label = literal(schema.label)
    return with_header(uploads).selectExpr(
        "*",
        f"{_status_sql(features, label)} AS status",
        "size(header) AS n_columns",
        f"array_except({features}, header) AS missing",
        f"filter(header, name -> name != {label} AND NOT array_contains({features}, name)) AS extra",
        f"if(array_contains(header, {label}), {label}, try_element_at(header, -1)) AS label_guess",
    )


def data_lines(files: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode files into one row per data line, with ``keep_cols``, a 1-based ``row_no``, ``line`` and ``cells``.

    A file with no data lines yields one row with the last three null. If the input has too few partitions
    to use all cores, lines are repartitioned in chunks; otherwise files are parsed without a shuffle.
    """
    file_lines = files.select(
        *keep_cols, evaluate_once(csv_text.non_empty_lines(col("body"))).alias("lines")
    )
    starts_sql = f"sequence(2, size(lines), {_LINES_PER_CHUNK})"
    chunks_sql = f"CASE WHEN size(lines) > 1 THEN transform({starts_sql}, at -> slice(lines, at, {_LINES_PER_CHUNK})) END"
    chunks = ensure_parallelism(
        file_lines.select(
            *keep_cols, expr(f"posexplode_outer({chunks_sql}) AS (chunk_no, chunk)")
        )
    )
    lines = chunks.select(
        *keep_cols, "chunk_no", expr("posexplode_outer(chunk) AS (line_no, line)")
    )
    row_no = expr(f"chunk_no * {_LINES_PER_CHUNK} + line_no + 1 AS row_no")
    return lines.select(
        *keep_cols,
        row_no,
        "line",
        evaluate_once(csv_text.cells(col("line"))).alias("cells"),
    )


def parse_lines(
    files: DataFrame,
    schema: TrainingSchema = UPLOAD_SCHEMA,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse and validate every data line in the output of ``check_headers``.

    Returns ``upload_id``, ``status``, ``row_no``, ``line``, ``features`` in training order, ``label``,
    and a rejection ``reason`` that is null only for accepted lines and valid files with no data lines.
    """
    required_cols = [*schema.features, schema.label]
    lines = data_lines(
        _with_header_positions(files, required_cols),
        ["upload_id", *keep_cols, "status", "n_columns", "positions"],
    )
    *features, label = (
        csv_text.parse_decimal_sql(f"get(cells, positions[{index}])")
        for index in range(len(required_cols))
    )
    parsed_values = expr(
        f"struct(cast(array({', '.join(features)}) AS array<float>) AS features, {label} AS label)"
    )
    reason = (
        when(expr("status != 'ok'"), col("status"))
        .when(isnull("line"), None)
        .when(expr("size(cells) != n_columns"), "wrong_cell_count")
        .when(~is_finite_array("numbers.features"), "bad_number")
        .when(
            expr("NOT nvl(numbers.label = 0 OR numbers.label = 1, false)"), "bad_label"
        )
    )
    return lines.withColumn(
        "numbers", evaluate_once(when(expr("status = 'ok'"), parsed_values))
    ).select(
        "upload_id",
        *keep_cols,
        "status",
        "row_no",
        "line",
        "numbers.features",
        expr("try_cast(numbers.label AS int) AS label"),
        reason.alias("reason"),
    )


def check_checkpoint_schemas(schemas: Mapping[str, TrainingSchema]) -> Column:
    """Validate ``header`` against each checkpoint's schema, returning an array of (name, features, label, status)."""
    struct_exprs = []
    for name, schema in schemas.items():
        features = array_literal(schema.features)
        label = literal(schema.label)
        struct_exprs.append(
            f"({literal(name)}, {features}, {label}, {_status_sql(features, label)})"
        )
    fields = "checkpoint_name: string, features: array<string>, label_col: string, status: string"
    return expr(f"array({', '.join(struct_exprs)})").cast(f"array<struct<{fields}>>")


def parse_rows_per_model(files: DataFrame, key_col: str) -> DataFrame:
    """Parse files (``key_col``, header, body, uses) into one row per valid line and checkpoint.

    Each ``uses`` entry has a ``checkpoint_name``, plus ``features`` and a ``label_col`` that must be in the header.
    Lines are split once and validated on each checkpoint's columns. Returns ``row_no``, ``features`` and ``label``.
    """
    positions_sql = "transform(array_prepend(use.features, use.label_col), name -> int(array_position(header, name)) - 1)"
    checkpoint_positions_sql = f"transform(uses, use -> struct(use.checkpoint_name, {positions_sql} AS positions))"
    files = files.where("size(uses) > 0").withColumn(
        "uses", evaluate_once(expr(checkpoint_positions_sql))
    )
    lines = data_lines(
        files.withColumn("n_columns", size("header")), [key_col, "n_columns", "uses"]
    )
    rows = lines.where("size(cells) = n_columns").select(
        key_col, "row_no", "cells", inline("uses")
    )
    parsed_values = evaluate_once(
        expr(f"transform(positions, at -> {csv_text.parse_decimal_sql('cells[at]')})")
    )
    rows = (
        rows.withColumn("numbers", parsed_values)
        .where("numbers[0] = 0 OR numbers[0] = 1")
        .selectExpr(
            *(key_col, "checkpoint_name", "row_no"),
            "cast(slice(numbers, 2, size(numbers)) AS array<float>) AS features",
            "int(numbers[0]) AS label",
        )
    )
    return rows.where(is_finite_array("features"))


def accepted_rows(parsed: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return the rows from ``parse_lines`` that passed validation."""
    accepted = parsed.where("row_no IS NOT NULL AND reason IS NULL")
    return accepted.select("upload_id", *keep_cols, "row_no", "features", "label")


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and reason. An empty file yields one row with a null ``line``."""
    return parsed.where("reason IS NOT NULL").select(
        "upload_id", "row_no", "line", "reason"
    )


def summarize_ingestion(parsed: DataFrame) -> DataFrame:
    """Return each upload's status and its total, loaded, loaded fraud and rejected line counts."""
    is_loaded = "row_no IS NOT NULL AND reason IS NULL"
    return parsed.groupBy("upload_id", "status").agg(
        expr("count(row_no) AS n_lines"),
        expr(f"count_if({is_loaded}) AS n_loaded"),
        expr(f"count_if({is_loaded} AND label = 1) AS n_fraud"),
        expr(f"count(row_no) - count_if({is_loaded}) AS n_rejected"),
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type and count non-missing values for each CSV column in ``check_headers`` output."""
    lines = data_lines(files, ["upload_id", "header"])
    exploded = lines.selectExpr(
        "upload_id", "row_no", "cells", "posexplode(header) AS (position, column_name)"
    )
    cells = exploded.withColumn(
        "cell", expr("nullif(nullif(get(cells, position), ''), 'NaN')")
    )
    type_rank_sql = f"""CASE WHEN cell IS NULL OR cell IN ('inf', '-inf') THEN 1
                          WHEN cell RLIKE {literal(csv_text.INTEGER_PATTERN)} THEN 0
                          WHEN cell RLIKE {literal(csv_text.DECIMAL_PATTERN)} THEN 1 ELSE 2 END"""
    type_sql = f"array('integer', 'double', 'string')[if(count(row_no) = 0, 2, max({type_rank_sql}))]"
    return cells.groupBy(
        "upload_id", expr("position + 1 AS column_no"), "column_name"
    ).agg(
        expr(f"{type_sql} AS inferred_type"),
        expr("count(row_no) AS n_rows"),
        expr("count(cell) AS n_filled"),
    )


def absent_columns(
    files: DataFrame, schema: TrainingSchema = UPLOAD_SCHEMA
) -> DataFrame:
    """Return files from ``check_headers`` with missing feature or label columns, listed in ``absent``."""
    required_sql = array_literal([*schema.features, schema.label])
    return files.selectExpr(
        "upload_id", f"array_except({required_sql}, header) AS absent"
    ).where("size(absent) > 0")


def scale_per_file(
    files: DataFrame, schema: TrainingSchema = UPLOAD_SCHEMA
) -> DataFrame:
    """Return one row per cell of the schema columns present in each file, with features min-max scaled per file."""
    schema_cols = [*schema.features, schema.label]
    split_lines = transform(csv_text.non_empty_lines(col("body")), csv_text.cells)
    tables = _with_header_positions(ensure_parallelism(files), schema_cols).withColumn(
        "cells", evaluate_once(split_lines)
    )
    valid_row_nos_sql = "filter(transform(cells, (_, at) -> at), at -> at > 0 AND size(cells[at]) = n_columns)"
    columns = tables.withColumn("row_nos", evaluate_once(expr(valid_row_nos_sql)))
    columns = columns.selectExpr(
        "*", "posexplode(positions) AS (column_no, position)"
    ).where("position >= 0")
    # Each file is a single row, so column min and max can be computed before exploding the cells.
    values_sql = (
        f"transform(row_nos, at -> {csv_text.parse_decimal_sql('cells[at][position]')})"
    )
    finite_values = evaluate_once(
        expr(f"transform({values_sql}, x -> if(abs(x) < double('inf'), x, NULL))")
    )
    cells = (
        columns.select("upload_id", "column_no", "row_nos", finite_values.alias("xs"))
        .selectExpr(
            "*", "inline(array(struct(array_min(xs), array_max(xs)))) AS (low, high)"
        )
        .selectExpr("*", "inline(arrays_zip(row_nos, xs)) AS (row_no, x)")
    )
    scaled_sql = f"if(column_no = {len(schema.features)}, x, (x - low) / if(low = high, 1D, high - low))"
    column_name = text_at(schema_cols, "column_no").alias("column_name")
    return cells.select(
        "upload_id", "row_no", column_name, expr(f"{scaled_sql} AS cell_value")
    )


def _status_sql(features: str, label: str) -> str:
    return f"""CASE WHEN size(header) = 0 THEN 'empty'
                    WHEN NOT array_contains(header, {label}) THEN 'no_label'
                    WHEN size(array_except({features}, header)) > 0 THEN 'missing_features'
                    ELSE 'ok' END"""


def _with_header_positions(files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add ``positions``: the 0-based index of each column's first occurrence in the header, or -1 if missing."""
    positions_sql = f"transform({array_literal(column_names)}, name -> int(array_position(header, name)) - 1)"
    return files.withColumn("positions", expr(positions_sql))
