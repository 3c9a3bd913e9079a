"""Batch and streaming I/O for Parquet, CSV and JSON tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from cardsieve.errors import MissingInputError
from cardsieve.runtime import files, settings
from cardsieve.schemas import FIXED_SCHEMAS

# Use RFC 4180 quoting, preserve whitespace, and represent infinity the way most other tools do.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}
_FORMAT_OPTIONS = {"csv": CSV_OPTIONS, "json": {"ignoreNullFields": "false"}}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``, stored as either a single Parquet file or a directory."""
    return spark.read.load(
        f"{data_dir}/{table_name}.parquet", "parquet", FIXED_SCHEMAS.get(table_name)
    )


def has_files(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table has any data files."""
    return files.first_data_file(spark, f"{data_dir}/{table_name}.parquet") is not None


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    """Read a Parquet table as a file stream with bounded micro-batch sizes."""
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxBytesPerTrigger", settings.max_bytes_per_trigger(spark))
    # By default, Spark skips files more than a week older than the newest file seen.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob pattern because a plain path would have to be a directory.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV table with a header. Empty fields become null, including in string columns.

    ``column_types`` is a DDL string matched by column name. The header determines the columns and their
    order: missing columns are not added, and undeclared ones are read as strings. Without ``column_types``,
    the schema is inferred, which requires an extra scan. ``multi_line`` allows line breaks inside
    quoted fields, but prevents splitting a file across tasks.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    )
    if column_types is None:
        return reader.csv(path, inferSchema=True)
    declared_types = {
        field.name: field.dataType for field in StructType.fromDDL(column_types)
    }
    header = reader.csv(path).columns
    fields = [
        StructField(name, declared_types.get(name, StringType())) for name in header
    ]
    return reader.schema(StructType(fields)).csv(path)


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` is CSV, possibly compressed, based on its first data file's name."""
    file_name = files.first_data_file(spark, find_first_existing_path(spark, [path]))
    if file_name is None:
        raise MissingInputError(f"{path} holds no data files")
    return "csv" in file_name.lower().split(".")[1:]


def read_csv_or_parquet(
    spark: SparkSession,
    path: str,
    column_types: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read the table at ``path``, detecting whether it is CSV or Parquet."""
    return (
        read_csv(spark, path, column_types, multi_line)
        if is_csv(spark, path)
        else spark.read.parquet(path)
    )


def read_whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each matching file as one row, for directories of JSON documents or CSV uploads.

    Returns the ``file_path``, ``modified_at`` and ``body`` columns expected by the document and upload operators.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
    return files_df.select(
        col("path").alias("file_path"),
        col("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("body"),
    )


def compute_listing_checksum(spark: SparkSession, path: str) -> int:
    """Hash file metadata under ``path`` to detect added, removed or rewritten files without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(find_first_existing_path(spark, [path]))
    )
    return files_df.selectExpr(
        "nvl(bit_xor(xxhash64(path, length, modificationTime)), 0)"
    ).first()[0]


def find_first_existing_path(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the first path that exists, or raise ``MissingInputError``."""
    for path in paths:
        if files.exists(spark, path):
            return path
    raise MissingInputError(f"No table at {' or '.join(paths)}")


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as Parquet, CSV, JSON Lines or text, and return a DataFrame that reads the output.

    Overwrites this library's previous output at ``path``. Fails if it contains anything else, even another table.
    """
    _claim_output_path(df.sparkSession, path)
    writer = df.write.format(file_format).options(
        **_FORMAT_OPTIONS.get(file_format, {})
    )
    writer.partitionBy(*partition_by).save(path, mode="overwrite")
    output_df = read_output_table(df.sparkSession, path, df.schema, file_format)
    return output_df.to(df.schema.toNullable()) if partition_by else output_df


def write_fragments(fragments_df: DataFrame, path: str) -> None:
    """Write space-terminated text fragments whose part files, concatenated in name order, form one document."""
    _claim_output_path(fragments_df.sparkSession, path)
    fragments_df.write.mode("overwrite").text(path, lineSep=" ")


def read_output_table(
    spark: SparkSession, path: str, schema: StructType | str, file_format: str
) -> DataFrame:
    """Read a table written by ``write_table``."""
    return (
        spark.read.format(file_format)
        .options(**_FORMAT_OPTIONS.get(file_format, {}))
        .schema(schema)
        .load(path)
    )


def _claim_output_path(spark: SparkSession, path: str) -> None:
    """Claim ``path`` with an ownership marker, stored next to the table so it survives an interrupted overwrite."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    files.claim_output_dir(spark, path, f"{parent}{separator}.{name}.cardsieve")
