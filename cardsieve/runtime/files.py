"""Small-file I/O and directory listing helpers for any Hadoop-compatible file system."""

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

from cardsieve.errors import ConfigurationError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for libraries unaware of Spark's default file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names non-recursively. A file gives its own name; a missing path, an empty list."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def row_group_count(spark: SparkSession, uri: str) -> int:
    """Read the row group count from a Parquet file's footer, given a URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first data file at or below ``path``, or None. Skips marker and hidden files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    file_iter = fs.listFiles(hadoop_path, True)
    while file_iter.hasNext():
        name = file_iter.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Register a directory just created by this application for deletion on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def claim_output_dir(spark: SparkSession, folder: str, marker: str) -> None:
    """Mark a directory as this library's output by creating the ``marker`` file if it does not exist.

    Raises ``ConfigurationError`` for a non-empty directory with no marker, to avoid overwriting unrelated files.
    """
    if not exists(spark, marker):
        if existing_names := list_names(spark, folder):
            raise ConfigurationError(
                f"{folder} is not earlier output, yet holds {max(existing_names)}; choose another folder"
            )
        write_text(spark, marker, "")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_document(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a JSON document."""
    write_text(spark, path, json.dumps(document, indent=2) + "\n")


def truncate_document(spark: SparkSession, path: str) -> None:
    """Truncate a completion marker to invalidate it before the corresponding output is overwritten."""
    write_text(spark, path, "")


def read_document(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON document, returning None if it is missing, empty or partially written.

    Only a fully written document parses, so it can serve as a completion marker for a step.
    """
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_text(spark, path))
    except json.JSONDecodeError:
        return None


def _resolve_hadoop_path(spark: SparkSession, path: Any) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM gateway, since PySpark has no wrapper for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
