"""Parquet tables with exactly-once batch writes, for streaming and other incremental jobs.

Each batch writes to its own directory and is committed once Spark writes the ``_SUCCESS`` marker. Replaying
a batch after a restart is therefore idempotent, and the batch can read the table as it was before it ran.
Batch IDs are consecutive from 0, so a batch can compute the paths it needs without listing directories.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from cardsieve.runtime import files
from cardsieve.runtime.joins import join_lookup, estimate_table_bytes
from cardsieve.runtime.session import create_local_df


class _BatchDir(NamedTuple):
    """A batch directory and the first batch ID it covers."""

    first: int
    path: str


@dataclass(frozen=True)
class _BatchTable:
    spark: SparkSession
    path: str
    schema: str

    def _complete_paths(self) -> list[str]:
        markers = files.glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )


@dataclass(frozen=True)
class AppendTable(_BatchTable):
    """An append-only table written in batches."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been committed."""
        _write_once(df, f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self._complete_paths(), self.schema)


@dataclass(frozen=True)
class KeyedTable(_BatchTable):
    """A merge-on-read table with one row per key, maintained by batch upserts.

    Each batch writes only its own rows. Reads return the latest row per key, ordered by ``newest_by`` and then
    batch ID. If ``combine`` is set, it reduces each key's rows to one instead, and must be associative.
    To keep reads fast, every 8th batch also compacts the previous 7, every 64th the previous 63, and so on.
    Directories superseded by compaction are never read again and can be left to a retention policy.
    """

    key: Sequence[str]
    newest_by: Sequence[str] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    merge_every: int = 8

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must contain at most one row per key."""
        batch_id_col = lit(batch_id).cast("bigint")
        batch_dir = self._folder_of(batch_id)
        if batch_dir.first < batch_id:
            previous_df = self._versions(self._paths(batch_id, batch_dir.first))
            df = self._current(
                previous_df.unionByName(df.withColumn("_batch_id", batch_id_col))
            )
        _write_once(df.withColumn("_batch_id", batch_id_col), batch_dir.path)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``, optionally filtered to ``keys``."""
        paths = self._paths(self.next_batch_id() if before is None else before)
        versions_df = self._versions(paths)
        if paths and keys is not None:
            versions_df = _filter_by_keys(versions_df, keys)
        return (self._current(versions_df) if len(paths) > 1 else versions_df).drop(
            "_batch_id"
        )

    def next_batch_id(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(
            (int(re.search(r"\d+$", path)[0]) + 1 for path in self._complete_paths()),
            default=0,
        )

    def _folder_of(self, batch_id: int) -> _BatchDir:
        span = 1
        while (batch_id + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        start_id = batch_id + 1 - span
        return _BatchDir(
            start_id,
            f"{self.path}/batch={batch_id if span == 1 else f'{start_id}_to_{batch_id}'}",
        )

    def _paths(self, before: int, start_id: int = 0) -> list[str]:
        """Return the directories that cover each batch in ``[start_id, before)`` exactly once."""
        paths = []
        while before > start_id:
            before, path = self._folder_of(before - 1)
            paths.append(path)
        return paths

    def _versions(self, paths: list[str]) -> DataFrame:
        return self._read(paths, f"{self.schema}, _batch_id bigint")

    def _current(self, versions_df: DataFrame) -> DataFrame:
        if self.combine:
            return self.combine(versions_df)
        window = Window.partitionBy(*self.key).orderBy(
            *map(desc, (*self.newest_by, "_batch_id"))
        )
        return (
            versions_df.withColumn("_age", row_number().over(window))
            .where("_age = 1")
            .drop("_age")
        )


def _write_once(df: DataFrame, batch_path: str) -> None:
    if files.exists(df.sparkSession, f"{batch_path}/_SUCCESS"):
        # Force evaluation with a no-op write: a stateful stream commits its state only if the batch is computed.
        df.write.format("noop").mode("append").save()
    else:
        table_path = batch_path.rpartition("/")[0]
        files.claim_output_dir(df.sparkSession, table_path, f"{table_path}/.cardsieve")
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(batch_path, mode="overwrite")


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching ``keys``. A range filter on the first key column lets the scan skip old files."""
    first_key = keys.columns[0]
    keys = keys.distinct()
    min_key, max_key, size_bytes = keys.agg(
        F.min(first_key), F.max(first_key), estimate_table_bytes(keys)
    ).first()
    return join_lookup(
        df.where(col(first_key).between(min_key, max_key)),
        keys,
        keys.columns,
        "left_semi",
        size_bytes,
    )
