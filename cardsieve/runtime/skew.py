"""Data skew utilities: detect hot keys and repartition inputs that have too few splits."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cardsieve.defaults import SEED
from cardsieve.functions.sql_text import literal, quoted_list
from cardsieve.runtime import files, settings
from cardsieve.runtime.session import reused

# A key is hot once it has about a quarter of the average rows per task, which corresponds to
# HOT_KEY_SAMPLES sampled rows. The sample is capped at roughly MAX_SAMPLES narrow numeric rows.
SHARES_PER_TASK = 4
HOT_KEY_SAMPLES = 32
MAX_SAMPLES = 1 << 19

_MIN_SPLIT_BYTES = 4 << 20
_REPARTITION_BYTES_PER_TASK = 128 << 10


class SkewedGroups(NamedTuple):
    """Sampled rows by key hash, for groups with more than ``threshold`` samples."""

    samples: dict[int, list[tuple]]
    threshold: int


def group_hash_sql(group_cols: Sequence[str]) -> str:
    """Return SQL for a fixed-size hash of the group key. A collision only splits a group unnecessarily."""
    return f"xxhash64({quoted_list(group_cols)})"


def in_groups_sql(group_cols: Sequence[str], hashes: Iterable[int]) -> str:
    """Return a SQL predicate matching rows whose group key hash is in ``hashes``."""
    return f"{group_hash_sql(group_cols)} IN ({', '.join(map(literal, hashes))})"


def find_skewed_groups(
    df: DataFrame, group_cols: Sequence[str], sample_exprs: Sequence[str] = ()
) -> SkewedGroups:
    """Find groups too large for one task, and sample the SQL expressions ``sample_exprs`` for each.

    The sample only affects partitioning; query results never depend on which rows are sampled.
    """
    spark = df.sparkSession
    hot_group_rows = settings.hot_group_rows(spark)
    threshold = min(HOT_KEY_SAMPLES, hot_group_rows)
    target_size = min(
        threshold * SHARES_PER_TASK * settings.shuffle_partitions(spark), MAX_SAMPLES
    )
    # Scan the input once with a fixed sampling fraction, then downsample to a bounded size.
    with reused(
        df.selectExpr(group_hash_sql(group_cols), *sample_exprs).sample(
            threshold / hot_group_rows, SEED
        )
    ) as sample_df:
        sample_size = sample_df.count()
        rows = (
            sample_df.sample(min(target_size / sample_size, 1.0), SEED).collect()
            if sample_size > threshold
            else []
        )

    samples = defaultdict(list)
    for key_hash, *values in rows:
        samples[key_hash].append(tuple(values))
    return SkewedGroups(
        {
            key_hash: group
            for key_hash, group in samples.items()
            if len(group) > threshold
        },
        threshold,
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input with too few splits before expensive per-row processing.

    An input with enough splits to use the cluster is returned unchanged. Streams are always
    repartitioned because any micro-batch may consist of a single file.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(num_cores)
    input_files = df.inputFiles()
    if not 0 < 2 * len(input_files) <= num_cores:
        return df
    file_sizes = {uri: files.get_file_size(spark, uri) for uri in input_files}
    num_partitions = min(
        num_cores, math.ceil(sum(file_sizes.values()) / _REPARTITION_BYTES_PER_TASK)
    )
    num_splits = sum(
        1 if size <= _MIN_SPLIT_BYTES else _count_file_splits(spark, uri, size)
        for uri, size in file_sizes.items()
    )
    return df.repartition(num_partitions) if num_partitions >= 2 * num_splits else df


def _count_file_splits(spark: SparkSession, uri: str, size_bytes: int) -> int:
    """Return how many tasks can read a file in parallel. Parquet splits only at row group boundaries."""
    num_splits = math.ceil(size_bytes / _MIN_SPLIT_BYTES)
    return (
        min(num_splits, files.row_group_count(spark, uri))
        if uri.endswith(".parquet")
        else num_splits
    )
