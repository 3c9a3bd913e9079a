"""Tuning settings, read from the Spark session so they can be set with ``--conf``."""

from pyspark.sql import SparkSession

HOT_GROUP_ROWS = "spark.cardsieve.hotGroupRows"
MAX_BROADCAST_BYTES = "spark.cardsieve.maxBroadcastBytes"
MAX_BYTES_PER_TRIGGER = "spark.cardsieve.maxBytesPerTrigger"


def hot_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is always processed by a single task."""
    return int(spark.conf.get(HOT_GROUP_ROWS, "65536"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 << 20)))


def max_bytes_per_trigger(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch. Defaults to one full split per task slot."""
    return int(
        spark.conf.get(
            MAX_BYTES_PER_TRIGGER, str(shuffle_partitions(spark) * (128 << 20))
        )
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the target number of partitions for a shuffle stage."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)
