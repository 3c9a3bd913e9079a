"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

Whatever is read more than once goes there, so that it outlives the executors that computed it.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardsieve.errors import ConfigurationError
from cardsieve.runtime import files


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. It must be configured even in local mode."""
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return shared_dir


def resolve_output_dir(
    spark: SparkSession, name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/cardsieve/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a summary DataFrame to compute it once and truncate its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Stage a large DataFrame as Parquet so it is computed once and later reads can prune columns.

    Each call writes to a new directory, which is deleted when the application exits.
    """
    spark = df.sparkSession
    staging_dir = resolve_output_dir(spark, "staged")
    df.write.parquet(staging_dir, mode="errorifexists")
    files.delete_on_exit(spark, staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)
