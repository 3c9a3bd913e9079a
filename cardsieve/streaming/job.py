"""Shared definition and runner for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsieve.runtime.session import configured

# Keep state on executor disks, so each micro-batch reads and checkpoints only the keys it touches.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with an idempotent micro-batch handler and a reader for its output table.

    ``state_partitions`` overrides the session's shuffle partition count for streams with few keys.
    ``large_state`` enables the RocksDB state store for state that may not fit in memory.
    """

    stream: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    read_result: Callable[[], DataFrame]
    output_dir: str
    output_mode: str = "append"
    state_partitions: int | None = None
    large_state: bool = False

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``1 minute``; by default, stop once caught up."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.on_batch
        )
        writer = writer.option("checkpointLocation", f"{self.output_dir}/progress")
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # A query copies the session config when it starts, so a temporary override is enough.
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with configured(
            self.stream.sparkSession,
            shuffle_conf | (_ROCKSDB_STATE_STORE_CONF if self.large_state else {}),
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the output table."""
        self.start().awaitTermination()
        return self.read_result()
