"""Base classes for streaming jobs, with shared checkpointing, output location and startup logic."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridtally.runtime import default_settings
from gridtally.sinks.keyed import KeyedTable

# Corrections can arrive months late and must not be dropped, so there is no watermark and state is
# never evicted. RocksDB keeps the state on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default state partition count, which is fixed when a stream first starts."""
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else 200
    return {
        "spark.sql.shuffle.partitions": str(max(sc.defaultParallelism, min_partitions))
    }


class StreamJob(ABC):
    """Base class for a streaming job that writes its checkpoint and tables under `output_dir`.

    Spark may replay the last micro-batch after a restart. Writes are keyed by batch ID, so a
    replay overwrites the earlier attempt and no data is lost or duplicated.
    """

    def __init__(self, stream_df: DataFrame, output_dir: str) -> None:
        self.spark = stream_df.sparkSession
        self.stream = stream_df
        self.folder = output_dir

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every `interval` or, if unset, `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with default_settings(
            self.spark, _ROCKSDB_STATE_SETTINGS | _state_partition_settings(self.spark)
        ):
            return (
                self.stream.writeStream.outputMode("update")
                .foreachBatch(self.store_batch)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()


class AggregateUpsertJob(StreamJob):
    """Materializes a streaming aggregation by upserting the rows each micro-batch updates."""

    def __init__(
        self, aggregate_df: DataFrame, key: list[str], output_dir: str
    ) -> None:
        super().__init__(aggregate_df, output_dir)
        self.table = KeyedTable(
            self.spark, f"{output_dir}/result", aggregate_df.schema, key
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
