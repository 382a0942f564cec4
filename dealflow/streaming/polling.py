"""File source and trigger configuration for the streaming jobs."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dealflow.session import temporary_settings
from dealflow.sources.schemas import SCHEMAS

# Without a watermark, per-event state is never evicted, so store it in RocksDB on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default Spark ignores files over a week older than the newest one, which could skip restored or moved files.
_MAX_FILE_AGE = "36500d"
# A query copies the session config on startup, so queries that share a session must start one at a time.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class PollingConfig:
    """Trigger, input and shuffle settings for a streaming job."""

    # Trigger interval, such as "2 hours". With ``None`` the job processes all available data and stops.
    interval: str | None = None
    # Maximum files per micro-batch; remaining files are deferred to later batches.
    max_files: int = 1_000
    # "parquet", or "json" for JSON lines.
    file_format: str = "parquet"
    # Overrides the session's shuffle partition count. A stateful job cannot change this after its first run.
    partitions: int | None = None

    def read(self, spark: SparkSession, table: str, source: str) -> DataFrame:
        """Stream the files under ``source`` with the declared schema of ``table``. A schema mismatch fails the job."""
        reader = (
            spark.readStream.format(self.file_format)
            .schema(SCHEMAS[table])
            .option("maxFileAge", _MAX_FILE_AGE)
        )
        return reader.options(
            maxFilesPerTrigger=self.max_files, recursiveFileLookup=True, mode="FAILFAST"
        ).load(source)

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint: str
    ) -> StreamingQuery:
        """Start a streaming query. State store settings already set on the session take precedence."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _QUERY_START_LOCK:
            settings = {
                name: value
                for name, value in _STATE_STORE_SETTINGS.items()
                if spark.conf.get(name, None) is None
            }
            if self.partitions:
                settings["spark.sql.shuffle.partitions"] = str(self.partitions)
            with temporary_settings(spark, settings):
                return (
                    writer.option("checkpointLocation", checkpoint)
                    .trigger(**trigger)
                    .start()
                )

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame], object], checkpoint: str
    ) -> StreamingQuery:
        """Start a query that passes each batch's new or updated rows to ``handler``, which must be idempotent."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            # Persist the batch so that multiple actions read its files only once.
            try:
                handler(batch_df.persist())
            finally:
                batch_df.unpersist()

        return self.start(
            stream.sparkSession,
            stream.writeStream.outputMode("update").foreachBatch(process_batch),
            checkpoint,
        )


UNTIL_CAUGHT_UP = PollingConfig()
