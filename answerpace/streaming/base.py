"""Shared streaming infrastructure: checkpoints, triggers, sinks and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from answerpace.session import session_settings
from answerpace.sources import files
from answerpace.sources.scratch import IterationStateTable

# Several jobs retain state for every key they have seen. RocksDB keeps that state off-heap.
# Explicit session settings override these defaults.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job relies on a watermark to emit rows, so state eviction can wait for the next data batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass
class StreamingJob(ABC):
    """A resumable streaming job.

    Attributes:
        folder: Shared storage for the job's checkpoints and tables.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the job
            processes all available input and stops.
        state_partitions: Number of state store partitions. Defaults to the shuffle partition
            count. The first start fixes this value for the lifetime of the checkpoint.
    """

    spark: SparkSession
    folder: str
    _: KW_ONLY
    interval: str | None = None
    state_partitions: int | None = None

    @abstractmethod
    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job's queries."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result."""

    def run(self, stream: DataFrame) -> None:
        """Start the job and await termination. On failure, stop all its queries and raise."""
        queries = self.start(stream)
        try:
            while not all([query.awaitTermination(timeout=5) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def _append(self, stream: DataFrame, table: str) -> StreamingQuery:
        """Append ``stream`` exactly once to a Parquet table in the job's folder."""
        writer = stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/{table}"
        )
        return self._launch(writer, table)

    def _appended(self, table: str, schema: str) -> DataFrame:
        """Read a table written by :meth:`_append`; it is empty before the job's first start."""
        path = f"{self.folder}/{table}"
        paths = [path] if files.exists(self.spark, path) else []
        return self.spark.read.schema(schema).parquet(*paths)

    def _on_updates(
        self,
        updates: DataFrame,
        name: str,
        write_batch: Callable[[DataFrame, int], None],
        staging_table: IterationStateTable | None = None,
    ) -> StreamingQuery:
        """Call ``write_batch`` with each batch's changed rows and ID. Failed batches are replayed.

        The rows are materialized first. This commits the query state even if ``write_batch`` skips
        an already written batch, and lets it read the rows repeatedly under adaptive query
        execution. They are staged in ``staging_table``, or in scratch space by default.
        """
        staging = staging_table or IterationStateTable(self.spark)
        writer = updates.writeStream.foreachBatch(
            lambda df, n: write_batch(staging.replace(df), n)
        )
        return self._launch(writer.outputMode("update"), name)

    def _launch(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.folder}/checkpoints/{name}"
        # A query copies the session's settings when it starts.
        with session_settings(self.spark, settings):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. For use in update mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if all its occurrences have the same batch
    timestamp. If a column has a watermark, rows older than it are evicted from state.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def event_time(timestamp_column: str) -> Column:
    """Clamp a timestamp to after the Unix epoch, as the initial watermark drops earlier rows."""
    return F.greatest(timestamp_column, F.timestamp_seconds(F.lit(1)))
