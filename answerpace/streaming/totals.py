"""Incrementally update the leaderboard's per-user totals from a stream of post changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from answerpace.plans.upkeep.refresh import RefreshedTotals
from answerpace.registry import job
from answerpace.sources.scratch import own_scratch, resumable_folder
from answerpace.sources.tables import read_table
from answerpace.streaming.base import StreamingJob
from answerpace.streaming.replay import replay_rows


class LiveTotals(StreamingJob):
    """Applies each micro-batch of changes to the stored totals; call ``totals.create`` first.

    The streaming query is stateless. The stored totals track the latest change for each post, so
    late changes, duplicate deliveries and replays after a failure need no extra handling.
    """

    @property
    def totals(self) -> RefreshedTotals:
        return RefreshedTotals(self.spark, self.folder)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [self._on_updates(stream, "totals", self._store)]

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        with own_scratch(self.spark):
            self.totals.apply_batch(changes)

    def read(self) -> DataFrame:
        return self.totals.read()


@job
def stream_refresh_leaderboard(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update per-user totals from the change stream, retracting answers that no longer count."""
    streaming_job = LiveTotals(spark, resumable_folder(spark, folder))
    streaming_job.totals.create(read_table(spark, data_dir, "posts"))
    return replay_rows(streaming_job, read_table(spark, data_dir, "post_changes"))
