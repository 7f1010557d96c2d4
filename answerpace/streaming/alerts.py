"""Streaming alerts for unanswered questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from answerpace.functions.dates import DAY_MS, add_millis
from answerpace.operators.rows import filter_not_null, project_fields
from answerpace.registry import job
from answerpace.rules import ANSWER, QUESTION
from answerpace.sources.scratch import resumable_folder
from answerpace.sources.stores import VersionedTable
from answerpace.sources.tables import read_table
from answerpace.streaming.base import StreamingJob
from answerpace.streaming.replay import replay_rows

ANSWER_DEADLINE_MS = DAY_MS


def _aggregate_by_thread(events: DataFrame) -> DataFrame:
    return events.groupBy("question_id").agg(
        F.min("seen_at").alias("seen_at"),
        F.min("answered_at").alias("answered_at"),
        F.max("clock").alias("clock"),
    )


class UnansweredAlerts(StreamingJob):
    """Appends one alert for each question still unanswered 24 hours after it arrived.

    Posts must arrive in ``loaded_at`` order; the maximum value seen is the current stream time
    (``clock``). The query state holds the first question and answer arrival times per thread,
    because a question may be reloaded or arrive long after its answer. Questions that are not yet
    due are kept in a table holding about a day of data, so a batch never scans older ones.
    """

    @property
    def alerts(self) -> VersionedTable:
        schema = "question_id bigint, seen_at timestamp, due_at timestamp"
        return VersionedTable(self.spark, f"{self.folder}/alerts", schema)

    @property
    def waiting(self) -> VersionedTable:
        schema = "question_id bigint, seen_at timestamp, answered_at timestamp, clock timestamp"
        return VersionedTable(self.spark, f"{self.folder}/waiting", schema)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        is_question, is_answer = (
            F.col("post_type_id") == kind for kind in (QUESTION, ANSWER)
        )
        # Posts without a thread are grouped under a null key and only advance the stream time.
        events = project_fields(
            filter_not_null(stream, ["loaded_at"]),
            question_id=F.when(is_question, F.col("id")).when(
                is_answer, F.col("parent_id")
            ),
            seen_at=F.when(is_question & F.isnotnull("id"), F.col("loaded_at")),
            answered_at=F.when(is_answer, F.col("loaded_at")),
            clock="loaded_at",
        )
        return [self._on_updates(_aggregate_by_thread(events), "alerts", self._store)]

    def _store(self, changed_threads: DataFrame, batch_id: int) -> None:
        prev_state = self.waiting.read_before(batch_id)
        combined = prev_state.unionByName(changed_threads)
        prev_time, curr_time = (
            df.agg(F.max("clock")).scalar() for df in (prev_state, combined)
        )
        threads = _aggregate_by_thread(combined).withColumns(
            {"then": prev_time, "now": curr_time}
        )

        due_at = add_millis("seen_at", ANSWER_DEADLINE_MS)
        is_open = F.isnull("answered_at") | (F.col("answered_at") > due_at)
        is_newly_due = (due_at < F.col("now")) & (
            F.isnull("then") | (due_at >= F.col("then"))
        )
        overdue = threads.filter(is_open & is_newly_due)
        self.alerts.write(
            overdue.select("question_id", "seen_at", due_at.alias("due_at")), batch_id
        )
        # Also retain the most recently updated thread to carry the stream time to the next batch.
        should_retain = (is_open & (due_at >= F.col("now"))) | (
            F.col("clock") == F.col("now")
        )
        self.waiting.write(threads.filter(should_retain).drop("then", "now"), batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read_all()


@job
def stream_unanswered_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit an alert for each question still unanswered 24 hours after it arrived."""
    posts = read_table(spark, data_dir, "posts").select(
        "id", "post_type_id", "parent_id", "loaded_at"
    )
    return replay_rows(
        UnansweredAlerts(spark, resumable_folder(spark, folder)), posts, "loaded_at"
    )
