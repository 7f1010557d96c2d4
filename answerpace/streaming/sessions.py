"""Streaming sessionization of each user's answers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from answerpace.functions.dates import MINUTE_MS, elapsed_ms
from answerpace.operators.leaderboard import POST_COLUMNS
from answerpace.operators.pairs import select_answers
from answerpace.operators.rows import union_all
from answerpace.registry import job
from answerpace.sources.scratch import resumable_folder
from answerpace.sources.stores import UpsertTable
from answerpace.sources.tables import read_table
from answerpace.streaming.base import StreamingJob, deduplicate_stream
from answerpace.streaming.replay import replay_rows

SESSION_GAP_MS = 30 * MINUTE_MS


def compute_session_changes(existing: DataFrame, new_answers: DataFrame) -> DataFrame:
    """Return sessions created or extended by ``new_answers``, plus tombstones for superseded ones.

    Answers in the same time bucket of ``SESSION_GAP_MS`` always share a session, so they are
    pre-aggregated. Each user's window partition is then bounded by the time range it covers,
    regardless of how many answers the user posts.
    """
    time_bucket = F.floor(F.unix_millis("answered_at") / SESSION_GAP_MS).alias("slot")
    new_intervals = new_answers.groupBy("user_id", time_bucket).agg(
        F.min("answered_at").alias("first_at"),
        F.max("answered_at").alias("last_at"),
        F.count("*").alias("answer_count"),
    )
    is_new = F.isnotnull("slot")

    user_window = Window.partitionBy("user_id").orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = elapsed_ms(prev_max_end, "first_at") <= SESSION_GAP_MS
    intervals = (
        union_all([existing, new_intervals])
        .withColumn(
            "opens_at", F.when(is_within_gap, None).otherwise(F.col("first_at"))
        )
        .withColumn("opened_at", F.max("opens_at").over(user_window))
    )
    updated = (
        intervals.groupBy("user_id", F.col("opened_at").alias("first_at"))
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("answer_count").alias("answer_count"),
            F.bool_or(is_new).alias("is_touched"),
        )
        .filter("is_touched")
    )
    superseded = intervals.filter(~is_new & (F.col("first_at") != F.col("opened_at")))
    return union_all(
        df.select(*existing.columns, F.lit(removed).alias(UpsertTable.REMOVED))
        for df, removed in ((updated, False), (superseded, True))
    )


class AnswerSessions(StreamingJob):
    """Sessionizes each user's answers with a 30-minute inactivity gap, from posts in any order.

    Spark's session windows either drop late rows or rewrite all sessions in every batch. This job
    lets a late answer merge two existing sessions, and writes only the sessions that changed.
    """

    @property
    def sessions(self) -> UpsertTable:
        schema = (
            "user_id bigint, first_at timestamp, last_at timestamp, answer_count bigint"
        )
        return UpsertTable(
            self.spark, f"{self.folder}/sessions", schema, ["user_id", "first_at"]
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [
            self._on_updates(
                deduplicate_stream(select_answers(stream)), "sessions", self._store
            )
        ]

    def _store(self, new_answers: DataFrame, batch_id: int) -> None:
        active_users = new_answers.select("user_id").distinct()
        (earliest_ms,) = new_answers.agg(F.min(F.unix_millis("answered_at"))).first()
        # Sessions only grow, so skip those that ended over one gap before the earliest new answer.
        is_candidate = F.col("last_at") >= F.timestamp_millis(
            F.lit((earliest_ms or 0) - SESSION_GAP_MS)
        )
        existing = self.sessions.read(
            as_of=batch_id - 1, matching=active_users, where=is_candidate
        )
        self.sessions.upsert(compute_session_changes(existing, new_answers), batch_id)

    def read(self) -> DataFrame:
        return self.sessions.read()


@job
def stream_answer_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each user's answers, merging sessions when a late answer closes the gap."""
    posts = read_table(spark, data_dir, "posts").select(*POST_COLUMNS)
    return replay_rows(AnswerSessions(spark, resumable_folder(spark, folder)), posts)
