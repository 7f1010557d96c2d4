"""Streaming counts of questions and answers by creation date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from answerpace.functions.dates import HOUR_MS, add_millis, utc_day
from answerpace.operators.pairs import select_dated_rows
from answerpace.operators.rows import filter_not_null
from answerpace.registry import job
from answerpace.rules import ANSWER, QUESTION
from answerpace.sources.scratch import resumable_folder
from answerpace.sources.stores import VersionedTable
from answerpace.sources.tables import SCHEMAS, read_table
from answerpace.streaming.base import StreamingJob, event_time, deduplicate_stream
from answerpace.streaming.replay import replay_rows

LATE_AFTER_HOURS = 24

_POST_TYPE_BY_COUNT_COLUMN = {"question_count": QUESTION, "answer_count": ANSWER}


def _with_creation_watermark(posts: DataFrame) -> DataFrame:
    """Add a watermark based on ``created_at`` that never drops on-time posts.

    One future-dated post would advance a single watermark past all valid posts. Spark uses the
    minimum of multiple watermarks, so future-dated posts get their own. It is declared before
    their filter so that it keeps advancing when there are none.
    """
    delay = f"{LATE_AFTER_HOURS + 1} hours"
    is_future_dated = F.col("event_time") > F.col("loaded_at")
    events = posts.withColumn("event_time", event_time("created_at"))
    valid = events.filter(~is_future_dated).withWatermark("event_time", delay)
    return valid.unionByName(
        events.withWatermark("event_time", delay).filter(is_future_dated)
    )


class DailyActivity(StreamingJob):
    """Counts distinct posts per UTC creation date from a stream ordered by ``loaded_at``.

    Rows that arrive more than a day after creation are routed to a late-data table instead.
    Deduplication state is retained only while a duplicate could still arrive on time.
    """

    @property
    def days(self) -> VersionedTable:
        schema = "day date, question_count bigint, answer_count bigint"
        return VersionedTable(self.spark, f"{self.folder}/days", schema)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        posts = stream.filter(F.col("post_type_id").isin(QUESTION, ANSWER))
        valid_posts = select_dated_rows(filter_not_null(posts, ["id", "loaded_at"]))
        is_late = F.col("loaded_at") > add_millis(
            "created_at", LATE_AFTER_HOURS * HOUR_MS
        )
        on_time_posts = _with_creation_watermark(valid_posts.filter(~is_late))
        new_posts = deduplicate_stream(
            on_time_posts.select("id", "post_type_id", "created_at", "event_time")
        )
        return [
            self._on_updates(new_posts, "days", self._store),
            self._append(valid_posts.filter(is_late).drop("created_at"), "late_rows"),
        ]

    def _store(self, new_posts: DataFrame, batch_id: int) -> None:
        increments = (
            (F.col("post_type_id") == type_id).cast("bigint")
            for type_id in _POST_TYPE_BY_COUNT_COLUMN.values()
        )
        counts = self.days.read_before(batch_id).union(
            new_posts.select(utc_day("created_at"), *increments)
        )
        self.days.write(
            counts.groupBy("day").agg(
                *(F.sum(c).alias(c) for c in _POST_TYPE_BY_COUNT_COLUMN)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.days.read_latest()

    def read_late_rows(self) -> DataFrame:
        """Read the late posts excluded from the counts. Columns absent from the stream are null."""
        return self._appended("late_rows", SCHEMAS["posts"])


@job
def stream_daily_activity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count incoming questions and answers per day, storing rows over a day late separately."""
    posts = read_table(spark, data_dir, "posts")
    activity = DailyActivity(spark, resumable_folder(spark, folder))
    return replay_rows(activity, posts, "loaded_at")
