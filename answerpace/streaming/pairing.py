"""Incremental join of incoming questions with their accepted answers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from answerpace.functions.dates import DAY_MS, HOUR_MS, add_millis
from answerpace.operators.leaderboard import POST_COLUMNS
from answerpace.operators.pairs import (
    answer_join_key,
    created_at,
    join_collapsed,
    select_answers,
    select_questions,
)
from answerpace.operators.rows import filter_not_null, expand_duplicates
from answerpace.registry import job
from answerpace.sources.scratch import own_scratch, resumable_folder
from answerpace.sources.stores import VersionedTable
from answerpace.sources.tables import TYPED_POST_KEYS, read_table
from answerpace.streaming.base import StreamingJob
from answerpace.streaming.replay import replay_rows

_PAIRS_SCHEMA = "question_id bigint, answer_id bigint, user_id bigint, latency_ms bigint, matched_at timestamp"


@dataclass
class AcceptedPairs(StreamingJob):
    """Appends each pair whose posts arrive within ``wait_days`` of each other, in either order.

    Posts must arrive in ``loaded_at`` order, with a tolerance of one hour. They are buffered in a
    table because a stream-stream join fixes its state partitioning for the lifetime of the query.
    This lets each batch handle skew in whichever answer IDs are currently hot keys.

    A batch writes only its own posts. Every ``compact_every`` batches, the unexpired posts are
    compacted into one version, and the expired ones are never read again.
    """

    wait_days: int = 30
    compact_every: int = 16

    @property
    def pairs(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/pairs", _PAIRS_SCHEMA)

    @property
    def waiting(self) -> VersionedTable:
        schema = f"{TYPED_POST_KEYS}, loaded_at timestamp"
        return VersionedTable(self.spark, f"{self.folder}/waiting", schema)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        joinable = filter_not_null(stream, ["loaded_at"]).filter(
            answer_join_key().isNotNull()
        )
        posts = joinable.withColumn("creation_date", created_at(joinable))
        return [
            self._on_updates(
                posts.select(*POST_COLUMNS, "loaded_at"), "pairs", self._store
            )
        ]

    def _store(self, new_posts: DataFrame, batch_id: int) -> None:
        buffered = self._still_waiting(new_posts, batch_id)
        # Join new questions with all answers, and buffered questions with new answers only.
        with own_scratch(self.spark):
            self.pairs.write(
                self._match(new_posts, buffered.union(new_posts)).union(
                    self._match(buffered, new_posts)
                ),
                batch_id,
            )
        self.waiting.write(
            new_posts if batch_id % self.compact_every else buffered.union(new_posts),
            batch_id,
        )

    def _still_waiting(self, new_posts: DataFrame, batch_id: int) -> DataFrame:
        last_compaction = (
            max(batch_id - 1, 0) // self.compact_every * self.compact_every
        )
        buffered = self.waiting.read(*range(last_compaction, batch_id))
        [earliest_ms] = new_posts.agg(F.unix_millis(F.min("loaded_at"))).first()
        if earliest_ms is None:
            return buffered
        cutoff = F.timestamp_millis(
            F.lit(earliest_ms - self.wait_days * DAY_MS - HOUR_MS)
        )
        return buffered.filter(F.col("loaded_at") >= cutoff)

    def _match(self, question_side: DataFrame, answer_side: DataFrame) -> DataFrame:
        pairs = join_collapsed(
            select_questions(question_side, question_loaded="loaded_at"),
            select_answers(answer_side, answer_loaded="loaded_at"),
        )
        arrival_columns = ("question_loaded", "answer_loaded")
        deadline = add_millis(F.least(*arrival_columns), self.wait_days * DAY_MS)
        matched = pairs.withColumn("matched_at", F.greatest(*arrival_columns))
        return expand_duplicates(
            matched.filter(F.col("matched_at") <= deadline)
        ).select("question_id", "answer_id", "user_id", "latency_ms", "matched_at")

    def read(self) -> DataFrame:
        return self.pairs.read_all()


@job
def stream_accepted_pairs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join questions and their accepted answers that arrive within 30 days of each other."""
    posts = read_table(spark, data_dir, "posts").select(*POST_COLUMNS, "loaded_at")
    return replay_rows(
        AcceptedPairs(spark, resumable_folder(spark, folder)), posts, "loaded_at"
    )
