"""Streaming answer speed metrics computed from pair files. Late data is never dropped."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from answerpace.functions.dates import HOUR_MS
from answerpace.operators.leaderboard import join_users_to_stats, select_users
from answerpace.operators.lookups import KeyRanges
from answerpace.operators.pairs import select_archived_pairs
from answerpace.operators.totals import mean_latency_where, speeds
from answerpace.registry import job
from answerpace.sources.delimited import PAIR_FIELDS, with_parsed_fields
from answerpace.sources.scratch import resumable_folder
from answerpace.sources.stores import UpsertTable, VersionedTable
from answerpace.sources.tables import read_table
from answerpace.streaming.base import StreamingJob
from answerpace.streaming.replay import replay_lines


@dataclass
class LiveLeaderboard(StreamingJob):
    """Maintains a leaderboard from a stream of pair lines, upserting only changed users.

    The first start writes a deduplicated display name lookup table sorted by user ID, and each
    batch reads only the key ranges that cover its changed users.
    """

    users: DataFrame

    @property
    def leaderboard(self) -> UpsertTable:
        schema = "user_id bigint, display_name string, answer_count bigint, answer_speed double"
        keys = ["user_id", "display_name"]
        return UpsertTable(self.spark, f"{self.folder}/leaderboard", schema, keys)

    @property
    def names(self) -> VersionedTable:
        schema = "user_id bigint, display_name string"
        return VersionedTable(self.spark, f"{self.folder}/names", schema)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        self.names.write(select_users(self.users).orderBy("user_id"), 0)
        changed_users = speeds(
            select_archived_pairs(with_parsed_fields(stream, PAIR_FIELDS))
        )
        return [self._on_updates(changed_users, "leaderboard", self._store)]

    def _store(self, changed_users: DataFrame, batch_id: int) -> None:
        names = self.names.read(0).filter(
            KeyRanges(changed_users, "user_id").cover("user_id")
        )
        self.leaderboard.upsert(join_users_to_stats(changed_users, names), batch_id)

    def read(self) -> DataFrame:
        return self.leaderboard.read()


@job
def stream_leaderboard(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update a leaderboard with display names as pair files arrive."""
    users = read_table(spark, data_dir, "users")
    leaderboard = LiveLeaderboard(spark, resumable_folder(spark, folder), users)
    return replay_lines(leaderboard, read_table(spark, data_dir, "pair_lines"))


class LatencyWindows(StreamingJob):
    """Aggregates site-wide latency over 7-day sliding windows from a stream of pair lines.

    A window starts at each UTC midnight. State grows by only one row per day, so no watermark is
    needed to bound it.
    """

    @property
    def windows(self) -> UpsertTable:
        schema = (
            "window_start timestamp, window_end timestamp, pair_count bigint, mean_seconds double, "
            "slow_count bigint"
        )
        return UpsertTable(
            self.spark, f"{self.folder}/windows", schema, ["window_start"]
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        pairs = select_archived_pairs(with_parsed_fields(stream, PAIR_FIELDS))
        window_stats = (
            pairs.groupBy(F.window("answered_at", "7 days", "1 day"))
            .agg(
                F.count("*").alias("pair_count"),
                mean_latency_where(pairs).alias("mean_seconds"),
                F.count_if(F.col("latency_ms") > HOUR_MS).alias("slow_count"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .drop("window")
        )
        return [self._on_updates(window_stats, "windows", self.windows.upsert)]

    def read(self) -> DataFrame:
        return self.windows.read()


@job
def stream_latency_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Monitor site-wide accepted answer latency over 7-day sliding windows."""
    windows = LatencyWindows(spark, resumable_folder(spark, folder))
    return replay_lines(windows, read_table(spark, data_dir, "pair_lines"))
