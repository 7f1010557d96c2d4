"""Streaming ingestion of posts from dump files and from the change log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from answerpace.operators.changes import is_delete, get_latest_changes
from answerpace.operators.leaderboard import POST_COLUMNS
from answerpace.registry import job
from answerpace.sources.dumps import attribute_names, parse_lines, typed_columns
from answerpace.sources.quarantine import MALFORMED
from answerpace.sources.scratch import IterationStateTable, resumable_folder
from answerpace.sources.stores import UpsertTable, VersionedTable
from answerpace.sources.tables import TYPED_POST_KEYS, read_table
from answerpace.streaming.base import StreamingJob, deduplicate_stream
from answerpace.streaming.replay import replay_lines, replay_rows


class DumpIngest(StreamingJob):
    """Parses and deduplicates a stream of dump lines into a typed table, regardless of record age.

    Malformed lines and records without a valid ID or date are deduplicated and quarantined.
    """

    @property
    def posts(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/posts", TYPED_POST_KEYS)

    @property
    def quarantine(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/quarantine", "reason string, line string"
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        parsed = parse_lines(stream, attribute_names(TYPED_POST_KEYS))
        typed = parsed.filter(F.col("is_record") | F.col("is_malformed")).select(
            *typed_columns(TYPED_POST_KEYS), "is_malformed", "line"
        )
        reason = (
            F.when(F.col("is_malformed"), MALFORMED)
            .when(F.isnull("id"), "bad_id")
            .when(F.isnull("creation_date"), "bad_date")
        )
        rejected_line = F.when(reason.isNotNull(), F.col("line"))
        validated = typed.select(
            *POST_COLUMNS, reason.alias("reason"), rejected_line.alias("line")
        )
        validation_status = F.when(F.isnull("reason"), "sound").otherwise("faulty")
        new_rows = deduplicate_stream(validated).withColumn(
            "verdict", validation_status
        )
        # Stage each batch next to the target tables so its files can be moved instead of copied.
        staging = IterationStateTable(
            self.spark, f"{self.folder}/incoming", partition_by="verdict"
        )
        return [
            self._on_updates(
                new_rows, "posts", lambda _, n: self._store(staging, n), staging
            )
        ]

    def _store(self, staging: IterationStateTable, batch_id: int) -> None:
        self.quarantine.write(partial(staging.move_partition, "faulty"), batch_id)
        self.posts.write(partial(staging.move_partition, "sound"), batch_id)

    def read(self) -> DataFrame:
        return self.posts.read_all()


@job
def stream_dump_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest dump files into a typed, deduplicated posts table as they arrive."""
    ingest = DumpIngest(spark, resumable_folder(spark, folder))
    return replay_lines(ingest, read_table(spark, data_dir, "post_lines"))


class PostUpserts(StreamingJob):
    """Upserts each post's latest change from a CDC stream with out-of-order or duplicate events.

    Deleted posts remain as tombstones marked ``deleted``, so an older change that arrives late
    cannot restore them.
    """

    @property
    def posts(self) -> UpsertTable:
        schema = (
            "id bigint, change_id bigint, changed_at timestamp, deleted boolean, post_type_id int, "
            "accepted_answer_id bigint, creation_date string, owner_user_id bigint"
        )
        return UpsertTable(self.spark, f"{self.folder}/posts", schema, ["id"])

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        values = (
            F.when(~is_delete(), F.col(column)).alias(column)
            for column in POST_COLUMNS[1:]
        )
        changes = stream.select(
            "id", "change_id", "changed_at", is_delete().alias("deleted"), *values
        )
        return [
            self._on_updates(get_latest_changes(changes), "posts", self.posts.upsert)
        ]

    def read(self) -> DataFrame:
        return self.posts.read()


@job
def stream_post_upserts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the latest state of each changed post from an out-of-order change stream."""
    upserts = PostUpserts(spark, resumable_folder(spark, folder))
    return replay_rows(upserts, read_table(spark, data_dir, "post_changes"))
