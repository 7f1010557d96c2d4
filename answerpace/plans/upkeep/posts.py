"""Posts table maintenance: deduplication, dump upserts and change data capture (CDC).

Merging a dump or applying the change log writes a new table version, so the previous version
remains readable during and after the write.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.text import is_valid_long
from answerpace.operators.changes import is_delete
from answerpace.operators.joins import salted_join
from answerpace.operators.leaderboard import POST_COLUMNS
from answerpace.operators.pairs import created_at
from answerpace.operators.rows import filter_not_null, latest_per_key, union_all
from answerpace.registry import job
from answerpace.sources.dumps import (
    attribute_names,
    parse_dump,
    validate_dump,
    typed_columns,
)
from answerpace.sources.scratch import job_folder, materialize, write_parquet
from answerpace.sources.stores import VersionedTable
from answerpace.sources.tables import read_table

_MERGED_POSTS = (
    "id bigint, post_type_id int, accepted_answer_id bigint, creation_date string, "
    "owner_user_id bigint"
)
_LOGGED_COLUMNS = (
    *("id", "post_type_id", "accepted_answer_id", "parent_id"),
    *("creation_date", "owner_user_id", "score"),
)


def clean_posts(posts: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Write the most recently loaded row per post id and quarantine rows with a null id.

    Ties on load time are broken by column values, so the result is independent of input order.
    """
    value_columns = [
        "post_type_id",
        "accepted_answer_id",
        "parent_id",
        "created_at",
        "owner_user_id",
        "score",
    ]
    write_parquet(posts.filter(F.isnull("id")), quarantine_path)
    cleaned = (
        filter_not_null(posts, ["id"])
        .withColumn("created_at", created_at(posts))
        .groupBy("id")
        .agg(
            F.max(F.struct("loaded_at", *value_columns)).alias("last"),
            F.count("*").alias("source_rows"),
        )
        .select("id", "last.*", "source_rows")
        .drop("loaded_at")
    )
    return write_parquet(cleaned, path)


@job
def clean_posts_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate posts so that reloaded rows count once, and parse their timestamps."""
    folder = job_folder(spark, folder)
    return clean_posts(
        read_table(spark, data_dir, "posts"), f"{folder}/posts", f"{folder}/quarantine"
    )


def merge_by_id(target: DataFrame, source: DataFrame, order_by: str) -> DataFrame:
    """Upsert the latest ``source`` row per id by ``order_by``, with the outcome in ``action``.

    Ids missing from the source are retained as ``absent``, since they may be on malformed lines.
    A single aggregation by id resolves everything except the few absent ids with conflicting
    target rows, which are fetched with a join.
    """
    columns = source.drop(order_by).columns
    values = F.struct(*source.drop("id", order_by).columns)
    incoming = source.select("id", order_by, values.alias("incoming"))
    combined = union_all([target.select("id", values.alias("stored")), incoming])

    latest = F.max_by("incoming", order_by)
    min_stored = F.min("stored")
    max_stored = F.max("stored")
    action = (
        F.when(latest.isNull(), "absent")
        .when(min_stored.isNull(), "inserted")
        .when((min_stored == latest) & (max_stored == latest), "unchanged")
        .otherwise("updated")
    )
    per_id = materialize(
        filter_not_null(combined, ["id"])
        .groupBy("id")
        .agg(
            F.coalesce(latest, min_stored).alias("values"),
            action.alias("action"),
            (latest.isNotNull() | (min_stored == max_stored)).alias("is_settled"),
        )
    )
    conflicting_ids = materialize(
        per_id.filter("NOT is_settled").select("id", "action")
    )
    conflicts = salted_join(target.select(*columns), conflicting_ids, "id").distinct()
    return (
        per_id.filter("is_settled")
        .select("id", "values.*", "action")
        .unionByName(conflicts)
    )


def merge_dump(
    table: VersionedTable, lines: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert the numbered lines of a posts dump into ``table``, keeping the last record per id."""
    reject_reason = F.when(~is_valid_long("Id"), "bad_id")
    attributes = attribute_names(_MERGED_POSTS)
    columns = typed_columns(_MERGED_POSTS)
    records = validate_dump(
        parse_dump(lines, attributes, columns, {"id": reject_reason}),
        "id",
        quarantine_path,
    )
    source = records.select(*POST_COLUMNS, "line_id")
    table.write(merge_by_id(table.read_latest(), source, "line_id"))
    return table.read_latest()


@job
def merge_dump_into_posts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the newer XML dump into the posts table and report the merge action for each post."""
    folder = job_folder(spark, folder)
    table = VersionedTable(spark, f"{folder}/posts")
    table.write(read_table(spark, data_dir, "posts").select(*POST_COLUMNS))
    return merge_dump(
        table, read_table(spark, data_dir, "post_lines"), f"{folder}/quarantine"
    )


class CdcPostsTable:
    """A versioned posts table maintained from the site's change log.

    Each changed post tracks its latest change id, and deleted posts are kept as tombstones. This
    makes applying batches of the log idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    def create(self, posts: DataFrame) -> None:
        """Write the initial snapshot of the posts, unless the table already exists."""
        cdc_defaults = {
            "last_change_id": F.lit(None).cast("bigint"),
            "deleted": F.lit(False),
        }
        self._table.write(
            posts.select(*_LOGGED_COLUMNS).withColumns(cdc_defaults), version=0
        )

    def apply(self, changes: DataFrame) -> None:
        """Apply ``changes`` and write the result as a new table version."""
        current = self._table.read_latest()
        was_changed = F.isnotnull("last_change_id")
        incoming = changes.select(
            *_LOGGED_COLUMNS,
            F.col("change_id").alias("last_change_id"),
            is_delete().alias("deleted"),
        )
        candidates = current.filter(was_changed).unionByName(incoming)
        changed = materialize(latest_per_key(candidates, ["id"], "last_change_id"))
        unchanged = salted_join(
            current.filter(~was_changed), changed.select("id"), "id", "left_anti"
        )
        self._table.write(unchanged.unionByName(changed))

    def read(self) -> DataFrame:
        """Return the current posts, excluding tombstones."""
        return self._table.read_latest().filter(~F.col("deleted")).drop("deleted")


@job
def apply_post_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the change log's inserts, updates and deletes to the posts table."""
    table = CdcPostsTable(spark, job_folder(spark, folder))
    table.create(read_table(spark, data_dir, "posts"))
    table.apply(read_table(spark, data_dir, "post_changes"))
    return table.read()
