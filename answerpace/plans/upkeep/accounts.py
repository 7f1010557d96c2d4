"""User change log processing: display name history and closed account erasure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.operators.asof import asof_join
from answerpace.operators.changes import is_delete, get_latest_changes
from answerpace.operators.joins import salted_join
from answerpace.operators.pairs import folded_pairs
from answerpace.operators.rows import project_fields, expand_duplicates, union_tagged
from answerpace.operators.running import after, before, with_running
from answerpace.registry import job
from answerpace.sources.scratch import job_folder, materialize, write_parquet
from answerpace.sources.tables import read_table, read_tables


def build_name_history(user_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of display names, with one row per user and validity period."""
    changes = user_changes.withColumn("deletes", is_delete()).drop("op").distinct()
    previous_state = before(F.max, F.struct("change_id", "deletes", "display_name"))
    with_previous = with_running(
        changes, ["id"], ["change_id"], previous=previous_state
    )
    was_active = F.col("previous.deletes").eqNullSafe(False)
    name_unchanged = was_active & F.equal_null("previous.display_name", "display_name")
    boundaries = with_running(
        with_previous.filter(F.col("deletes") | ~name_unchanged).drop("previous"),
        ["id"],
        ["change_id"],
        earlier_versions=before(F.sum, (~F.col("deletes")).cast("int")),
        next_boundary=after(F.min, F.struct("change_id", "changed_at")),
    )
    return project_fields(
        boundaries.filter(~F.col("deletes")),
        user_id="id",
        version=(F.col("earlier_versions") + 1).cast("int"),
        display_name="display_name",
        valid_from="changed_at",
        valid_to="next_boundary.changed_at",
    )


@job
def user_name_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store display names with their validity periods, to map old reports to current users."""
    history = build_name_history(read_table(spark, data_dir, "user_changes"))
    return write_parquet(history, job_folder(spark, folder))


def join_names_as_of_answer(posts: DataFrame, user_changes: DataFrame) -> DataFrame:
    """Join each pair to its user's latest change as of the answer time."""
    history = project_fields(
        user_changes,
        user_id="id",
        changed_at="changed_at",
        change_id="change_id",
        display_name=F.when(~is_delete(), F.col("display_name")),
    )
    pairs = folded_pairs(posts).drop("asked_at")
    named_pairs = asof_join(
        pairs, history, "user_id", "answered_at", ["changed_at", "change_id"]
    )
    return expand_duplicates(named_pairs.drop("changed_at")).select(
        "answer_id", "user_id", "answered_at", "latency_ms", "change_id", "display_name"
    )


@job
def name_at_answer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each accepted answer to its author's display name at the time of posting."""
    return join_names_as_of_answer(
        *read_tables(spark, data_dir, "posts", "user_changes")
    )


def erase_closed_accounts(
    posts: DataFrame, users: DataFrame, user_changes: DataFrame, folder: str
) -> DataFrame:
    """Write ``users`` and ``posts`` under ``folder`` with closed accounts removed.

    An account is closed if its latest change is a delete. Its posts are kept with a null owner.
    Returns an audit summary of the affected row counts per closed account.
    """
    deletes = get_latest_changes(user_changes.drop("display_name")).filter(is_delete())
    closed = materialize(project_fields(deletes, user_id="id", closed_at="changed_at"))

    active_users = salted_join(
        users, project_fields(closed, id="user_id"), "id", "left_anti"
    )
    write_parquet(active_users, f"{folder}/users")
    flagged = salted_join(
        posts, closed.toDF("owner_user_id", "closed_at"), "owner_user_id", "left"
    )
    owner = F.when(F.isnull("closed_at"), F.col("owner_user_id"))
    write_parquet(
        flagged.withColumn("owner_user_id", owner).drop("closed_at"), f"{folder}/posts"
    )

    audit_sources = {
        "closing": closed,
        "user": project_fields(users, user_id="id"),
        "post": project_fields(posts, user_id="owner_user_id"),
    }
    return (
        union_tagged(audit_sources, "kind")
        .groupBy("user_id")
        .agg(
            F.max("closed_at").alias("closed_at"),
            F.count_if(F.col("kind") == "user").alias("user_rows_removed"),
            F.count_if(F.col("kind") == "post").alias("post_rows_detached"),
        )
        .filter(F.isnotnull("closed_at"))
    )


@job
def erase_deleted_users(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Remove closed accounts and detach their posts to exclude them from future reports."""
    tables = read_tables(spark, data_dir, "posts", "users", "user_changes")
    return erase_closed_accounts(*tables, job_folder(spark, folder))
