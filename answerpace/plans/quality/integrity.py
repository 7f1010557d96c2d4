"""Checks for referential integrity, duplicate ids and ambiguous display names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.operators.bundles import user_speeds
from answerpace.operators.joins import salted_join
from answerpace.operators.leaderboard import (
    POST_COLUMNS,
    USER_COLUMNS,
    join_users_to_stats,
)
from answerpace.operators.rows import (
    COPIES,
    filter_not_null,
    collapse_duplicates,
    project_fields,
    union_all,
    union_tagged,
)
from answerpace.registry import job
from answerpace.rules import ANSWER, QUESTION
from answerpace.sources.tables import read_table, read_tables


def _is_type(post_type: int) -> Column:
    return F.col("post_type_id").eqNullSafe(post_type)


def _links(posts: DataFrame) -> DataFrame:
    """Unpivot foreign keys to one row per reference, with the source column name in ``link``."""
    links = posts.withColumnRenamed("id", "post_id").unpivot(
        ["post_id", "post_type_id"],
        ["accepted_answer_id", "parent_id", "owner_user_id"],
        "link",
        "target_id",
    )
    return filter_not_null(links, ["post_id", "target_id"])


def _reference_targets(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per post or user id, with a true-or-null flag for each entity type."""
    post_targets = project_fields(
        posts,
        target_id="id",
        is_post=F.lit(True),
        is_question=F.when(_is_type(QUESTION), True),
        is_answer=F.when(_is_type(ANSWER), True),
    )
    targets = union_all(
        [post_targets, project_fields(users, target_id="id", is_user=F.lit(True))]
    )
    type_flags = (
        F.bool_or(flag).alias(flag) for flag in targets.drop("target_id").columns
    )
    return targets.groupBy("target_id").agg(*type_flags)


def _violation_struct(
    problem: str, post_col: str = "post_id", target_col: str = "target_id"
) -> Column:
    return F.struct(
        F.col(post_col).alias("post_id"),
        F.lit(problem).alias("problem"),
        F.col(target_col).alias("target_id"),
    )


def find_broken_links(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return one ``(post_id, problem, target_id)`` row per referential integrity violation.

    All references are resolved in a single join. Every accepted answer is provisionally flagged as
    ``accepted_elsewhere``, then cleared if any of its rows has the question as its parent.
    """
    is_accepted_ref = F.col("link") == "accepted_answer_id"
    is_parent_ref = F.col("link") == "parent_id"
    checks = {
        "accepted_missing": is_accepted_ref & F.isnull("is_post"),
        "accepted_not_answer": is_accepted_ref
        & F.col("is_post")
        & F.isnull("is_answer"),
        "accepted_elsewhere": is_accepted_ref & F.col("is_answer"),
        "accepted_by_non_question": is_accepted_ref & ~_is_type(QUESTION),
        "parent_missing": is_parent_ref & F.isnull("is_question"),
        "owner_missing": (F.col("link") == "owner_user_id") & F.isnull("is_user"),
    }
    flagged = [
        F.when(cond, _violation_struct(problem)) for problem, cond in checks.items()
    ]
    cleared = F.when(
        is_parent_ref & _is_type(ANSWER),
        _violation_struct("accepted_elsewhere", "target_id", "post_id"),
    )
    return (
        salted_join(
            _links(posts), _reference_targets(posts, users), "target_id", "left"
        )
        .select(F.posexplode(F.array(cleared, *flagged)).alias("place", "finding"))
        .filter(F.isnotnull("finding"))
        .groupBy("finding.post_id", "finding.problem", "finding.target_id")
        .agg(F.bool_and(F.col("place") > 0).alias("stands"))
        .filter("stands")
        .drop("stands")
    )


@job
def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling or inconsistent references that the leaderboard joins silently drop or keep."""
    return find_broken_links(*read_tables(spark, data_dir, "posts", "users"))


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Count the rows and distinct versions of each duplicated ``id``."""
    return (
        collapse_duplicates(filter_not_null(df, ["id"]))
        .groupBy("id")
        .agg(F.sum(COPIES).alias("row_count"), F.count("*").alias("version_count"))
        .filter(F.col("row_count") > 1)
        .withColumn("conflicting", F.col("version_count") > 1)
    )


@job
def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate post and user ids that cause join fan-out, flagging conflicting versions."""
    duplicates_by_table = {
        table: find_duplicate_ids(read_table(spark, data_dir, table).select(*columns))
        for table, columns in (("posts", POST_COLUMNS), ("users", USER_COLUMNS))
    }
    return union_tagged(duplicates_by_table, "table_name")


def find_duplicate_names(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Find display names shared by multiple ranked users, ignoring case and surrounding spaces."""
    names = project_fields(
        users, user_id="id", name_key=F.lower(F.trim("display_name"))
    )
    distinct_names = names.filter(F.col("name_key") != "").distinct()
    return (
        join_users_to_stats(user_speeds(posts), distinct_names)
        .groupBy("name_key")
        .agg(
            F.count("*").alias("user_count"),
            F.min(F.struct("answer_speed", "user_id"))["user_id"].alias(
                "fastest_user_id"
            ),
            F.min("answer_speed").alias("fastest_speed"),
            F.max("answer_speed").alias("slowest_speed"),
        )
        .filter(F.col("user_count") > 1)
    )


@job
def shared_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find display names shared by multiple ranked users, which make reports ambiguous."""
    return find_duplicate_names(*read_tables(spark, data_dir, "posts", "users"))
