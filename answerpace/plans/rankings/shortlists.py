"""Top-N fastest users: overall, per month and per tag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerpace.functions.dates import utc_month
from answerpace.functions.text import question_tags
from answerpace.operators.bundles import bundled_pairs, user_speeds
from answerpace.operators.leaderboard import join_users_to_stats
from answerpace.operators.ranking import top_n_per_group, with_position
from answerpace.operators.rows import project_fields
from answerpace.operators.totals import speeds
from answerpace.registry import job
from answerpace.sources.scratch import materialize
from answerpace.sources.tables import read_table, read_tables

_FASTEST_FIRST = ("answer_speed", "user_id")
_METRIC_COLUMNS = ("answer_count", "answer_speed")


def fastest_overall(
    posts: DataFrame, users: DataFrame, limit: int = 100, min_answers: int = 5
) -> DataFrame:
    """Return the ``limit`` fastest known users with at least ``min_answers`` pairs.

    Display names are deduplicated to one per user.
    """
    eligible = user_speeds(posts).filter(F.col("answer_count") >= min_answers)
    names = users.groupBy(F.col("id").alias("user_id")).agg(
        F.min("display_name").alias("display_name")
    )
    top_users = (
        join_users_to_stats(eligible, names).orderBy(*_FASTEST_FIRST).limit(limit)
    )
    # An unpartitioned window is safe here: at most ``limit`` rows.
    position = F.row_number().over(Window.orderBy(*_FASTEST_FIRST))
    return top_users.select(
        position.alias("position"), "user_id", "display_name", *_METRIC_COLUMNS
    )


@job
def top_fastest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 fastest users among those with enough answers for a reliable mean."""
    return fastest_overall(*read_tables(spark, data_dir, "posts", "users"))


def fastest_by_month(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each month's ``limit`` fastest users with their overall previous-month position."""
    monthly = speeds(
        bundled_pairs(posts), [utc_month("answered_at").alias("month"), "user_id"]
    )
    ranked = with_position(monthly, ["month"], _FASTEST_FIRST)
    positions = materialize(
        ranked.withColumn("position", F.col("position").cast("int"))
    )
    previous_positions = project_fields(
        positions,
        month=F.add_months("month", 1),
        user_id="user_id",
        previous_position="position",
    )
    top_users = positions.filter(F.col("position") <= limit)
    # Small enough to broadcast: at most ``limit`` rows per month.
    matched = previous_positions.join(
        F.broadcast(top_users), ["month", "user_id"], "left_semi"
    )
    return top_users.join(matched, ["month", "user_id"], "left").select(
        "month", "position", "user_id", *_METRIC_COLUMNS, "previous_position"
    )


@job
def monthly_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's ten fastest answerers and their positions in the previous month."""
    return fastest_by_month(read_table(spark, data_dir, "posts"))


def fastest_by_tag(
    posts: DataFrame, limit: int = 10, min_answers: int = 3
) -> DataFrame:
    """Return each tag's ``limit`` fastest users with at least ``min_answers`` pairs in that tag."""
    pairs = bundled_pairs(posts, tags="tags").withColumn(
        "tag", F.explode(question_tags("tags"))
    )
    eligible = speeds(pairs, ["tag", "user_id"]).filter(
        F.col("answer_count") >= min_answers
    )
    top_users = top_n_per_group(eligible, ["tag"], _FASTEST_FIRST, limit)
    return top_users.select("tag", "position", "user_id", *_METRIC_COLUMNS)


@job
def tag_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten fastest answerers per tag who meet the minimum answer count."""
    return fastest_by_tag(read_table(spark, data_dir, "posts"))
