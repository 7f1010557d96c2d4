"""Leaderboard jobs that read from tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.text import parse_integer
from answerpace.operators.bundles import bundled_pairs
from answerpace.operators.leaderboard import (
    LEADERBOARD_ORDER,
    POST_COLUMNS,
    USER_COLUMNS,
    build_leaderboard,
    join_users_to_stats,
    select_users,
)
from answerpace.operators.pairs import select_archived_pairs
from answerpace.operators.rows import COPIES, union_tagged
from answerpace.operators.sorting import sort_global
from answerpace.operators.totals import (
    count_where,
    mean_latency_where,
    weighted_latency,
)
from answerpace.registry import job
from answerpace.rules import DEFAULT, WHOLE_SECONDS, Rules
from answerpace.sources.delimited import PAIR_FIELDS, with_parsed_fields
from answerpace.sources.tables import read_tables, register_view, scan_table


@job
def answer_speed_leaderboard(
    spark: SparkSession, data_dir: str, min_seconds: float = DEFAULT.min_seconds
) -> DataFrame:
    """Rank users by the mean time from a question to their accepted answer, fastest first."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    return build_leaderboard(posts, users, Rules(min_seconds=min_seconds))


def _with_numeric_ids(df: DataFrame) -> DataFrame:
    """Parse string id columns as integers, since tables over raw text may store ids as strings."""
    string_ids = [
        name for name, dtype in df.dtypes if name.endswith("id") and dtype == "string"
    ]
    return df.withColumns({name: parse_integer(name) for name in string_ids})


def build_catalog_leaderboard(
    spark: SparkSession,
    posts_table: str,
    users_table: str,
    rules: Rules = WHOLE_SECONDS,
) -> DataFrame:
    """Build the leaderboard from two named tables or views, by default in whole seconds."""
    posts = _with_numeric_ids(scan_table(spark, posts_table, POST_COLUMNS))
    users = _with_numeric_ids(scan_table(spark, users_table, USER_COLUMNS))
    return build_leaderboard(posts, users, rules)


@job
def leaderboard_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leaderboard from catalog tables in whole seconds, as a SQL warehouse does."""
    posts, users = (
        register_view(spark, data_dir, table) for table in ("posts", "users")
    )
    return build_catalog_leaderboard(spark, posts, users)


def merge_with_archive(
    posts: DataFrame, pair_lines: DataFrame, users: DataFrame
) -> DataFrame:
    """Rank users over pairs from ``posts`` and archived pair files, weighting each pair equally."""
    archived = select_archived_pairs(with_parsed_fields(pair_lines, PAIR_FIELDS))
    aggregate_columns = {
        COPIES: F.lit(1),
        "total_latency_ms": weighted_latency(archived),
    }
    archived = archived.withColumns(aggregate_columns)
    pairs = union_tagged(
        {"current": bundled_pairs(posts), "archived": archived}, "origin"
    )
    stats = pairs.groupBy("user_id").agg(
        count_where(pairs, F.col("origin") == "current").alias("current_count"),
        count_where(pairs, F.col("origin") == "archived").alias("archived_count"),
        mean_latency_where(pairs).alias("answer_speed"),
    )
    leaderboard = join_users_to_stats(stats, select_users(users)).select(
        "user_id", "display_name", "current_count", "archived_count", "answer_speed"
    )
    return sort_global(leaderboard, LEADERBOARD_ORDER)


@job
def all_time_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users across both current posts and the archived pair files."""
    return merge_with_archive(
        *read_tables(spark, data_dir, "posts", "pair_lines", "users")
    )
