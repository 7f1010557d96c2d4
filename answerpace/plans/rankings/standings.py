"""User ranks and how they change across snapshots and latency thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.dates import SECOND_MS
from answerpace.operators.bundles import bundled_pairs, user_speeds
from answerpace.operators.leaderboard import distinct_user_ids
from answerpace.operators.ranking import with_rank_stats
from answerpace.operators.rows import project_fields, union_tagged
from answerpace.operators.totals import count_where, mean_latency_where
from answerpace.registry import job
from answerpace.sources.dumps import parse_typed_records
from answerpace.sources.scratch import materialize
from answerpace.sources.tables import TYPED_POST_KEYS, read_table, read_tables

THRESHOLD_SECONDS = (0, 5, 60, 300, 3600)


def rank_users(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each known user's rank, decile, share of slower users and next faster speed."""
    known_users = user_speeds(posts).join(distinct_user_ids(users), "user_id")
    ranked = with_rank_stats(
        known_users.select("user_id", "answer_speed"), "answer_speed"
    )
    decile_index = F.call_function("div", 10 * (F.col("rank") - 1), F.col("group_size"))
    return project_fields(
        ranked,
        user_id="user_id",
        answer_speed="answer_speed",
        speed_rank="rank",
        decile=(decile_index + 1).cast("int"),
        share_slower=F.col("higher_count") / F.col("group_size"),
        next_faster_speed="next_lower",
    )


@job
def leaderboard_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rank, speed decile and next faster speed for each leaderboard user."""
    return rank_users(*read_tables(spark, data_dir, "posts", "users"))


def compare_ranks(old_posts: DataFrame, new_posts: DataFrame) -> DataFrame:
    """Compare each user's speed and rank across two snapshots of the posts.

    Metrics are null for a snapshot in which the user has no pairs.
    """
    snapshots = {"old": user_speeds(old_posts), "new": user_speeds(new_posts)}
    ranked = with_rank_stats(
        union_tagged(snapshots, "side"), "answer_speed", by=["side"]
    )
    pivot_exprs = (
        F.max(F.when(F.col("side") == side, F.col(column))).alias(f"{side}_{name}")
        for name, column in (("speed", "answer_speed"), ("rank", "rank"))
        for side in snapshots
    )
    pivoted = ranked.groupBy("user_id").agg(*pivot_exprs)
    return pivoted.withColumn("places_gained", F.col("old_rank") - F.col("new_rank"))


@job
def leaderboard_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added users, removed users and rank changes between the catalog and the newer dump."""
    new_posts = materialize(
        parse_typed_records(read_table(spark, data_dir, "post_lines"), TYPED_POST_KEYS)
    )
    return compare_ranks(read_table(spark, data_dir, "posts"), new_posts)


def rank_by_threshold(
    posts: DataFrame, thresholds: Sequence[int] = THRESHOLD_SECONDS
) -> DataFrame:
    """Rank users at each minimum latency threshold, building and scanning the pairs only once."""
    thresholds = sorted(set(thresholds))
    pairs = bundled_pairs(
        posts, bands_ms=[seconds * SECOND_MS for seconds in thresholds]
    )
    metric_structs = [
        F.struct(
            F.lit(seconds).alias("min_seconds"),
            F.col("user_id"),
            count_where(pairs, F.col("band") >= band).alias("answer_count"),
            mean_latency_where(pairs, F.col("band") >= band).alias("answer_speed"),
        )
        for band, seconds in enumerate(thresholds)
    ]
    by_user = pairs.groupBy("user_id").agg(F.array(*metric_structs).alias("figures"))
    metrics = by_user.select(F.inline("figures"))
    ranked = with_rank_stats(
        metrics.filter(F.col("answer_count") > 0), "answer_speed", ["min_seconds"]
    )
    return ranked.select(*metrics.columns, F.col("rank").alias("speed_rank"))


@job
def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each user's mean and rank depend on the minimum latency."""
    return rank_by_threshold(read_table(spark, data_dir, "posts"))
