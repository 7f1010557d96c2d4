"""Per-user answer latency statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerpace.functions.dates import SECOND_MS, epoch_day
from answerpace.operators.bundles import bundled_pairs
from answerpace.operators.joins import skewed_join
from answerpace.operators.pairs import folded_pairs, pairs_with_question_id
from answerpace.operators.quantiles import (
    interpolated_percentile,
    sample_stddev,
    sorted_runs,
    trimmed_mean,
)
from answerpace.operators.rows import COPIES, expand_duplicates, union_tagged
from answerpace.operators.running import group_aggregate
from answerpace.operators.totals import (
    agg_count_sum,
    count_where,
    mean_seconds,
    mean_latency_where,
    weighted_latency,
)
from answerpace.registry import job
from answerpace.sources.scratch import materialize
from answerpace.sources.tables import read_table


def describe_users(posts: DataFrame) -> DataFrame:
    """Compute exact order statistics and standard deviation of latency per user, in seconds."""
    metrics_ms = {
        "min_seconds": F.min("latency_ms"),
        "median_seconds": interpolated_percentile("latency_ms", 50),
        "p90_seconds": interpolated_percentile("latency_ms", 90),
        "max_seconds": F.max("latency_ms"),
        "trimmed_mean": trimmed_mean("latency_ms", 10),
        "stddev_seconds": sample_stddev("latency_ms", "total_ms"),
    }
    pairs = folded_pairs(posts)
    total_ms = group_aggregate(F.sum, weighted_latency(pairs))
    runs = sorted_runs(pairs, ["user_id"], "latency_ms", total_ms=total_ms)
    return runs.groupBy("user_id").agg(
        F.sum(COPIES).alias("answer_count"),
        *((metric / SECOND_MS).alias(name) for name, metric in metrics_ms.items()),
    )


@job
def user_latency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's latency distribution, including statistics robust to outliers."""
    return describe_users(read_table(spark, data_dir, "posts"))


def find_outliers(
    posts: DataFrame, factor: float = 20, min_answers: int = 5
) -> DataFrame:
    """Find pairs over ``factor`` times the user's median, for users with ``min_answers``+ pairs."""
    pairs = materialize(pairs_with_question_id(posts).drop("asked_at", "answered_at"))
    runs = sorted_runs(pairs, ["user_id"], "latency_ms")
    user_stats = runs.groupBy("user_id").agg(
        F.sum(COPIES).alias("answer_count"),
        F.sum(weighted_latency(runs)).alias("total_ms"),
        interpolated_percentile("latency_ms", 50).alias("median_ms"),
    )
    count = F.col("answer_count")
    total = F.col("total_ms")
    latency = F.col("latency_ms")
    pairs_with_stats = skewed_join(
        pairs, user_stats.filter(count >= min_answers), "user_id"
    )
    return expand_duplicates(
        pairs_with_stats.filter(latency > factor * F.col("median_ms"))
    ).select(
        *("user_id", "question_id", "answer_id", "latency_ms"),
        (F.col("median_ms") / SECOND_MS).alias("median_seconds"),
        mean_seconds(total, count).alias("answer_speed"),
        mean_seconds(total - latency, count - 1).alias("speed_without"),
    )


@job
def latency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List high-latency outliers, along with the user's mean with and without each one."""
    return find_outliers(read_table(spark, data_dir, "posts"))


def split_self_answers(posts: DataFrame) -> DataFrame:
    """Compute per-user counts and means for self-answers and others, plus the overall mean."""
    # Adding user_id to the questions makes it a join key, so only self-answers match.
    by_kind = {
        "all": bundled_pairs(posts),
        "own": bundled_pairs(posts, user_id="owner_user_id"),
    }
    pairs = union_tagged(by_kind, "kind")
    is_self_answer = F.col("kind") == "own"
    sign = F.when(is_self_answer, -1).otherwise(1)
    other_count = F.sum(sign * F.col(COPIES))
    other_total = F.sum(sign * weighted_latency(pairs))
    return pairs.groupBy("user_id").agg(
        count_where(pairs, is_self_answer).alias("self_count"),
        mean_latency_where(pairs, is_self_answer).alias("self_speed"),
        other_count.alias("other_count"),
        mean_seconds(other_total, other_count).alias("other_speed"),
        mean_latency_where(pairs, ~is_self_answer).alias("answer_speed"),
    )


@job
def self_answer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each user's latency by self-answers and answers to other users' questions."""
    return split_self_answers(read_table(spark, data_dir, "posts"))


def compute_rolling_speeds(posts: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute rolling ``window_days`` and cumulative metrics for each day a user has a pair.

    The windows run over daily aggregates, so even the most active user has only one row per day.
    """
    daily_totals = agg_count_sum(
        bundled_pairs(posts), ["user_id", epoch_day("answered_at").alias("day_no")]
    )
    user_window = Window.partitionBy("user_id").orderBy("day_no")
    frames = {
        "recent": user_window.rangeBetween(1 - window_days, 0),
        "career": user_window.rowsBetween(Window.unboundedPreceding, 0),
    }
    metrics = []
    for name, frame in frames.items():
        count = F.sum("answer_count").over(frame)
        total = F.sum("total_latency_ms").over(frame)
        metrics += [
            count.alias(f"{name}_count"),
            mean_seconds(total, count).alias(f"{name}_speed"),
        ]
    return daily_totals.select(
        "user_id", F.date_from_unix_date("day_no").alias("day"), *metrics
    )


@job
def rolling_user_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's rolling and cumulative mean latency over time."""
    return compute_rolling_speeds(read_table(spark, data_dir, "posts"))
