"""Site-wide answer latency statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerpace.functions.dates import (
    HOUR_MS,
    SECOND_MS,
    enclosing_periods,
    hour_of_week,
    utc_month,
)
from answerpace.operators.bundles import bundled_pairs
from answerpace.operators.pairs import folded_pairs
from answerpace.operators.quantiles import interpolated_percentile, sorted_runs
from answerpace.operators.rows import COPIES, fill_gaps, project_fields, union_all
from answerpace.operators.totals import agg_count_sum, count_where, mean_latency_where
from answerpace.registry import job
from answerpace.rules import DEFAULT
from answerpace.sources.scratch import materialize
from answerpace.sources.tables import read_table

# Even starting from one second, this many doublings exceed the interval between any two dates.
_MAX_BUCKETS = 40


def build_exponential_histogram(posts: DataFrame, min_seconds: int = 5) -> DataFrame:
    """Count the pairs in latency buckets that start at ``min_seconds`` and double in width."""
    edges = [min_seconds * SECOND_MS << bucket for bucket in range(_MAX_BUCKETS)]
    buckets = agg_count_sum(
        bundled_pairs(posts, bands_ms=edges), [F.col("band").alias("bucket")]
    )
    non_empty_buckets = buckets.filter(F.col("answer_count") > 0)
    # Unpartitioned windows are safe here because there is only one row per bucket.
    cumulative = Window.orderBy("bucket")
    overall = Window.partitionBy()
    count = F.col("answer_count")
    total_ms = F.col("total_latency_ms").cast("double")
    return project_fields(
        fill_gaps(non_empty_buckets, "bucket", start=0),
        bucket="bucket",
        lower_seconds=F.pow(2, "bucket").cast("bigint") * min_seconds,
        pair_count=count,
        cumulative_share=F.sum(count).over(cumulative) / F.sum(count).over(overall),
        time_share=total_ms / F.sum(total_ms).over(overall),
    )


@job
def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a site-wide histogram of accepted-answer latency with exponential buckets."""
    return build_exponential_histogram(read_table(spark, data_dir, "posts"))


def rollup_by_period(posts: DataFrame) -> DataFrame:
    """Compute exact counts and mean and median latency by question month, by year and overall."""
    month = utc_month("asked_at").alias("month")
    pairs = materialize(
        folded_pairs(posts).select(month, "user_id", "latency_ms", COPIES)
    )
    period = F.explode(enclosing_periods("month")).alias("period")

    answerers = pairs.select("month", "user_id").distinct().select(period, "user_id")
    user_counts = answerers.groupBy("period").agg(
        F.count_distinct("user_id").alias("user_count")
    )
    runs = sorted_runs(
        pairs.select(period, "latency_ms", COPIES), ["period"], "latency_ms"
    )
    latency_stats = runs.groupBy("period").agg(
        F.sum(COPIES).alias("pair_count"),
        mean_latency_where(runs).alias("mean_seconds"),
        (interpolated_percentile("latency_ms", 50) / SECOND_MS).alias("median_seconds"),
    )
    return latency_stats.join(user_counts, "period").select(
        "period", "pair_count", "user_count", "mean_seconds", "median_seconds"
    )


@job
def latency_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accepted-answer latency by month, by year and overall."""
    return rollup_by_period(read_table(spark, data_dir, "posts"))


def aggregate_by_hour_of_week(posts: DataFrame) -> DataFrame:
    """Aggregate latency by the question's UTC hour of the week, returning all 168 hours."""
    edges = [DEFAULT.min_seconds * SECOND_MS, HOUR_MS + 1]
    pairs = bundled_pairs(posts, bands_ms=edges, slot=hour_of_week("created_at"))
    # Add a zero-count row per slot so that hours without pairs still appear in the output.
    all_slots = posts.sparkSession.range(7 * 24, numPartitions=1)
    zero_counts = project_fields(
        all_slots, slot=F.col("id").cast("int"), copies=F.lit(0)
    )
    padded = union_all([pairs, zero_counts])
    within_hour_count = count_where(padded, F.col("band") == 0)
    return padded.groupBy(
        (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday"),
        F.pmod("slot", F.lit(24)).alias("hour"),
    ).agg(
        F.sum(COPIES).alias("pair_count"),
        mean_latency_where(padded).alias("mean_seconds"),
        F.try_divide(within_hour_count, F.sum(COPIES)).alias("within_hour_share"),
    )


@job
def latency_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted-answer latency by the weekday and hour the question was asked."""
    return aggregate_by_hour_of_week(read_table(spark, data_dir, "posts"))
