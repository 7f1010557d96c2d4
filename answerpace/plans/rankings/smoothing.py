"""Smoothed speed scores that limit the effect of small sample sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.operators.pairs import folded_pairs
from answerpace.operators.rows import COPIES
from answerpace.operators.totals import log_seconds
from answerpace.registry import job
from answerpace.sources.scratch import materialize_with_metrics
from answerpace.sources.tables import read_table


def smooth_speeds(posts: DataFrame, prior_weight: float = 5) -> DataFrame:
    """Compute each user's raw and smoothed geometric mean latency.

    Smoothing adds ``prior_weight`` pseudo-observations at the site-wide geometric mean.
    """
    count = F.col("answer_count")
    log_total = F.col("log_total")
    totals = (
        folded_pairs(posts)
        .groupBy("user_id")
        .agg(
            F.sum(COPIES).alias("answer_count"),
            F.sum(log_seconds() * F.col(COPIES)).alias("log_total"),
        )
    )
    user_totals, site_metrics = materialize_with_metrics(
        totals, log_mean=F.sum(log_total) / F.sum(count)
    )
    prior_log_total = prior_weight * F.lit(site_metrics["log_mean"]).cast("double")
    return user_totals.select(
        "user_id",
        count,
        F.exp(log_total / count).alias("typical_speed"),
        F.exp((log_total + prior_log_total) / (count + prior_weight)).alias(
            "smoothed_speed"
        ),
    )


@job
def smoothed_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by geometric mean latency, shrunk towards the site-wide value."""
    return smooth_speeds(read_table(spark, data_dir, "posts"))
