"""Sampling and bootstrapping. Draws are hashes of the data, so task retries are deterministic."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions import ColumnOrName
from answerpace.functions.dates import SECOND_MS
from answerpace.operators.pairs import answer_join_key, folded_pairs
from answerpace.operators.quantiles import GROUP_SIZE, sorted_runs
from answerpace.operators.rows import expand_with_copy_number
from answerpace.operators.running import group_aggregate
from answerpace.operators.totals import mean_seconds, weighted_latency
from answerpace.registry import job
from answerpace.rules import ANSWER, QUESTION
from answerpace.sources.scratch import job_folder, write_parquet
from answerpace.sources.tables import read_table


def _hash_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) determined only by ``seed`` and ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def _unit_poisson(uniform: Column) -> Column:
    """Convert a uniform value to a Poisson count with mean 1."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
    return sum((uniform >= bound).cast("int") for bound in cdf)


def sample_threads(posts: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample posts by join key, keeping or dropping a question and its accepted answer together."""
    return posts.filter(
        answer_join_key().isNotNull()
        & (_hash_uniform(seed, answer_join_key()) < fraction)
    )


@job
def sample_accepted_threads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a reproducible 10% sample of posts for trial runs and count its rows by answer id."""
    sample = sample_threads(read_table(spark, data_dir, "posts"))
    stored = write_parquet(sample, job_folder(spark, folder))
    return stored.groupBy(answer_join_key().alias("answer_id")).agg(
        F.count_if(F.col("post_type_id") == QUESTION).alias("question_rows"),
        F.count_if(F.col("post_type_id") == ANSWER).alias("answer_rows"),
    )


def bootstrap_speeds(
    posts: DataFrame, resamples: int = 200, min_answers: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate a 95% confidence interval and standard error for each user's mean latency.

    Only users with at least ``min_answers`` pairs are included. Uses the Poisson bootstrap: a pair
    gets a Poisson weight in each resample, independent of the user's other pairs. Pairs are sorted
    by user first, so draws are aggregated map-side and a user with many pairs still spans tasks.
    """
    pairs = folded_pairs(posts)
    user_aggs = {
        "total_ms": group_aggregate(F.sum, weighted_latency(pairs)),
        "min_ms": group_aggregate(F.min, "latency_ms"),
        "max_ms": group_aggregate(F.max, "latency_ms"),
    }
    runs = sorted_runs(pairs, ["user_id"], "latency_ms", **user_aggs)
    eligible_runs = runs.filter(F.col(GROUP_SIZE) >= min_answers).withColumns(
        {
            "answer_count": F.col(GROUP_SIZE),
            "answer_speed": mean_seconds("total_ms", GROUP_SIZE),
        }
    )

    draws = (
        expand_with_copy_number(eligible_runs)
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
        .withColumn(
            "chance", _hash_uniform(seed, "user_id", "latency_ms", "copy", "resample")
        )
    )
    weight = _unit_poisson(F.col("chance"))

    user_cols = ["user_id", "answer_count", "answer_speed"]
    resample_totals = draws.groupBy(*user_cols, "min_ms", "max_ms", "resample").agg(
        F.sum(weight).alias("drawn"),
        F.sum(weight * F.col("latency_ms")).alias("drawn_ms"),
    )
    mean = (
        F.greatest("min_ms", F.least("max_ms", F.col("drawn_ms") / F.col("drawn")))
        / SECOND_MS
    )
    interval = F.percentile(mean, [0.025, 0.975])
    return (
        resample_totals.filter(F.col("drawn") > 0)
        .groupBy(*user_cols)
        .agg(
            interval[0].alias("low_speed"),
            interval[1].alias("high_speed"),
            F.stddev_samp(mean).alias("standard_error"),
        )
    )


@job
def bootstrap_speed_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence intervals for frequent answerers' means, to tell rank gaps from noise."""
    return bootstrap_speeds(read_table(spark, data_dir, "posts"))
