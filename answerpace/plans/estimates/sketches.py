"""Approximate metrics from sketches that are built per task and can be merged in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.dates import enclosing_periods, utc_month
from answerpace.functions.text import question_tags
from answerpace.operators.pairs import select_dated_rows, folded_pairs
from answerpace.operators.rows import (
    COPIES,
    filter_not_null,
    filter_post_type,
    find_hot_keys,
    expand_duplicates,
)
from answerpace.registry import job
from answerpace.rules import ANSWER
from answerpace.sources.scratch import job_folder, write_parquet
from answerpace.sources.tables import read_table

_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# 2^14 HyperLogLog registers: at most 16 kB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_tag_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 latency per tag, with a rank error of at most ``1 / accuracy``."""
    pairs = expand_duplicates(
        folded_pairs(posts, tags="tags").select("tags", "latency_ms", COPIES)
    )
    tagged = pairs.withColumn("tag", F.explode(question_tags("tags")))
    estimates = F.percentile_approx("latency_ms", list(_QUANTILES.values()), accuracy)
    return tagged.groupBy("tag").agg(
        F.count("*").alias("pair_count"),
        *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


@job
def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of accepted answers for each tag."""
    return estimate_tag_quantiles(read_table(spark, data_dir, "posts"))


def build_answerer_sketches(posts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the answerers per UTC month, in the ``summary`` column."""
    answers = select_dated_rows(
        filter_not_null(filter_post_type(posts, ANSWER), ["owner_user_id"])
    )
    sketch = F.hll_sketch_agg("owner_user_id", _REGISTER_BITS).alias("summary")
    return answers.groupBy(utc_month("created_at").alias("month")).agg(sketch)


def estimate_distinct_answerers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct answerers per month, per year and overall."""
    periods = sketches.select(
        F.explode(enclosing_periods("month")).alias("period"), "summary"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("summary"))
    return periods.groupBy("period").agg(estimate.alias("answerers"))


@job
def approx_distinct_answerers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct answerers per month, per year and overall."""
    sketches = build_answerer_sketches(read_table(spark, data_dir, "posts"))
    return estimate_distinct_answerers(
        write_parquet(sketches, job_folder(spark, folder))
    )


@job
def heavy_post_owners(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Find heavy hitters: accounts, such as bots, that own a disproportionate share of posts."""
    posts = read_table(spark, data_dir, "posts")
    return find_hot_keys(posts, "owner_user_id", one_in).toDF("user_id", "post_count")
