"""Estimating user answer speed adjusted for topic difficulty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.text import question_topic
from answerpace.operators.fixed_point import solve_fixed_point
from answerpace.operators.joins import skewed_join
from answerpace.operators.pairs import folded_pairs
from answerpace.operators.rows import COPIES, project_fields
from answerpace.operators.totals import log_seconds
from answerpace.registry import job
from answerpace.sources.scratch import materialize_with_metrics
from answerpace.sources.tables import read_table


def adjust_for_topics(
    posts: DataFrame, penalty: float = 5, tolerance: float = 5e-4
) -> DataFrame:
    """Estimate each user's typical latency in seconds on a topic of average difficulty.

    Fits log latency as site mean + user effect + topic effect, by least squares with a ridge
    ``penalty``. Each set of effects has a closed form given the other, so each iteration alternates
    between solving for users and for topics, using per-(user, topic) aggregates. The error in any
    effect is bounded by the largest remaining gradient divided by ``penalty``.
    """
    count = F.col("answer_count")
    log_total = F.col("log_total")
    pairs = folded_pairs(posts, topic=question_topic("tags"))
    sums = pairs.groupBy("user_id", "topic").agg(
        F.sum(COPIES).alias("answer_count"),
        F.sum(log_seconds() * F.col(COPIES)).alias("log_total"),
    )
    user_topic_sums, site_stats = materialize_with_metrics(
        sums, log_mean=F.sum(log_total) / F.sum(count)
    )
    site_mean = F.lit(site_stats["log_mean"]).cast("double")

    def fit_effects(
        group_key: str, join_key: str, other_effects: DataFrame
    ) -> DataFrame:
        residual_sum = F.sum(log_total - count * (site_mean + F.col("effect")))
        return (
            skewed_join(
                user_topic_sums, other_effects.select(join_key, "effect"), join_key
            )
            .groupBy(group_key)
            .agg(
                F.sum(count).alias("answer_count"),
                (residual_sum / (F.sum(count) + penalty)).alias("effect"),
            )
        )

    def fit_user_effects(topics: DataFrame) -> DataFrame:
        return fit_effects(
            "user_id", "topic", topics.withColumnRenamed("estimate", "effect")
        )

    def evaluate(topics: DataFrame) -> DataFrame:
        step = F.col("effect") - F.col("estimate")
        weight = count + penalty
        refitted = fit_effects("topic", "user_id", fit_user_effects(topics))
        return topics.join(refitted, "topic").withColumns(
            {
                "step": step,
                "weight": weight,
                "settled": F.abs(step) * weight <= penalty * tolerance,
            }
        )

    topics = solve_fixed_point(
        user_topic_sums.select("topic").distinct().withColumn("estimate", F.lit(0.0)),
        evaluate,
    )
    return project_fields(
        fit_user_effects(topics),
        user_id="user_id",
        answer_count=count,
        adjusted_speed=F.exp(site_mean + F.col("effect")),
    )


@job
def topic_adjusted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's topic-adjusted speed, so experts in slow topics are not penalized."""
    return adjust_for_topics(read_table(spark, data_dir, "posts"))
