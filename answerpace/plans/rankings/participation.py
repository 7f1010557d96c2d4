"""Participation metrics for all users, including those excluded from the leaderboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.dates import utc_year
from answerpace.operators.bundles import bundled_pairs
from answerpace.operators.joins import skewed_join
from answerpace.operators.leaderboard import distinct_user_ids
from answerpace.operators.pairs import accepted_ids, created_at
from answerpace.operators.rows import filter_not_null, project_fields, union_all
from answerpace.operators.totals import agg_count_sum, mean_seconds
from answerpace.registry import job
from answerpace.rules import ANSWER, QUESTION
from answerpace.sources.tables import read_tables


def count_contributions(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Count each user's distinct questions, answers and accepted answers."""
    post_type = F.col("post_type_id")
    post_rows = project_fields(
        posts, user_id="owner_user_id", post_type_id=post_type, id="id"
    )
    owned_posts = (
        filter_not_null(post_rows, ["user_id", "id"])
        .filter(post_type.isin(QUESTION, ANSWER))
        .distinct()
    )
    accepted = accepted_ids(posts).withColumnRenamed("answer_id", "id")
    flagged_posts = skewed_join(owned_posts, accepted, "id", "left")
    # Add one row per user with a null post type to retain users who never posted.
    return (
        union_all([flagged_posts, distinct_user_ids(users)])
        .groupBy("user_id")
        .agg(
            F.bool_or(post_type.isNull()).alias("is_user"),
            F.count_if(post_type == QUESTION).alias("question_count"),
            F.count_if(post_type == ANSWER).alias("answer_count"),
            F.count_if((post_type == ANSWER) & F.col("accepted")).alias(
                "accepted_count"
            ),
        )
        .filter("is_user")
        .drop("is_user")
        .withColumn("acceptance_rate", F.try_divide("accepted_count", "answer_count"))
    )


@job
def user_acceptance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions, answers and accepted answers for all users, including unranked ones."""
    return count_contributions(*read_tables(spark, data_dir, "posts", "users"))


def aggregate_by_cohort(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate answer metrics by UTC signup year and tenure in years."""
    signups = project_fields(
        users, user_id="id", cohort_year=utc_year(created_at(users))
    )
    user_cohorts = (
        filter_not_null(signups, signups.columns)
        .groupBy("user_id")
        .agg(F.min("cohort_year").alias("cohort_year"))
    )
    yearly = agg_count_sum(
        bundled_pairs(posts), ["user_id", utc_year("answered_at").alias("year")]
    )
    activity = (
        yearly.join(user_cohorts, "user_id")
        .groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("tenure"))
        .agg(
            F.count("*").alias("user_count"),
            F.sum("answer_count").alias("pair_count"),
            mean_seconds(F.sum("total_latency_ms"), F.sum("answer_count")).alias(
                "mean_seconds"
            ),
        )
    )
    cohort_sizes = user_cohorts.groupBy("cohort_year").agg(
        F.count("*").alias("cohort_size")
    )
    return activity.join(cohort_sizes, "cohort_year").select(
        "cohort_year",
        "tenure",
        "cohort_size",
        "user_count",
        "pair_count",
        "mean_seconds",
    )


@job
def cohort_answer_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how answer speed changes with tenure for each signup-year cohort."""
    return aggregate_by_cohort(*read_tables(spark, data_dir, "posts", "users"))
