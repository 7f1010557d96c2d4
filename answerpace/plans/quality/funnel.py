"""Funnel analysis of the checks that exclude questions from the leaderboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.dates import SECOND_MS, elapsed_ms
from answerpace.operators.joins import salted_join, skewed_join
from answerpace.operators.leaderboard import distinct_user_ids
from answerpace.operators.pairs import created_at
from answerpace.operators.rows import (
    COPIES,
    filter_not_null,
    filter_post_type,
    collapse_duplicates,
    project_fields,
    union_all,
)
from answerpace.registry import job
from answerpace.rules import ANSWER, DEFAULT, QUESTION
from answerpace.sources.tables import read_tables


def _furthest_stage_per_post(posts: DataFrame, users: DataFrame) -> DataFrame:
    """For each post id, summarize the furthest stage any of its rows reaches as an accepted answer.

    The time checks are lower bounds, so only the latest timestamp per id needs to be checked.
    """
    ids = project_fields(
        posts, answer_id="id", is_answer=F.col("post_type_id").eqNullSafe(ANSWER)
    )
    answers_with_owner = project_fields(
        filter_not_null(filter_post_type(posts, ANSWER), ["owner_user_id"]),
        answer_id="id",
        user_id="owner_user_id",
        answered_at=created_at(posts),
    )
    known_users = distinct_user_ids(users).withColumn("is_known", F.lit(True))
    return (
        union_all(
            [ids, salted_join(answers_with_owner, known_users, "user_id", "left")]
        )
        .groupBy("answer_id")
        .agg(
            F.bool_or("is_answer").alias("is_answer"),
            F.count("user_id").alias("owned_rows"),
            F.max("answered_at").alias("latest"),
            F.max(F.when(F.col("is_known"), F.col("answered_at"))).alias(
                "latest_known"
            ),
        )
    )


def count_outcomes(
    posts: DataFrame, users: DataFrame, min_seconds: float = DEFAULT.min_seconds
) -> DataFrame:
    """Count question rows by their first failed check, including outcomes with a zero count."""
    latency, known_user_latency = (
        elapsed_ms("asked_at", name) for name in ("latest", "latest_known")
    )
    outcomes = {
        "not_accepted": F.isnull("answer_id"),
        "bad_question_date": F.isnull("asked_at"),
        "answer_missing": F.isnull("is_answer"),
        "not_an_answer": ~F.col("is_answer"),
        "no_owner": F.col("owned_rows") == 0,
        "bad_answer_date": F.isnull("latest"),
        "answered_before": latency < 0,
        "too_fast": latency < min_seconds * SECOND_MS,
        "unknown_user": known_user_latency.isNull()
        | (known_user_latency < min_seconds * SECOND_MS),
        "counted": F.lit(True),
    }
    first_step = F.coalesce(
        *(F.when(cond, step) for step, cond in enumerate(outcomes.values(), 1))
    )
    questions = project_fields(
        filter_post_type(posts, QUESTION),
        answer_id="accepted_answer_id",
        # Null the timestamp so that all questions without an accepted answer collapse into one row.
        asked_at=F.when(F.isnotnull("accepted_answer_id"), created_at(posts)),
    )
    joined = skewed_join(
        collapse_duplicates(questions),
        _furthest_stage_per_post(posts, users),
        "answer_id",
        "left",
    )
    all_steps = posts.sparkSession.range(1, len(outcomes) + 1, numPartitions=1)
    return (
        joined.select(first_step.alias("step"), COPIES)
        .union(all_steps.select(F.col("id").cast("int"), F.lit(0)))
        .groupBy(
            "step", F.element_at(F.lit(list(outcomes)), F.col("step")).alias("outcome")
        )
        .agg(F.sum(COPIES).alias("question_count"))
        .orderBy("step")
    )


@job
def leaderboard_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions filtered out at each step of the leaderboard pipeline."""
    return count_outcomes(*read_tables(spark, data_dir, "posts", "users"))
