"""Question wait-time metrics.

Posts are deduplicated by id: each counts once, using the earliest valid date among its rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerpace.functions.dates import HOUR_MS, elapsed_ms, epoch_day
from answerpace.operators.joins import salted_join, skewed_join
from answerpace.operators.pairs import created_at, select_dated_rows
from answerpace.operators.rows import (
    fill_gaps,
    filter_not_null,
    filter_post_type,
    project_fields,
    union_all,
)
from answerpace.registry import job
from answerpace.rules import ANSWER, QUESTION
from answerpace.sources.scratch import materialize
from answerpace.sources.tables import read_table


def _question_rows(posts: DataFrame) -> DataFrame:
    questions = select_dated_rows(
        filter_not_null(filter_post_type(posts, QUESTION), ["id"])
    )
    return project_fields(
        questions,
        question_id="id",
        answer_id="accepted_answer_id",
        asked_at="created_at",
    )


def _answer_rows(posts: DataFrame) -> DataFrame:
    answers = select_dated_rows(filter_post_type(posts, ANSWER))
    return project_fields(
        answers, question_id="parent_id", answer_id="id", answered_at="created_at"
    )


def _min_timestamps_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the minimum ``asked_at`` and ``answered_at`` per key, skipping absent columns."""
    timestamp_cols = [
        name for name in ("asked_at", "answered_at") if name in df.columns
    ]
    return df.groupBy(*keys).agg(*(F.min(name).alias(name) for name in timestamp_cols))


def compare_first_and_accepted(posts: DataFrame) -> DataFrame:
    """Compute the latency of each question's first and accepted answers.

    Also counts the answers posted before the accepted one.
    """
    answers = filter_not_null(_answer_rows(posts), ["question_id", "answer_id"])
    # Grouping merges each question with its accepted answer, so only that answer gets ``asked_at``.
    threads = materialize(
        _min_timestamps_by_key(
            union_all([_question_rows(posts), answers]), "question_id", "answer_id"
        )
    )
    accepted = filter_not_null(threads, ["asked_at", "answered_at"]).groupBy(
        "question_id"
    )
    accepted_times = accepted.agg(F.min("answered_at").alias("accepted_at"))
    asked_at = F.min("asked_at")
    accepted_at = F.min("accepted_at")
    earlier_count = F.count_if(F.col("answered_at") < F.col("accepted_at"))
    return (
        skewed_join(threads, accepted_times, "question_id", "left")
        .groupBy("question_id")
        .agg(
            asked_at.isNotNull().alias("is_asked"),
            F.count("answered_at").alias("answer_count"),
            elapsed_ms(asked_at, F.min("answered_at")).alias("first_ms"),
            elapsed_ms(asked_at, accepted_at).alias("accepted_ms"),
            F.when(accepted_at.isNotNull(), earlier_count).alias("earlier_answers"),
        )
        .filter("is_asked")
        .drop("is_asked")
    )


@job
def first_versus_accepted_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each question's time to first answer with its time to accepted answer."""
    return compare_first_and_accepted(read_table(spark, data_dir, "posts"))


def estimate_survival_curve(posts: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of questions unanswered after each hour.

    Unanswered questions are right-censored at the time of the site's latest post.
    """
    questions = materialize(
        _min_timestamps_by_key(_question_rows(posts), "question_id")
    )
    answers = salted_join(_answer_rows(posts), questions, "question_id")
    valid_answers = answers.filter(F.col("answered_at") >= F.col("asked_at"))
    timestamps = _min_timestamps_by_key(
        union_all([questions, valid_answers]), "question_id"
    )

    observed_until = F.coalesce(
        "answered_at", posts.agg(F.max(created_at(posts))).scalar()
    )
    hourly_counts = (
        timestamps.withColumn(
            "hours", F.floor(elapsed_ms("asked_at", observed_until) / HOUR_MS)
        )
        .groupBy("hours")
        .agg(F.count("*").alias("ended"), F.count("answered_at").alias("answered"))
    )
    # Unpartitioned windows are safe here: at most one row per hour of the site's history.
    at_risk = F.sum("ended").over(Window.orderBy(F.desc("hours")))
    survival = F.product(1 - F.col("answered") / F.col("at_risk")).over(
        Window.orderBy("hours")
    )
    return (
        hourly_counts.select("hours", at_risk.alias("at_risk"), "answered")
        .filter(F.col("answered") > 0)
        .withColumn("survival", survival)
    )


@job
def time_to_answer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of questions still unanswered after each hour, including open ones."""
    return estimate_survival_curve(read_table(spark, data_dir, "posts"))


def compute_daily_backlog(posts: DataFrame) -> DataFrame:
    """Count the questions asked, settled by their accepted answer and still open per UTC day."""
    question_rows = _question_rows(posts)
    answers = _min_timestamps_by_key(_answer_rows(posts), "answer_id")
    joined = salted_join(
        filter_not_null(question_rows, ["answer_id"]), answers, "answer_id", "left"
    )
    questions = _min_timestamps_by_key(
        union_all([joined, question_rows.filter(F.isnull("answer_id"))]), "question_id"
    )

    settled_at = F.when(
        F.isnotnull("answered_at"), F.greatest("asked_at", "answered_at")
    )
    days = project_fields(
        questions, asked=epoch_day("asked_at"), settled=epoch_day(settled_at)
    )
    events = filter_not_null(
        days.unpivot([], days.columns, "event", "day_no"), ["day_no"]
    )
    event_counts = (
        F.count_if(F.col("event") == event).alias(event) for event in days.columns
    )
    # An unpartitioned window is safe here: one row per day of the site's history.
    return project_fields(
        fill_gaps(events.groupBy("day_no").agg(*event_counts), "day_no"),
        day=F.date_from_unix_date("day_no"),
        asked="asked",
        settled="settled",
        still_open=F.sum(F.col("asked") - F.col("settled")).over(
            Window.orderBy("day_no")
        ),
    )


@job
def open_question_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily backlog of questions whose accepted answer has not been posted yet."""
    return compute_daily_backlog(read_table(spark, data_dir, "posts"))
