"""Predicting which answers will be accepted."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.dates import SECOND_MS, elapsed_ms, utc_start_of_day
from answerpace.operators.joins import skewed_join
from answerpace.operators.pairs import accepted_ids, created_at, select_dated_rows
from answerpace.operators.rows import (
    filter_not_null,
    filter_post_type,
    project_fields,
    union_all,
)
from answerpace.plans.models.features import (
    TRAINING_END,
    feature_vector,
    has_code,
    log_length,
    with_key_effect,
)
from answerpace.registry import job
from answerpace.rules import ANSWER, QUESTION
from answerpace.sources.scratch import materialize, materialize_with_metrics
from answerpace.sources.tables import read_table


def _labelled_answers(posts: DataFrame, training_end: date) -> DataFrame:
    """Return the earliest row per answer, with ``accepted`` and, for training rows, ``label``."""
    answer_rows = project_fields(
        select_dated_rows(filter_post_type(posts, ANSWER)),
        answer_id="id",
        answered_at="created_at",
        thread_id="parent_id",
        user_id="owner_user_id",
        body_size=log_length("body"),
        has_code=has_code("body"),
    )
    answers = (
        filter_not_null(answer_rows, ["answer_id"])
        .groupBy("answer_id")
        .agg(F.min(F.struct(*answer_rows.columns[1:])).alias("earliest"))
        .select("answer_id", "earliest.*")
    )
    is_training = F.col("answered_at") < utc_start_of_day(training_end)
    return (
        answers.join(accepted_ids(posts), "answer_id", "left")
        .withColumn("accepted", F.isnotnull("accepted"))
        .withColumn("label", F.when(is_training, F.col("accepted").cast("double")))
    )


def _summarize_threads(posts: DataFrame, answers: DataFrame) -> DataFrame:
    """Aggregate question metadata and answer statistics for each thread that has answers."""
    questions = project_fields(
        filter_post_type(posts, QUESTION),
        thread_id="id",
        asked_at=created_at(posts),
        asker_id="owner_user_id",
    )
    return (
        union_all([questions, answers])
        .groupBy("thread_id")
        .agg(
            F.min("asked_at").alias("asked_at"),
            F.min("asker_id").alias("asker_id"),
            F.count("answer_id").alias("rivals"),
            F.min("answered_at").alias("first_at"),
            F.avg("body_size").alias("usual_size"),
        )
        .filter(F.col("rivals") > 0)
    )


def _features() -> Column:
    wait_seconds = elapsed_ms("asked_at", "answered_at") / SECOND_MS
    return feature_vector(
        {
            "author's record": F.col("key_effect"),
            "wait": F.log1p(F.greatest(wait_seconds, F.lit(0.0))),
            "question unknown": F.isnull("asked_at"),
            "own question": F.col("asker_id") == F.col("user_id"),
            "first answer": F.col("answered_at") == F.col("first_at"),
            "answers in thread": F.log("rivals"),
            "even chance": 1 / F.col("rivals"),
            "length": F.col("body_size"),
            "length against rivals": F.col("body_size") - F.col("usual_size"),
            "has code": F.col("has_code"),
        }
    )


def predict_acceptance(
    posts: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Return the acceptance probability and actual outcome of answers from ``training_end`` on.

    Fits a logistic regression on the earlier answers. Votes, views and the acceptances of later
    answers are excluded to avoid target leakage.
    """
    answers, train_stats = materialize_with_metrics(
        _labelled_answers(posts, training_end),
        answers=F.count("label"),
        accepted=F.count_if(F.col("label") == 1),
    )
    is_training = F.isnotnull("label")
    base_rate = (train_stats["accepted"] + 1) / (train_stats["answers"] + 2)
    if train_stats["accepted"] in (0, train_stats["answers"]):
        scored = answers.filter(~is_training).withColumn("chance", F.lit(base_rate))
    else:
        encoded = with_key_effect(answers, "user_id", base_rate, prior_rows=10)
        enriched = materialize(
            skewed_join(
                encoded, _summarize_threads(posts, answers), "thread_id", "left"
            )
        )
        examples = enriched.select("answer_id", "accepted", "label", _features())
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
            examples.filter(is_training)
        )
        scored = model.transform(examples.filter(~is_training)).withColumn(
            "chance", vector_to_array(F.col("probability"))[1]
        )
    return project_fields(
        scored, answer_id="answer_id", accepted="accepted", probability="chance"
    )


@job
def predict_accepted_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which new answers will be accepted, from their speed, text and author."""
    return predict_acceptance(read_table(spark, data_dir, "posts"))
