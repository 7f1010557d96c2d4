"""Predicting the latency from a question to its accepted answer."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.dates import DAY_MS, SECOND_MS, hour_of_week, utc_start_of_day
from answerpace.functions.text import question_tags
from answerpace.operators.pairs import join_collapsed, select_answers, select_questions
from answerpace.operators.rows import COPIES, filter_not_null, union_all
from answerpace.operators.totals import log_seconds
from answerpace.plans.models.features import (
    TRAINING_END,
    feature_vector,
    has_code,
    log_length,
    with_key_effect,
)
from answerpace.registry import job
from answerpace.sources.scratch import materialize, materialize_with_metrics
from answerpace.sources.tables import read_table

# Default prediction when there is no training data.
_FALLBACK_SECONDS = 600.0


def _with_tag_effects(df: DataFrame, mean_label: float) -> DataFrame:
    """Add the first tag's effect and the sum of the other tags' effects. Rows must be distinct."""
    exploded = df.select(
        "*", F.posexplode_outer(question_tags("tags")).alias("place", "tag")
    )
    # For a tag on every question, the leave-one-out effect varies only with the held-out label.
    # Rounding removes this target leakage, which the regression would otherwise amplify.
    effect = F.round("key_effect", 1)
    is_first = F.coalesce("place", F.lit(0)) == 0
    return (
        with_key_effect(exploded, "tag", mean_label, prior_rows=5)
        .groupBy(*df.columns)
        .agg(
            F.sum(F.when(is_first, effect)).alias("first_effect"),
            F.sum(F.when(~is_first, effect)).alias("other_effects"),
        )
    )


def _features() -> Column:
    day_angle = F.unix_millis("asked_at") / DAY_MS * (2 * math.pi)
    return feature_vector(
        {
            "first tag": F.col("first_effect"),
            "other tags": F.col("other_effects"),
            "body length": F.col("body_size"),
            "title length": F.col("title_size"),
            "has code": F.col("has_code"),
            "weekend": hour_of_week("asked_at") >= 5 * 24,
            "time of day, sine": F.sin(day_angle),
            "time of day, cosine": F.cos(day_angle),
        }
    )


def predict_waits(posts: DataFrame, training_end: date = TRAINING_END) -> DataFrame:
    """Return predicted and actual latency for questions asked on or after ``training_end``.

    Fits a ridge regression of log latency on the pairs answered before that date. Features use only
    information available when the question is asked.
    """
    cutoff = utc_start_of_day(training_end)
    questions = materialize(
        select_questions(
            posts,
            tags="tags",
            body_size=log_length("body"),
            title_size=log_length("title"),
            has_code=has_code("body"),
        )
    )
    label = F.when(F.col("answered_at") < cutoff, log_seconds())
    is_holdout = F.col("asked_at") >= cutoff
    is_training = F.isnotnull("label")
    pairs, train_stats = materialize_with_metrics(
        join_collapsed(questions, select_answers(posts)).withColumn("label", label),
        mean=F.sum(F.col("label") * F.col(COPIES))
        / F.sum(F.when(is_training, F.col(COPIES))),
        low=F.min("label"),
        high=F.max("label"),
    )
    actual = (
        filter_not_null(pairs.filter(is_holdout), ["question_id"])
        .groupBy("question_id")
        .agg((F.min("latency_ms") / SECOND_MS).alias("actual_seconds"))
    )
    if train_stats["mean"] is None:
        return actual.withColumn("predicted_seconds", F.lit(_FALLBACK_SECONDS))

    dataset = union_all(
        [pairs.filter(is_training), questions.filter(is_holdout).distinct()]
    )
    examples = materialize(_with_tag_effects(dataset, train_stats["mean"])).select(
        "question_id", "label", COPIES, _features()
    )
    regression = LinearRegression(regParam=0.01, solver="normal", weightCol=COPIES)
    model = regression.fit(examples.filter(is_training))
    clipped = F.greatest(
        F.lit(train_stats["low"]),
        F.least(F.lit(train_stats["high"]), F.min("prediction")),
    )
    predicted = (
        model.transform(examples.filter(~is_training))
        .groupBy("question_id")
        .agg(F.exp(clipped).alias("predicted_seconds"))
    )
    return actual.join(predicted, "question_id")


@job
def predict_answer_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict accepted-answer latency at the time a question is asked."""
    return predict_waits(read_table(spark, data_dir, "posts"))
