"""Impact analysis of the rules that differ between the leaderboard implementations."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.text import is_blank
from answerpace.operators.bundles import join_preaggregated
from answerpace.operators.leaderboard import SPEED_TOLERANCE_SECONDS
from answerpace.operators.pairs import created_at, select_answers, select_questions
from answerpace.operators.rows import union_tagged
from answerpace.operators.totals import count_where, mean_latency_where
from answerpace.registry import job
from answerpace.rules import DEFAULT, QUESTION, Rules
from answerpace.sources.tables import read_table

# Each variant toggles one flag of the default rules.
RULE_VARIANTS = {
    "whole_seconds": Rules(whole_seconds=True),
    "any_post_may_accept": Rules(require_question_type=False),
    "invalid_date_as_epoch": Rules(invalid_date_as_epoch=True),
    "blank_date_as_epoch": Rules(blank_date_as_epoch=True),
    "drop_user_zero": Rules(drop_user_zero=True),
}

_PERMISSIVE_RULES = Rules(
    require_question_type=False,
    invalid_date_as_epoch=True,
    blank_date_as_epoch=True,
)


def _timing_key(rules: Rules) -> str:
    """Return a key identifying the latency threshold and precision of ``rules``."""
    return f"{rules.min_seconds} {rules.whole_seconds}"


def _candidate_pairs(posts: DataFrame, variants: Iterable[Rules]) -> DataFrame:
    """Build pre-aggregated pairs for each distinct ``timing`` key, with data quality columns."""
    error = F.when(is_blank(F.col("creation_date").cast("string")), "blank").otherwise(
        "invalid"
    )
    date_status = F.when(created_at(posts).isNotNull(), "valid").otherwise(error)
    questions = select_questions(
        posts, _PERMISSIVE_RULES, question_date=date_status, asker_type="post_type_id"
    )
    answers = select_answers(posts, _PERMISSIVE_RULES, answer_date=date_status)
    timings = {_timing_key(rules): rules for rules in variants}
    pairs = {
        key: join_preaggregated(questions, answers, rules)
        for key, rules in timings.items()
    }
    return union_tagged(pairs, "timing")


def _agg_metrics_for_rules(pairs: DataFrame, rules: Rules) -> Column:
    """Aggregate the candidate pairs that satisfy ``rules`` into a ``count``/``speed`` struct."""
    allowed_by_status = {
        "valid": True,
        "invalid": rules.invalid_date_as_epoch,
        "blank": rules.blank_date_as_epoch,
    }
    statuses = [
        status for status, is_allowed in allowed_by_status.items() if is_allowed
    ]
    condition = F.col("question_date").isin(statuses) & F.col("answer_date").isin(
        statuses
    )
    condition &= F.col("timing") == _timing_key(rules)
    if rules.require_question_type:
        condition &= F.col("asker_type") == QUESTION
    if rules.drop_user_zero:
        condition &= F.col("user_id") != 0
    speed = mean_latency_where(pairs, condition)
    return F.struct(count_where(pairs, condition).alias("count"), speed.alias("speed"))


def measure_rule_impact(
    posts: DataFrame, variants: Mapping[str, Rules] = RULE_VARIANTS
) -> DataFrame:
    """Compare per-user mean latency under each of ``variants`` against the default rules.

    Questions and answers are joined once per timing key, regardless of the number of variants.
    """
    pairs = _candidate_pairs(posts, [DEFAULT, *variants.values()])
    metrics = (
        F.struct(
            F.lit(name).alias("rule"),
            _agg_metrics_for_rules(pairs, rules).alias("varied"),
        )
        for name, rules in variants.items()
    )
    user_metrics = pairs.groupBy("user_id").agg(
        _agg_metrics_for_rules(pairs, DEFAULT).alias("usual"),
        F.array(*metrics).alias("outcomes"),
    )
    baseline_speed = F.col("usual.speed")
    variant_speed = F.col("varied.speed")
    abs_diff = F.abs(variant_speed - baseline_speed)
    return (
        user_metrics.select("usual", F.inline("outcomes"))
        .groupBy("rule")
        .agg(
            F.sum(F.col("varied.count") - F.col("usual.count")).alias("pairs_gained"),
            F.count_if(baseline_speed.isNull() & variant_speed.isNotNull()).alias(
                "users_entering"
            ),
            F.count_if(baseline_speed.isNotNull() & variant_speed.isNull()).alias(
                "users_leaving"
            ),
            F.count_if(abs_diff > SPEED_TOLERANCE_SECONDS).alias("users_shifted"),
            F.max(abs_diff).alias("max_shift_seconds"),
        )
    )


@job
def leaderboard_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many pairs and users each optional rule affects, to explain why reports differ."""
    return measure_rule_impact(read_table(spark, data_dir, "posts"))
