"""Standalone jobs for the join, aggregation and sort steps."""

from pyspark.sql import DataFrame, SparkSession

from answerpace.operators import bundles, leaderboard, pairs, sorting, totals
from answerpace.operators.leaderboard import LEADERBOARD_ORDER
from answerpace.operators.rows import expand_duplicates
from answerpace.plans.steps.selection import (
    usable_answers,
    usable_questions,
    usable_users,
)
from answerpace.plans.steps.storage import unsorted_leaderboard
from answerpace.registry import job
from answerpace.rules import Rules
from answerpace.sources.reports import REPORT_PARTS
from answerpace.sources.tables import read_table


@job
def question_answer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid question to its accepted answer."""
    questions = usable_questions(spark, data_dir)
    answers = usable_answers(spark, data_dir)
    collapsed_pairs = pairs.join_collapsed(questions, answers, Rules(min_seconds=None))
    return expand_duplicates(collapsed_pairs.drop("latency_ms"))


@job
def counted_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join questions to the accepted answers that meet the minimum latency."""
    questions = usable_questions(spark, data_dir)
    answers = usable_answers(spark, data_dir)
    return expand_duplicates(pairs.join_collapsed(questions, answers))


@job
def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's pairs and sum their latencies."""
    preaggregated = bundles.bundled_pairs(read_table(spark, data_dir, "posts"))
    return totals.with_integer_total(totals.agg_count_sum(preaggregated))


@job
def named_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join display names to the per-user totals after aggregating."""
    return leaderboard.join_users_to_stats(
        user_totals(spark, data_dir), usable_users(spark, data_dir)
    )


@job
def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean latencies from the per-user totals."""
    return totals.agg_finalize_mean(user_totals(spark, data_dir))


@job
def means_of_named_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join display names to the pairs before averaging, which gives the same leaderboard."""
    preaggregated = bundles.bundled_pairs(read_table(spark, data_dir, "posts"))
    named_pairs = leaderboard.join_users_to_pairs(
        preaggregated, usable_users(spark, data_dir)
    )
    return totals.agg_mean_by_user(named_pairs)


@job
def sorted_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the leaderboard globally without a fixed partition count."""
    return sorting.sort_global(unsorted_leaderboard(spark, data_dir), LEADERBOARD_ORDER)


@job
def leaderboard_in_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the leaderboard into five range partitions."""
    leaderboard_df = unsorted_leaderboard(spark, data_dir)
    return sorting.sort_into_ranges(leaderboard_df, LEADERBOARD_ORDER, REPORT_PARTS)


@job
def leaderboard_in_one_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the leaderboard into one partition for a single-file report."""
    return sorting.sort_single_partition(
        unsorted_leaderboard(spark, data_dir), LEADERBOARD_ORDER
    )
