"""Reconciliation checks between the leaderboard implementations."""

from pyspark.sql import DataFrame, SparkSession

from answerpace.operators.bundles import join_preaggregated
from answerpace.operators.leaderboard import (
    compare_leaderboards,
    join_users_to_stats,
    select_users,
)
from answerpace.operators.pairs import select_answers, select_questions
from answerpace.operators.rows import collapse_duplicates
from answerpace.operators.totals import speeds
from answerpace.plans.leaderboard.screening import (
    SINGLE_FILE_CHECKS,
    STAGED_CHECKS,
    parse_posts,
    parse_users,
)
from answerpace.plans.leaderboard.single_file import run_single_file
from answerpace.plans.leaderboard.staged import run_staged
from answerpace.registry import job
from answerpace.rules import DEFAULT, WHOLE_SECONDS
from answerpace.sources.lines import restore_files, scan_lines
from answerpace.sources.reports import parse_delimited_report, parse_tuple_report
from answerpace.sources.scratch import job_folder
from answerpace.sources.tables import read_tables


@job
def reconcile_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the millisecond leaderboard (left) with the whole-second one (right) by user."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    # The two plans are identical up to the join, so Spark scans and shuffles the posts only once.
    # Duplicates are collapsed before any rule-dependent step so that both plans share their scans.
    inputs = collapse_duplicates(
        select_questions(posts).drop("question_id")
    ), select_answers(posts)
    left, right = (
        speeds(join_preaggregated(*inputs, rules)) for rules in (DEFAULT, WHOLE_SECONDS)
    )
    comparison = compare_leaderboards(left, right, keys=["user_id"])
    return join_users_to_stats(comparison, select_users(users)).select(
        "user_id", "display_name", "left_speed", "right_speed", "status"
    )


def compare_reports(
    spark: SparkSession, staged_path: str, single_file_path: str
) -> DataFrame:
    """Compare a delimited report with a tuple report by user id, as their name formats differ."""
    staged = parse_delimited_report(scan_lines(spark, staged_path))
    single_file = parse_tuple_report(scan_lines(spark, single_file_path))
    return compare_leaderboards(
        staged, single_file, keys=["user_id"], sides=("staged", "single")
    )


@job
def reconcile_reports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the staged and the single-file job on the same dumps and compare their reports."""
    posts, users = (
        restore_files(spark, data_dir, dump) for dump in ("post_lines", "user_lines")
    )
    folder = job_folder(spark, folder)
    staged_dir = f"{folder}/staged"
    single_file_dir = f"{folder}/single_file"
    # Parse the XML once: it is the most expensive step and is identical in both jobs.
    checks = STAGED_CHECKS, SINGLE_FILE_CHECKS
    parsed_posts = parse_posts(spark, posts, *checks, extract_accepting=True)
    parsed_users = parse_users(spark, users, *checks)
    run_staged(spark, parsed_posts, parsed_users, staged_dir)
    run_single_file(spark, parsed_users, parsed_posts, single_file_dir)
    return compare_reports(spark, f"{staged_dir}/report", single_file_dir)
