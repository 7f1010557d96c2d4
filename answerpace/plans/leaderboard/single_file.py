"""The single-file job: reads the XML dumps and writes one sorted file of tuples."""

from pyspark.sql import DataFrame, SparkSession

from answerpace.operators.bundles import user_speeds
from answerpace.operators.leaderboard import build_leaderboard_rows
from answerpace.plans.leaderboard.screening import (
    SINGLE_FILE_CHECKS,
    Dump,
    read_validated_posts,
    read_validated_users,
)
from answerpace.registry import job
from answerpace.rules import SINGLE_FILE
from answerpace.sources import files
from answerpace.sources.lines import restore_files
from answerpace.sources.reports import (
    parse_tuple_report,
    scan_report_lines,
    sink_tuple_report,
)
from answerpace.sources.scratch import job_folder, unique_name


def run_single_file(
    spark: SparkSession,
    users_dump: Dump,
    posts_dump: Dump,
    output: str,
    strict: bool = False,
) -> None:
    """Write the leaderboard as ``(mean,(id,name))`` lines to the new directory ``output``.

    The directory contains only the report. Each attempt writes its rejected lines under the sibling
    directory ``<output>.quarantine``.
    """
    files.require_absent(spark, output)
    quarantine_dir = f"{output.rstrip('/')}.quarantine/{unique_name('attempt')}"
    users = read_validated_users(
        spark, users_dump, SINGLE_FILE_CHECKS, quarantine_dir, strict
    )
    posts = read_validated_posts(
        spark, posts_dump, SINGLE_FILE_CHECKS, quarantine_dir, strict
    )
    sink_tuple_report(
        build_leaderboard_rows(user_speeds(posts, SINGLE_FILE), users, SINGLE_FILE),
        output,
    )


@job
def leaderboard_single_file(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the single-file job on the dumps and return the parsed report with line numbers."""
    users, posts = (
        restore_files(spark, data_dir, dump) for dump in ("user_lines", "post_lines")
    )
    output = job_folder(spark, folder)
    run_single_file(spark, users, posts, output)
    return parse_tuple_report(scan_report_lines(spark, output))
