"""Standalone jobs for the readers and writers. Writer jobs return the lines they wrote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.operators.bundles import user_speeds
from answerpace.operators.leaderboard import POST_COLUMNS, build_leaderboard_rows
from answerpace.plans.leaderboard.staged import write_sequence
from answerpace.registry import job
from answerpace.sources.delimited import PAIR_FIELDS, scan_delimited, sink_keyed_text
from answerpace.sources.dumps import scan_xml_rows
from answerpace.sources.lines import restore_files, scan_lines
from answerpace.sources.reports import (
    REPORT_PARTS,
    scan_report_lines,
    sink_delimited_report,
    sink_tuple_report,
)
from answerpace.sources.scratch import job_folder
from answerpace.sources.sequence_files import scan_sequence_file
from answerpace.sources.tables import (
    TYPED_POST_KEYS,
    read_tables,
    register_view,
    scan_table,
)


def unsorted_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leaderboard rows used as input to the sort steps and report writers."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    return build_leaderboard_rows(user_speeds(posts), users)


@job
def posts_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the posts dump files as text lines, stripping byte-order marks."""
    lines = scan_lines(spark, restore_files(spark, data_dir, "post_lines"))
    return lines.withColumn("line", F.ltrim("line", F.lit("\ufeff")))


@job
def posts_dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the posts dump files into the typed columns that the leaderboard needs."""
    return scan_xml_rows(
        spark, restore_files(spark, data_dir, "post_lines"), TYPED_POST_KEYS
    )


@job
def catalog_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the columns that the leaderboard needs from a posts table registered in the catalog."""
    return scan_table(spark, register_view(spark, data_dir, "posts"), POST_COLUMNS)


@job
def pair_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived pair files by field position."""
    return scan_delimited(
        spark, restore_files(spark, data_dir, "pair_lines"), PAIR_FIELDS
    )


@job
def report_sequence_entries(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the leaderboard as a SequenceFile and return the raw entries."""
    path = job_folder(spark, folder)
    write_sequence(unsorted_leaderboard(spark, data_dir), path)
    return scan_sequence_file(spark, path)


@job
def keyed_mean_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the leaderboard as ``id TAB name ^A mean`` lines, partitioned into files by id."""
    leaderboard = unsorted_leaderboard(spark, data_dir)
    path = job_folder(spark, folder)
    sink_keyed_text(
        leaderboard, "user_id", ["display_name", "answer_speed"], path, REPORT_PARTS
    )
    return scan_lines(spark, path)


@job
def delimited_report_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the leaderboard as ``name ^A id ^A mean`` lines, sorted across five files."""
    path = job_folder(spark, folder)
    sink_delimited_report(unsorted_leaderboard(spark, data_dir), path)
    return scan_report_lines(spark, path)


@job
def tuple_report_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the leaderboard as ``(mean,(id,name))`` lines in one sorted file."""
    path = job_folder(spark, folder)
    sink_tuple_report(unsorted_leaderboard(spark, data_dir), path)
    return scan_report_lines(spark, path)
