"""The staged job: builds a sorted multi-part report from the XML dumps, persisting each stage.

The output directory contains ``pairs``, ``means``, ``sequence``, ``report`` and ``quarantine``.
Each stage reads the output of an earlier one and can be run independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.operators.bundles import user_speeds
from answerpace.operators.leaderboard import build_leaderboard_rows, select_users
from answerpace.operators.pairs import select_archived_pairs, match_folded
from answerpace.operators.rows import (
    filter_not_null,
    filter_post_type,
    project_fields,
    union_tagged,
)
from answerpace.operators.totals import speeds
from answerpace.plans.leaderboard.screening import (
    STAGED_CHECKS,
    Dump,
    parse_posts,
    read_validated_posts,
    read_validated_users,
)
from answerpace.registry import job
from answerpace.rules import ANSWER, QUESTION, STAGED
from answerpace.sources import files
from answerpace.sources.delimited import (
    MEAN_FIELDS,
    PAIR_FIELDS,
    scan_delimited,
    sink_keyed_text,
    with_parsed_fields,
)
from answerpace.sources.dumps import ParsedDump, parse_typed_records
from answerpace.sources.lines import restore_files, scan_lines
from answerpace.sources.quarantine import quarantine
from answerpace.sources.reports import (
    REPORT_PARTS,
    delimited_report_line,
    parse_delimited_report,
    scan_report_lines,
    sink_delimited_report,
)
from answerpace.sources.scratch import job_folder
from answerpace.sources.sequence_files import scan_sequence_file, sink_sequence_file
from answerpace.sources.tables import USER_NAMES_SCHEMA, read_tables

PAIR_PARTS = 10

_PAIR_TEXT_FIELDS = (
    "answer_id bigint, question_date string, answer_date string, user_id bigint"
)


def write_pairs(
    spark: SparkSession,
    posts_dump: Dump,
    output: str,
    quarantine_dir: str,
    strict: bool = False,
    parts: int = PAIR_PARTS,
) -> None:
    """First stage: write each question joined to its accepted answer. Dates are not validated."""
    if not isinstance(posts_dump, ParsedDump):
        posts_dump = parse_posts(
            spark, posts_dump, STAGED_CHECKS, extract_accepting=True
        )
    posts = read_validated_posts(
        spark, posts_dump, STAGED_CHECKS, quarantine_dir, strict
    )
    # Use the extract because the questions are scanned twice: to detect hot keys, then to join.
    extracted = filter_not_null(posts_dump.extract, ["accepted_answer_id"])
    questions = filter_post_type(extracted, QUESTION).select(
        "accepted_answer_id", "creation_date"
    )
    answers = filter_not_null(filter_post_type(posts, ANSWER), ["owner_user_id"])
    pairs = match_folded(
        questions.withColumnRenamed("creation_date", "question_date"),
        project_fields(
            answers,
            answer_id="id",
            answer_date="creation_date",
            user_id="owner_user_id",
        ),
    )
    fields = ["question_date", "answer_date", "user_id"]
    sink_keyed_text(pairs, "answer_id", fields, output, parts, trailing=True)


def write_means(
    spark: SparkSession,
    pairs_path: str,
    users_dump: Dump,
    output: str,
    quarantine_dir: str,
    strict: bool = False,
    parts: int = REPORT_PARTS,
) -> None:
    """Second stage: write the name and mean latency of each user in the pair files."""
    records = with_parsed_fields(scan_lines(spark, pairs_path), PAIR_FIELDS)
    reason = F.when(F.col("user_id").isNull(), "bad owner id").alias("reason")
    quarantine(records.select(reason, "line"), f"{quarantine_dir}/pairs", strict)
    users = read_validated_users(
        spark, users_dump, STAGED_CHECKS, quarantine_dir, strict
    )
    means = build_leaderboard_rows(
        speeds(select_archived_pairs(records, STAGED)), users, STAGED
    )
    sink_keyed_text(means, "user_id", ["display_name", "answer_speed"], output, parts)


def write_sequence(leaderboard: DataFrame, output: str) -> None:
    """Third stage: write the report lines as a SequenceFile keyed by mean latency."""
    sink_sequence_file(leaderboard, "answer_speed", delimited_report_line(), output)


def read_sequence(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_sequence` output, with each record's key as ``sort_key``."""
    records = parse_delimited_report(
        scan_sequence_file(spark, path).toDF("sort_key", "line")
    )
    return records.select("sort_key", "display_name", "user_id", "answer_speed")


def run_staged(
    spark: SparkSession,
    posts_dump: Dump,
    users_dump: Dump,
    output: str,
    strict: bool = False,
    pair_parts: int = PAIR_PARTS,
    report_parts: int = REPORT_PARTS,
) -> None:
    """Run all four stages, writing to the new directory ``output``; a failed stage aborts the run.

    Each part file is written by one task, so scale the partition counts with the size of the dumps.
    """
    files.require_absent(spark, output)
    if not isinstance(users_dump, ParsedDump):
        # Fail fast on an invalid users path, before the long-running first stage.
        scan_lines(spark, users_dump)
    pairs_dir, means_dir, quarantine_dir = (
        f"{output}/{name}" for name in ("pairs", "means", "quarantine")
    )
    write_pairs(spark, posts_dump, pairs_dir, quarantine_dir, strict, pair_parts)
    write_means(
        spark, pairs_dir, users_dump, means_dir, quarantine_dir, strict, report_parts
    )
    leaderboard = scan_delimited(spark, means_dir, MEAN_FIELDS)
    write_sequence(leaderboard, f"{output}/sequence")
    sink_delimited_report(leaderboard, f"{output}/report", report_parts)


@job
def leaderboard_staged(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the staged job on the dumps and return the parsed report with line numbers."""
    posts, users = (
        restore_files(spark, data_dir, dump) for dump in ("post_lines", "user_lines")
    )
    output = job_folder(spark, folder)
    run_staged(spark, posts, users, output)
    return parse_delimited_report(scan_report_lines(spark, f"{output}/report"))


@job
def stage_accepted_pairs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run only the first stage and return the records in the resulting pair files."""
    output = job_folder(spark, folder)
    posts = restore_files(spark, data_dir, "post_lines")
    write_pairs(spark, posts, f"{output}/pairs", f"{output}/quarantine")
    return scan_delimited(spark, f"{output}/pairs", _PAIR_TEXT_FIELDS)


@job
def stage_user_means(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run only the second stage on the archived pair files and return its output records."""
    output = job_folder(spark, folder)
    pairs, users = (
        restore_files(spark, data_dir, table) for table in ("pair_lines", "user_lines")
    )
    write_means(spark, pairs, users, f"{output}/means", f"{output}/quarantine")
    return scan_delimited(spark, f"{output}/means", MEAN_FIELDS)


@job
def leaderboard_sequence_file(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the leaderboard as a SequenceFile keyed by mean latency and read it back."""
    posts, users = read_tables(spark, data_dir, "posts", "users")
    output = job_folder(spark, folder)
    write_sequence(build_leaderboard_rows(user_speeds(posts), users), output)
    return read_sequence(spark, output)


def union_user_records(pair_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Union second-stage inputs, keyed by ``user_id``: ``Post`` latencies and ``User`` names."""
    latencies = select_archived_pairs(
        with_parsed_fields(pair_lines, PAIR_FIELDS), STAGED
    )
    users = select_users(parse_typed_records(user_lines, USER_NAMES_SCHEMA), STAGED)
    return union_tagged(
        {"Post": latencies.select("user_id", "latency_ms"), "User": users}
    )


@job
def union_tagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the pair files and the users dump, tagging each row with its source."""
    return union_user_records(*read_tables(spark, data_dir, "pair_lines", "user_lines"))
