"""Row-level question, answer and latency facts underlying the leaderboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.fields import join_fields
from answerpace.operators.leaderboard import join_users_to_pairs, select_users
from answerpace.operators.pairs import (
    folded_pairs,
    pairs_with_question_id,
    reaches_min_latency,
    select_answers,
    select_questions,
)
from answerpace.operators.rows import (
    COPIES,
    collapse_duplicates,
    expand_with_copy_number,
    expand_duplicates,
    union_tagged,
)
from answerpace.operators.sorting import sort_into_ranges
from answerpace.registry import job
from answerpace.rules import Rules
from answerpace.sources.delimited import with_parsed_fields
from answerpace.sources.lines import scan_numbered_lines, write_lines
from answerpace.sources.reports import REPORT_PARTS
from answerpace.sources.scratch import job_folder, unique_name, write_parquet
from answerpace.sources.tables import read_table, read_tables, write_bucketed_table

_SORTED_FIELDS = ("latency_ms", "user_id", "answer_id")


def store_questions_and_answers(
    posts: DataFrame, table_prefix: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Create the tables ``<table_prefix>_questions`` and ``<table_prefix>_answers``.

    Both are bucketed by answer id, so joining them later needs no shuffle.
    """

    def write_table(df: DataFrame, name: str, bucket_key: str) -> DataFrame:
        return write_bucketed_table(
            df, f"{table_prefix}_{name}", f"{folder}/{name}", bucket_key
        )

    return (
        write_table(select_questions(posts), "questions", "accepted_answer_id"),
        write_table(select_answers(posts), "answers", "answer_id"),
    )


@job
def split_questions_answers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write valid questions and answers to tables bucketed by answer id and return their union."""
    questions, answers = store_questions_and_answers(
        read_table(spark, data_dir, "posts"),
        unique_name("split"),
        job_folder(spark, folder),
    )
    keyed_questions = questions.toDF("question_id", "answer_id", "created_at")
    keyed_answers = answers.withColumnRenamed("answered_at", "created_at")
    combined = union_tagged(
        {"question": keyed_questions, "answer": keyed_answers}, "kind"
    )
    return combined.select("kind", "question_id", "answer_id", "user_id", "created_at")


def build_latency_facts(posts: DataFrame) -> DataFrame:
    """Return each accepted-answer pair with its latency and whether it meets the minimum."""
    pairs = expand_duplicates(pairs_with_question_id(posts, Rules(min_seconds=None)))
    return pairs.select(
        *(
            "question_id",
            "answer_id",
            "user_id",
            "asked_at",
            "answered_at",
            "latency_ms",
        ),
        (F.unix_seconds("answered_at") - F.unix_seconds("asked_at")).alias(
            "whole_seconds"
        ),
        reaches_min_latency().alias("counted"),
    )


@job
def accepted_answer_latencies(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the fact table of all accepted-answer latencies, with no threshold filter."""
    facts = build_latency_facts(read_table(spark, data_dir, "posts"))
    return write_parquet(facts, job_folder(spark, folder))


def get_latencies_with_names(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Join qualifying pairs to display names, returning one row per matching row in ``users``."""
    names = collapse_duplicates(select_users(users, Rules(distinct_users=False)))
    joined = join_users_to_pairs(
        pairs_with_question_id(posts), names.withColumnRenamed(COPIES, "rows")
    )
    return expand_duplicates(
        joined.withColumn(COPIES, F.col(COPIES) * F.col("rows"))
    ).select("user_id", "display_name", "question_id", "answer_id", "latency_ms")


@job
def join_users_to_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the individual latencies underlying the leaderboard with each user's display name."""
    return get_latencies_with_names(*read_tables(spark, data_dir, "posts", "users"))


def write_sorted_latencies(
    posts: DataFrame, path: str, parts: int = REPORT_PARTS
) -> None:
    """Write ``latency ^A user ^A answer`` lines to at most ``parts`` globally sorted files."""
    # Include the copy number in the sort key so heavily duplicated rows can be split across files.
    pairs = expand_with_copy_number(folded_pairs(posts).select(*_SORTED_FIELDS, COPIES))
    sorted_pairs = sort_into_ranges(pairs, [*_SORTED_FIELDS, "copy"], parts)
    write_lines(sorted_pairs, join_fields(_SORTED_FIELDS), path)


def read_sorted_latencies(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_sorted_latencies` output, with each line's position and file number."""
    schema = ", ".join(f"{field} bigint" for field in _SORTED_FIELDS)
    return with_parsed_fields(scan_numbered_lines(spark, path), schema).select(
        F.col("line_id").alias("position"),
        F.regexp_extract("file_name", r"^part-(\d+)", 1).cast("int").alias("file_no"),
        *_SORTED_FIELDS,
    )


@job
def sort_pairs_into_ranges(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sort all latencies into five range-partitioned text files and read the lines back."""
    path = job_folder(spark, folder)
    write_sorted_latencies(read_table(spark, data_dir, "posts"), path)
    return read_sorted_latencies(spark, path)
