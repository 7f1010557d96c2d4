"""Standalone jobs for the filter and projection steps."""

from pyspark.sql import DataFrame, SparkSession

from answerpace.functions.text import parse_long_or_default
from answerpace.operators import rows
from answerpace.operators.leaderboard import POST_COLUMNS, select_users
from answerpace.operators.pairs import (
    filter_min_latency,
    select_answers,
    select_questions,
    with_latency,
)
from answerpace.registry import job
from answerpace.rules import ANSWER, QUESTION
from answerpace.sources.delimited import PAIR_FIELDS, with_parsed_fields
from answerpace.sources.dumps import POST_ATTRIBUTES, USER_ATTRIBUTES, parse_records
from answerpace.sources.tables import read_table


@job
def usable_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select questions that have a valid date and an accepted answer."""
    return select_questions(read_table(spark, data_dir, "posts"))


@job
def usable_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select answers that have a valid date, an id and an owner."""
    return select_answers(read_table(spark, data_dir, "posts"))


@job
def usable_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select distinct combinations of user id and display name."""
    return select_users(read_table(spark, data_dir, "users"))


@job
def question_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all question posts, including invalid ones."""
    posts = read_table(spark, data_dir, "posts").select(*POST_COLUMNS)
    return rows.filter_post_type(posts, QUESTION)


@job
def complete_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select posts with a non-null id, date and owner."""
    posts = read_table(spark, data_dir, "posts").select(*POST_COLUMNS)
    return rows.filter_not_null(posts, ["id", "creation_date", "owner_user_id"])


@job
def filled_post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select posts from the dump with a non-blank id, date and owner."""
    records = parse_records(read_table(spark, data_dir, "post_lines"), POST_ATTRIBUTES)
    return rows.filter_not_blank(records, ["Id", "CreationDate", "OwnerUserId"])


@job
def owned_post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select posts from the dump with a valid owner id."""
    records = parse_records(read_table(spark, data_dir, "post_lines"), POST_ATTRIBUTES)
    return rows.filter_valid_long(records, "OwnerUserId")


@job
def nonzero_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select users from the dump, excluding ids that are 0 or fail to parse and default to 0."""
    records = parse_records(read_table(spark, data_dir, "user_lines"), USER_ATTRIBUTES)
    users = rows.project_fields(
        records, id=parse_long_or_default("Id"), display_name="DisplayName"
    )
    return rows.filter_sentinel(users, "id")


@job
def counted_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select lines from the pair files that meet the minimum latency."""
    latencies = with_latency(
        with_parsed_fields(read_table(spark, data_dir, "pair_lines"), PAIR_FIELDS)
    )
    return filter_min_latency(latencies).select(
        "line_id", "answer_id", "user_id", "latency_ms"
    )


@job
def answers_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all answers keyed by owner, with columns renamed for downstream steps."""
    answers = rows.filter_post_type(read_table(spark, data_dir, "posts"), ANSWER)
    return rows.project_fields(
        answers, user_id="owner_user_id", answer_id="id", answer_date="creation_date"
    )


@job
def tagged_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union valid answers and users, keyed by ``user_id``, tagging each row with its source."""
    answers = usable_answers(spark, data_dir)
    users = usable_users(spark, data_dir)
    return rows.union_tagged({"Answer": answers, "User": users})
