"""Standalone jobs for the column conversions, showing each result alongside its source value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions import dates, fields, text
from answerpace.operators.rows import filter_not_blank, filter_not_null, project_fields
from answerpace.plans.steps.combination import question_answer_pairs, user_means
from answerpace.registry import job
from answerpace.sources.dumps import USER_ATTRIBUTES, parse_lines
from answerpace.sources.tables import read_table


@job
def post_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each post's date to whole epoch seconds, or null if it is invalid."""
    seconds = dates.epoch_seconds("creation_date").alias("epoch_seconds")
    return read_table(spark, data_dir, "posts").select("id", "creation_date", seconds)


@job
def post_epoch_seconds_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each post's date to fractional epoch seconds, or 0 if it is invalid."""
    seconds = dates.epoch_seconds_or_zero("creation_date").alias("epoch_seconds")
    return read_table(spark, data_dir, "posts").select("id", "creation_date", seconds)


@job
def pair_elapsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's latency from both millisecond and whole-second timestamps."""
    return question_answer_pairs(spark, data_dir).select(
        "question_id",
        "answer_id",
        dates.elapsed_ms("asked_at", "answered_at").alias("exact_ms"),
        dates.elapsed_ms("asked_at", "answered_at", whole_seconds=True).alias(
            "whole_second_ms"
        ),
    )


@job
def user_record_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the id and display name from each record of the users dump as decoded strings."""
    parsed = parse_lines(read_table(spark, data_dir, "user_lines"), USER_ATTRIBUTES)
    return project_fields(
        parsed.filter("is_record"),
        line_id="line_id",
        id_text="Id",
        display_name="DisplayName",
    )


@job
def strict_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse validated user ids with the strict parser, which fails on malformed input."""
    non_blank = filter_not_blank(user_record_attributes(spark, data_dir), ["id_text"])
    validated = non_blank.filter(~text.is_malformed_id("id_text"))
    return validated.select(
        "line_id", "id_text", text.parse_long_strict("id_text").alias("id")
    )


@job
def defaulted_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every user id in the dump, defaulting to 0 for non-numeric values."""
    parsed_id = text.parse_long_or_default("id_text").alias("id")
    return user_record_attributes(spark, data_dir).select(
        "line_id", "id_text", parsed_id
    )


@job
def printed_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each user's mean as in the reports, then parse it back to a double."""
    formatted = text.format_double("answer_speed")
    return user_means(spark, data_dir).select(
        "user_id",
        formatted.alias("printed"),
        text.parse_double(formatted).alias("answer_speed"),
    )


@job
def pair_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line of the pair files into fields with their zero-based positions."""
    field = F.posexplode(fields.split_fields("line")).alias("position", "field")
    return read_table(spark, data_dir, "pair_lines").select("line_id", field)


@job
def delimited_user_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each user's name, location and reputation as one delimited string."""
    users = filter_not_null(read_table(spark, data_dir, "users"), ["id"])
    value = fields.join_fields(
        ["display_name", "location", "reputation"], trailing=True
    )
    return users.select("id", value.alias("value"))
