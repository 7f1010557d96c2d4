"""Data quality checks for incoming dumps: line validation, file manifests and attribute profiles.

The functions take ``(line_id, file_name, line)`` tables, as returned by ``scan_numbered_lines``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerpace.functions import prevent_filter_pushdown
from answerpace.functions.dates import epoch_millis
from answerpace.functions.records import attribute_of_key
from answerpace.functions.text import (
    is_blank,
    is_malformed_id,
    is_valid_long,
    parse_integer,
)
from answerpace.operators.rows import union_tagged
from answerpace.registry import job
from answerpace.sources.dumps import POST_ATTRIBUTES, parse_lines
from answerpace.sources.quarantine import MALFORMED, write_split_by_validity
from answerpace.sources.scratch import job_folder, write_parquet
from answerpace.sources.tables import read_tables

DUMPS = ("posts", "users")


def union_dumps(post_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Union the posts and users dump lines, tagging each with its source in ``dump``."""
    return union_tagged(dict(zip(DUMPS, (post_lines, user_lines))), "dump")


def _read_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_dumps(*read_tables(spark, data_dir, "post_lines", "user_lines"))


def _first_error() -> Column:
    post_error = (
        F.when(~is_valid_long("PostTypeId"), "bad_type")
        .when(
            is_malformed_id("AcceptedAnswerId") | is_malformed_id("OwnerUserId"),
            "bad_reference",
        )
        .when(epoch_millis("CreationDate").isNull(), "bad_date")
    )
    record_error = F.when(~is_valid_long("Id"), "bad_id").when(
        F.col("dump") == "posts", post_error
    )
    return F.when(F.col("is_malformed"), MALFORMED).when(
        F.col("is_record"), record_error
    )


def quarantine_invalid_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Split :func:`union_dumps` output by validity and return the invalid lines.

    Invalid lines are written to the ``<folder>/quarantine`` table with their location and reason.
    Valid records are written unchanged to ``<folder>/<dump>/sound`` as a clean dump.
    """
    parsed = parse_lines(lines, POST_ATTRIBUTES).filter("is_record OR is_malformed")
    validated = parsed.withColumn("reason", prevent_filter_pushdown(_first_error()))
    results = validated.select("dump", "line_id", "file_name", "reason", "line")
    # The text format allows only one column, so invalid rows are staged as JSON and read back.
    is_invalid = F.isnotnull("reason")
    text = F.when(is_invalid, F.to_json(F.struct(*results.columns))).otherwise(
        F.col("line")
    )
    for dump in DUMPS:
        write_split_by_validity(
            results.filter(F.col("dump") == dump),
            is_invalid,
            [text],
            f"{folder}/{dump}",
            "text",
        )
    invalid_lines = lines.sparkSession.read.json(
        [f"{folder}/{dump}/faulty" for dump in DUMPS], results.schema
    )
    return write_parquet(invalid_lines, f"{folder}/quarantine")


@job
def quarantine_dump_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate both dumps and quarantine each invalid line with its location and reason."""
    return quarantine_invalid_lines(
        _read_dumps(spark, data_dir), job_folder(spark, folder)
    )


def describe_files(lines: DataFrame) -> DataFrame:
    """Count lines by type for each file in :func:`union_dumps` output and check its closing tag."""
    is_record = F.col("is_record")
    is_malformed = F.col("is_malformed")
    trimmed_line = F.regexp_replace(
        "line", r"\A\p{javaWhitespace}+|\p{javaWhitespace}+\z", ""
    )
    is_wrapper = ~is_record & ~is_malformed
    is_closing_tag = is_wrapper & (trimmed_line == F.format_string("</%s>", "dump"))
    last_closing_id = F.max(F.when(is_closing_tag, F.col("line_id")))
    last_nonblank_id = F.max(F.when(is_record | ~is_blank("line"), F.col("line_id")))
    return (
        parse_lines(lines, ["Id"])
        .withColumn("record_id", parse_integer("Id"))
        .groupBy("dump", "file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_record).alias("record_count"),
            F.count_if(is_wrapper).alias("wrapper_count"),
            F.count_if(is_malformed).alias("malformed_count"),
            F.count_distinct("record_id").alias("distinct_ids"),
            F.min("record_id").alias("min_id"),
            F.max("record_id").alias("max_id"),
            F.coalesce(last_closing_id == last_nonblank_id, F.lit(False)).alias(
                "closed"
            ),
        )
    )


@job
def dump_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of line counts per dump file and flag truncated files."""
    return describe_files(_read_dumps(spark, data_dir))


def describe_attributes(lines: DataFrame) -> DataFrame:
    """Profile the completeness and value types of each attribute in :func:`union_dumps` output."""
    entries = parse_lines(lines).select("dump", F.explode("attributes"))
    value = F.col("value")
    profile = entries.groupBy("dump", "key").agg(
        F.count("*").alias("present_count"),
        F.count_if(is_blank(value)).alias("blank_count"),
        F.count_if(is_valid_long(value)).alias("integer_count"),
        F.count(epoch_millis(value)).alias("date_count"),
        F.max(F.length(value)).alias("max_length"),
    )
    # Each record has one non-attribute entry. Counting that marker avoids parsing the dump again.
    marker_count = F.when(F.isnull("attribute"), F.col("present_count"))
    record_count = F.max(marker_count).over(Window.partitionBy("dump"))
    attribute_profile = profile.withColumn("attribute", attribute_of_key("key"))
    return attribute_profile.select(
        *("dump", "attribute", "present_count"),
        (record_count - F.col("present_count")).alias("absent_count"),
        *("blank_count", "integer_count", "date_count", "max_length"),
    ).filter(F.col("attribute").isNotNull())


@job
def dump_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attributes in both dumps, to draft a schema or detect schema drift."""
    return describe_attributes(_read_dumps(spark, data_dir))
