"""Readers and writers for the delimited and tuple leaderboard report formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.fields import field_text, join_fields
from answerpace.functions.text import format_double, parse_double, parse_integer
from answerpace.operators.leaderboard import LEADERBOARD_COLUMNS, LEADERBOARD_ORDER
from answerpace.operators.sorting import sort_into_ranges, sort_single_partition
from answerpace.sources.delimited import with_parsed_fields
from answerpace.sources.lines import scan_numbered_lines, write_lines

REPORT_PARTS = 5

_REPORT_FIELDS = "display_name string, user_id bigint, answer_speed double"
_TUPLE_FORMAT = "(%s,(%d,%s))"
# The name is the last field and may contain commas and parentheses.
_TUPLE_PATTERN = r"(?s)\A\(([^,]*),\(([^,]*),(.*)\)\)\z"


def delimited_report_line() -> Column:
    """Format a leaderboard row as ``name ^A id ^A mean``."""
    return join_fields(["display_name", "user_id", format_double("answer_speed")])


def sink_delimited_report(
    leaderboard: DataFrame, path: str, parts: int = REPORT_PARTS
) -> None:
    """Write at most ``parts`` files, globally sorted fastest user first in file name order."""
    formatted = leaderboard.withColumn("display_name", field_text("display_name"))
    write_lines(
        sort_into_ranges(formatted, LEADERBOARD_ORDER, parts),
        delimited_report_line(),
        path,
    )


def sink_tuple_report(leaderboard: DataFrame, path: str) -> None:
    """Write one sorted file of ``(mean,(id,name))`` lines, rendering missing names as ``null``."""
    name = F.regexp_replace(F.coalesce("display_name", F.lit("null")), "[\r\n]", " ")
    ordered = sort_single_partition(
        leaderboard.withColumn("display_name", name), LEADERBOARD_ORDER
    )
    line = F.format_string(
        _TUPLE_FORMAT, format_double("answer_speed"), "user_id", "display_name"
    )
    write_lines(ordered, line, path)


def scan_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as ``(position, line)``, numbered from 1 across its files."""
    lines = scan_numbered_lines(spark, path, keep_marks=True)
    return lines.select(F.col("line_id").alias("position"), "line")


def parse_delimited_report(lines: DataFrame) -> DataFrame:
    """Replace the ``line`` column of a delimited report with the parsed leaderboard columns."""
    passthrough = lines.drop("line").columns
    return with_parsed_fields(lines, _REPORT_FIELDS).select(
        *passthrough, *LEADERBOARD_COLUMNS
    )


def parse_tuple_report(lines: DataFrame) -> DataFrame:
    """Replace the ``line`` column of a tuple report with the parsed leaderboard columns."""
    mean, user_id, name = (
        F.regexp_extract("line", _TUPLE_PATTERN, group) for group in (1, 2, 3)
    )
    return lines.select(
        *lines.drop("line").columns,
        parse_integer(user_id).alias("user_id"),
        name.alias("display_name"),
        parse_double(mean).alias("answer_speed"),
    )
