"""Validation and conversion of raw id, number and tag strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from answerpace.functions import ColumnOrName, as_column

# A cast alone would also accept padding such as ' 7 '.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_TAG_PATTERN = r"<([^<>]+)>"


def is_blank(text: ColumnOrName) -> Column:
    """Check for a null, empty or whitespace-only string. Non-breaking spaces are not whitespace."""
    text = as_column(text)
    return text.isNull() | ~text.rlike(r"\P{javaWhitespace}")


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if invalid or out of range."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def is_valid_long(text: ColumnOrName) -> Column:
    """Check whether a string is a valid 64-bit integer; never null."""
    return parse_integer(text).isNotNull()


def is_malformed_id(text: ColumnOrName) -> Column:
    """Check for a non-blank id that is not a valid integer, a worse error than a missing id."""
    return ~is_blank(text) & ~is_valid_long(text)


def parse_long_or_default(text: ColumnOrName, default: int = 0) -> Column:
    """Parse a 64-bit integer, falling back to ``default`` if invalid."""
    return F.coalesce(parse_integer(text), F.lit(default).cast("bigint"))


def parse_long_strict(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, or fail the job with an error that includes the invalid value."""
    error_message = F.format_string("not a 64-bit integer: '%s'", text)
    return F.coalesce(parse_integer(text), F.raise_error(error_message))


def format_double(value: ColumnOrName) -> Column:
    """Format a double with round-trip precision, e.g. ``5.0`` or ``1.0E7``."""
    return as_column(value).cast("double").cast("string")


def parse_double(text: ColumnOrName) -> Column:
    """Parse the output of :func:`format_double`; null if non-numeric."""
    return as_column(text).try_cast("double")


def question_tags(tags: ColumnOrName) -> Column:
    """Parse ``<a><B><a>`` into distinct lowercase tags, in order; empty if there are none."""
    matches = F.regexp_extract_all(
        F.lower(F.coalesce(tags, F.lit(""))), F.lit(_TAG_PATTERN)
    )
    return F.array_distinct(matches)


def question_topic(tags: ColumnOrName) -> Column:
    """Return the first tag in lowercase; empty for an untagged question."""
    return F.lower(F.regexp_extract(F.coalesce(tags, F.lit("")), _TAG_PATTERN, 1))
