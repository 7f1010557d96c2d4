"""Parsing and formatting of positional fields in the delimited stage and report files."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from answerpace.functions import ColumnOrName, as_column

# TAB separates the key from the value; U+0001 separates the fields within a value.
KEY_DELIMITER = "\t"
FIELD_DELIMITER = "\x01"


def split_fields(line: ColumnOrName) -> Column:
    """Split a line on either delimiter, keeping empty fields."""
    # Splitting on a single literal character lets Java skip the regex engine for each line.
    return F.split(
        F.replace(line, F.lit(KEY_DELIMITER), F.lit(FIELD_DELIMITER)), FIELD_DELIMITER
    )


def count_fields(line: ColumnOrName) -> Column:
    """Count the fields in a line, excluding trailing empty fields."""
    trimmed = F.rtrim(line, F.lit(KEY_DELIMITER + FIELD_DELIMITER))
    return F.when(trimmed == "", 0).otherwise(F.size(split_fields(trimmed)))


def field_text(value: ColumnOrName) -> Column:
    """Serialize a value as a field.

    The format has no escapes, so delimiters and line breaks become spaces and null becomes empty.
    """
    text = F.coalesce(as_column(value).cast("string"), F.lit(""))
    return F.regexp_replace(text, f"[{KEY_DELIMITER}{FIELD_DELIMITER}\r\n]", " ")


def join_fields(values: Sequence[ColumnOrName], trailing: bool = False) -> Column:
    """Join values into a delimited string; ``trailing`` appends a final delimiter."""
    fields = [field_text(value) for value in values]
    return F.concat_ws(FIELD_DELIMITER, *fields, *([F.lit("")] if trailing else []))
