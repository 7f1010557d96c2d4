"""Keyed text files in the format ``key TAB field ^A field ...``, parsed by field position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from answerpace.functions import prevent_filter_pushdown
from answerpace.functions.conversion import parse_as
from answerpace.functions.fields import (
    KEY_DELIMITER,
    field_text,
    join_fields,
    split_fields,
)
from answerpace.operators.rows import expand_without_shuffle
from answerpace.sources.lines import scan_lines, write_lines

# Schema of a pair file: one question with its accepted answer per line.
PAIR_FIELDS = (
    "answer_id bigint, asked_at timestamp, answered_at timestamp, user_id bigint"
)
# Schema of a mean latency file: one user per line.
MEAN_FIELDS = "user_id bigint, display_name string, answer_speed double"


def with_parsed_fields(lines: DataFrame, schema: str) -> DataFrame:
    """Add the leading fields of ``line`` as typed columns; missing or invalid fields are null."""
    typed_columns = [
        parse_as(F.get("fields", position), field)
        for position, field in enumerate(StructType.fromDDL(schema))
    ]
    tokenized = lines.withColumn("fields", split_fields("line"))
    parsed = tokenized.withColumn(
        "typed", prevent_filter_pushdown(F.struct(*typed_columns))
    )
    return parsed.select(*lines.columns, "typed.*")


def scan_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read delimited files into a DataFrame with the given DDL schema, one row per line."""
    return with_parsed_fields(scan_lines(spark, path), schema).drop("line")


def sink_keyed_text(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    path: str,
    parts: int,
    trailing: bool = False,
) -> None:
    """Write at most ``parts`` files, hash-partitioned so that all lines for a key share a file.

    Collapsed duplicates are shuffled as a single row, then expanded to one line per copy.
    """
    line = F.concat(
        field_text(key), F.lit(KEY_DELIMITER), join_fields(fields, trailing)
    )
    write_lines(expand_without_shuffle(df.repartition(parts, key)), line, path)
