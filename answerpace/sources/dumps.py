"""XML dumps with one record per line.

Dumps are read as text and parsed line by line. Unlike Spark's XML file reader, this splits a large
file across tasks and prevents a malformed line from corrupting adjacent records.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from answerpace.functions import prevent_filter_pushdown
from answerpace.functions.conversion import parse_as
from answerpace.functions.records import (
    attribute,
    format_record,
    is_wrapper_line,
    parse_xml_attributes,
)
from answerpace.sources.lines import scan_lines, write_lines
from answerpace.sources.quarantine import MALFORMED, quarantine
from answerpace.sources.scratch import materialize

# XML attributes required by the leaderboard.
POST_ATTRIBUTES = (
    "Id",
    "PostTypeId",
    "AcceptedAnswerId",
    "CreationDate",
    "OwnerUserId",
)
USER_ATTRIBUTES = ("Id", "DisplayName")


def attribute_name(column: str) -> str:
    """Convert a column name to its XML attribute name, e.g. ``post_type_id`` to ``PostTypeId``."""
    return column.title().replace("_", "")


def attribute_names(schema: str) -> list[str]:
    """Return the XML attribute names for the columns of a DDL schema."""
    return [attribute_name(column) for column in StructType.fromDDL(schema).names]


def parse_lines(lines: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Add ``attributes``, ``is_record``, ``is_malformed`` and each named attribute as a string."""
    is_record = F.col("attributes").isNotNull()
    return lines.withColumn(
        "attributes", prevent_filter_pushdown(parse_xml_attributes("line"))
    ).withColumns(
        {
            "is_record": is_record,
            "is_malformed": ~is_record & ~is_wrapper_line("line"),
            **{name: attribute("attributes", name) for name in attributes},
        }
    )


def parse_records(lines: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Extract the given attributes from each record as strings, skipping non-record lines."""
    return parse_lines(lines, attributes).filter("is_record").select(*attributes)


def typed_columns(schema: str) -> list[Column]:
    """Build expressions that parse each DDL schema field from its attribute; null if invalid."""
    return [
        parse_as(attribute_name(field.name), field)
        for field in StructType.fromDDL(schema)
    ]


def parse_typed_records(lines: DataFrame, schema: str) -> DataFrame:
    """Parse the records in ``lines`` into a DataFrame with the given DDL schema."""
    return parse_records(lines, attribute_names(schema)).select(*typed_columns(schema))


def scan_xml_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the dump files under ``path`` into a DataFrame with the given DDL schema."""
    return parse_typed_records(scan_lines(spark, path), schema)


@dataclass(frozen=True)
class ParsedDump:
    """A parsed and materialized dump.

    Attributes:
        records: All parsed records.
        extract: The records matching the extract filter, or all records if there is no filter.
        rejects: Rejected lines, keyed by validation check name.
    """

    records: DataFrame
    extract: DataFrame
    rejects: Mapping[str, DataFrame]


def parse_dump(
    lines: DataFrame,
    attributes: Sequence[str],
    columns: Sequence[Column],
    checks: Mapping[str, Column | None],
    extract_filter: Column | None = None,
) -> ParsedDump:
    """Parse a dump once and materialize the result for reuse across checks and readers.

    The same pass writes the rejects and the extract to separate partitions, so they can be read
    without scanning all records.

    Args:
        lines: Input with a ``line`` column; other columns, such as line position, pass through.
        attributes: The XML attributes referenced by ``columns`` and ``checks``.
        columns: The columns to select from each record.
        checks: Maps each check name to an expression giving the rejection reason, or null for a
            valid record. Every check also rejects malformed lines.
        extract_filter: A predicate on ``columns`` that selects a small, frequently read subset.
    """
    passthrough = [column for column in lines.columns if column != "line"]
    reasons = {
        f"reason_{check}": F.when(F.col("is_malformed"), MALFORMED).when(
            F.col("is_record"), reason
        )
        for check, reason in checks.items()
    }
    is_record = F.col("is_record")
    is_rejected = F.coalesce(*reasons).isNotNull()
    partition_values = [F.when(is_record, "records"), F.when(is_rejected, "rejects")]
    if extract_filter is not None:
        partition_values.append(F.when(is_record & extract_filter, "extract"))
    parsed = materialize(
        parse_lines(lines, attributes)
        .withColumns(reasons)
        .withColumn("line", F.when(is_rejected, F.col("line")))
        .select(*passthrough, *columns, "is_record", *reasons, "line")
        .withColumn("part", F.explode(F.array(*partition_values)))
        .filter(F.isnotnull("part"))
        .drop("is_record"),
        partition_by="part",
    )
    records, extract = (
        parsed.filter(F.col("part") == partition).drop(*reasons, "line", "part")
        for partition in ("records", "extract")
    )
    rejected = parsed.filter(F.col("part") == "rejects")
    rejects = {
        check: rejected.filter(F.isnotnull(reason)).select(
            *passthrough, F.col(reason).alias("reason"), "line"
        )
        for check, reason in zip(checks, reasons)
    }
    return ParsedDump(records, records if extract_filter is None else extract, rejects)


def validate_dump(
    dump: ParsedDump, check: str, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Quarantine the lines rejected by a check and return all records in the dump.

    Args:
        dump: A result of :func:`parse_dump`.
        check: The name of a check passed to :func:`parse_dump`. Records that fail it are still
            returned, because their other attributes may be usable.
        quarantine_path: Output path for malformed lines and invalid records, with their reason.
        strict: Raise an error if any record fails the check.
    """
    quarantine(dump.rejects[check], quarantine_path, strict)
    return dump.records


def write_dump(df: DataFrame, path: str) -> None:
    """Write each row as an XML record with one attribute per column."""
    write_lines(
        df,
        format_record({attribute_name(column): column for column in df.columns}),
        path,
    )
