"""Read and write text files as DataFrames with one row per line."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerpace.functions import ColumnOrName, as_column
from answerpace.sources import files
from answerpace.sources.scratch import materialize, scratch_path
from answerpace.sources.tables import read_table

# Spark's text reader strips the byte-order mark (BOM) only at the start of a file.
_BYTE_ORDER_MARK = "\ufeff"


def _line_with_bom(condition: Column) -> Column:
    return F.concat(F.when(condition, _BYTE_ORDER_MARK).otherwise(""), "line").alias(
        "line"
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as ``(line)``. Large files are split across tasks."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def scan_numbered_lines(
    spark: SparkSession, path: str, keep_marks: bool = False
) -> DataFrame:
    """Read text as ``(line_id, file_name, line)``, numbered from 1 across the files in name order.

    Each task numbers its own lines. Split offsets are computed by sorting one row per file split,
    so the text itself is never sorted. With ``keep_marks``, a BOM at the start of a file is
    preserved in its first line.
    """
    split_keys = ["file_path", "file_block_start"]
    text_df = spark.read.text(path)
    files_with_bom = [
        file.rpartition("/")[2]
        for file in (text_df.inputFiles() if keep_marks else ())
        if files.starts_with(spark, unquote(file), _BYTE_ORDER_MARK.encode())
    ]
    lines = materialize(
        text_df.select(
            *(f"_metadata.{field}" for field in [*split_keys, "file_name"]),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    cumulative_window = Window.orderBy(*split_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("size"), F.max("serial").alias("last_serial"))
        .withColumn(
            "shift", F.sum("size").over(cumulative_window) - F.col("last_serial")
        )
    )
    is_first_line = F.expr("file_block_start = 0 AND serial + size = last_serial + 1")
    return lines.join(split_offsets, split_keys).select(
        (F.col("serial") + F.col("shift")).alias("line_id"),
        "file_name",
        _line_with_bom(is_first_line & F.col("file_name").isin(files_with_bom)),
    )


def write_lines(df: DataFrame, line: ColumnOrName, path: str) -> None:
    """Write one uncompressed UTF-8 file per partition to a new directory."""
    df.select(as_column(line).alias("line")).write.text(path, compression="none")


def land_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column so that every line round-trips, regardless of partitioning.

    If a file's first line starts with a BOM, an extra BOM is prepended for the reader to strip.
    """
    # The lower 33 bits hold the row index within the partition.
    numbered = lines.select(
        "line", (F.monotonically_increasing_id() % (1 << 33)).alias("row")
    )
    needs_extra_bom = (F.col("row") == 0) & F.col("line").startswith(_BYTE_ORDER_MARK)
    write_lines(numbered, _line_with_bom(needs_extra_bom), path)


def restore_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Export a table of archived lines to text files and return the output directory."""
    output_dir = scratch_path(spark, table)
    land_lines(read_table(spark, data_dir, table), output_dir)
    return output_dir
