"""Helpers for reading corpus tables and for identifying and deduplicating documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DOC_KEY_SCHEMA = "doc struct<doc_id: bigint, text_hash: bigint>"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a newly read table if it has too few input splits to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def doc_key() -> Column:
    """Build a compact key for joining results back to their text, despite null or duplicate ids."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc"
    )


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def deduplicate_by_key(df: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Keep the first :func:`row_struct` per key, breaking ties in ``order_by`` by row content.

    Spark keeps only the first row per key in each task before the shuffle, which avoids key skew.
    """
    tiebreakers = F.col("row").dropFields("text").cast("string"), F.xxhash64("row.text")
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*order_by, *tiebreakers)
    )
    return df.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")
