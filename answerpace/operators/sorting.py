"""Global sorts that produce a sorted table, sorted range partitions or one sorted partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from answerpace.operators.rows import union_all
from answerpace.sources import files
from answerpace.sources.scratch import scratch_path


def sort_global(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ascending across as many partitions as the data needs."""
    return df.orderBy(*order)


def sort_into_ranges(
    df: DataFrame, order: Sequence[str], num_partitions: int
) -> DataFrame:
    """Sort globally into at most ``num_partitions`` range partitions of similar size."""
    return df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)


def sort_single_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort into one partition, for a report that has to be a single file.

    Ranges are sorted and written in parallel; the final partition only reads them back in order.
    Use :func:`sort_into_ranges` unless the output must be a single file.
    """
    spark = df.sparkSession
    folder = scratch_path(spark, "ranges")
    reader = spark.read.schema(df.schema)
    sort_global(df, order).write.option("maxRecordsPerFile", 0).parquet(folder)
    part_files = [
        name for name in files.list_names(spark, folder) if name.startswith("part-")
    ]
    return union_all(
        reader.parquet(f"{folder}/{name}") for name in part_files
    ).coalesce(1)
