"""Replay of historical data through a streaming job, for backfills and testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.sources import files
from answerpace.sources.lines import land_lines
from answerpace.sources.scratch import unique_name
from answerpace.streaming.base import StreamingJob

REPLAY_BATCHES = 3


def read_line_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream text files recursively from ``path`` into a single ``line`` column.

    ``options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger`` to limit batch size.
    """
    return (
        spark.readStream.options(**options)
        .text(path, recursiveFileLookup=True)
        .toDF("line")
    )


def replay_lines(
    job: StreamingJob, lines: DataFrame, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay ``lines`` as text files in ``line_id`` order and return the job's result."""
    rows = lines.select(F.col("line_id").alias("_arrival"), "line")
    _prepare_batches(job, rows, num_batches, land_lines)
    return _replay_batches(job, lambda path: read_line_stream(job.spark, path))


def replay_rows(
    job: StreamingJob,
    table: DataFrame,
    arrival_column: str | None = None,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a table by ``arrival_column``, or in storage order, and return the job's result."""
    arrival = (
        F.unix_micros(arrival_column)
        if arrival_column
        else F.monotonically_increasing_id()
    )
    rows = table.withColumn("_arrival", arrival)
    _prepare_batches(job, rows, num_batches, lambda df, path: df.write.parquet(path))
    reader = job.spark.readStream.schema(table.schema).option(
        "recursiveFileLookup", True
    )
    return _replay_batches(job, reader.parquet)


def _prepare_batches(
    job: StreamingJob,
    df: DataFrame,
    num_batches: int,
    write: Callable[[DataFrame, str], None],
) -> None:
    """Split ``df`` into roughly equal batches by ``_arrival``, unless the batches already exist."""
    if files.exists(job.spark, f"{job.folder}/deliveries"):
        return
    probabilities = [index / num_batches for index in range(1, num_batches)]
    bounds = df.approxQuantile("_arrival", probabilities, 0.1 / num_batches)
    batch_index = sum(
        (F.when(F.col("_arrival") > b, 1).otherwise(0) for b in bounds), F.lit(0)
    )
    staging_dir = f"{job.folder}/{unique_name('draft')}"
    for index in range(len(bounds) + 1):
        write(
            df.filter(batch_index == index).drop("_arrival"),
            f"{staging_dir}/{index:06d}",
        )
    files.move(job.spark, staging_dir, f"{job.folder}/deliveries")


def _replay_batches(
    job: StreamingJob, read_stream: Callable[[str], DataFrame]
) -> DataFrame:
    """Move each batch to the landing folder in turn, running the job from its checkpoint."""
    spark = job.spark
    pending_dir = f"{job.folder}/deliveries"
    landing_dir = f"{job.folder}/landing"
    if files.list_names(spark, landing_dir):
        job.run(read_stream(landing_dir))
    files.make_folder(spark, landing_dir)
    for name in files.list_names(spark, pending_dir):
        files.move(spark, f"{pending_dir}/{name}", f"{landing_dir}/{name}")
        job.run(read_stream(landing_dir))
    return job.read()
