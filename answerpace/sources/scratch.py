"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from answerpace.session import session_settings
from answerpace.sources import files

# Maximum concurrent output files per task. They share the memory budget of one Parquet row group.
_MAX_OPEN_FILES = 4
_ROW_GROUP_BYTES = 128 << 20


def unique_name(prefix: str) -> str:
    """Generate a unique directory or table name with the given prefix."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


# Scratch subdirectory of the shared directory, for this process or the active own_scratch block.
_run_folder = ContextVar("own_folder", default=unique_name("answerpace"))


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="answerpace-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory."""
    return f"{shared_folder(spark)}/{_run_folder.get()}/{unique_name(prefix)}"


def job_folder(spark: SparkSession, folder: str | None) -> str:
    """Return a job's output directory: ``folder``, which must not exist, or a scratch path."""
    if folder is None:
        return scratch_path(spark, "job")
    files.require_absent(spark, folder)
    return folder


def resumable_folder(spark: SparkSession, folder: str | None) -> str:
    """Like :func:`job_folder`, but allow an existing ``folder`` so that the job can resume."""
    return scratch_path(spark, "job") if folder is None else folder


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back.

    ``partition_by`` names a low-cardinality column. Each task keeps one file open per partition
    value to avoid sorting its rows.
    """
    _write(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write(df: DataFrame, path: str, partition_by: str | None) -> None:
    if partition_by is None:
        df.write.parquet(path)
        return
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES // _MAX_OPEN_FILES)
    # Spark falls back to sorting as soon as a task reaches this limit.
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES + 1)}
    with session_settings(df.sparkSession, settings):
        writer.parquet(path, partitionBy=partition_by)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage to compute it once and truncate its lineage.

    Parquet is preferred over ``checkpoint()`` because it supports column pruning and gives the
    planner accurate size statistics. A checkpoint inherits an estimate that grows with each join.
    """
    return write_parquet(df, scratch_path(df.sparkSession, "table"), partition_by)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return named aggregate metrics for the whole table."""
    return IterationStateTable(df.sparkSession).replace_measured(df, **metrics)


class IterationStateTable:
    """Scratch storage that retains only the latest state of an iterative computation.

    Each state is written to a new directory under ``folder``, which defaults to a scratch path.
    See :func:`write_parquet` for ``partition_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._folder = folder or scratch_path(spark, "rolling")
        self._partition_by = partition_by
        self._own_path: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new state before deleting the previous state, which it may read."""
        path = f"{self._folder}/{unique_name('state')}"
        _write(df, path, self._partition_by)
        if self._own_path:
            _remove(self._spark, self._own_path)
        self._own_path = path
        return self._spark.read.schema(df.schema).parquet(path)

    def move_partition(self, partition_value: str, target: str) -> None:
        """Move a partition of the latest state to a new ``target`` path on the same file system."""
        partition_path = f"{self._own_path}/{self._partition_by}={partition_value}"
        # Spark does not create a directory for an empty partition.
        files.make_folder(self._spark, partition_path)
        files.move(self._spark, partition_path, target)

    def replace_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`replace`, but also return named aggregate metrics for the whole table."""
        state = self.replace(df)
        agg_exprs = (metric.alias(name) for name, metric in metrics.items())
        return state, state.agg(*agg_exprs).first().asDict()


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Use an isolated scratch directory that is deleted on exit. Save results before exiting."""
    root = shared_folder(spark)
    name = unique_name("answerpace")
    token = _run_folder.set(name)
    try:
        yield
    finally:
        _run_folder.reset(token)
        _remove(spark, f"{root}/{name}")


def _remove(spark: SparkSession, scratch_dir: str) -> None:
    file_system, hadoop_path = files.resolve_path(spark, scratch_dir)
    file_system.delete(hadoop_path, True)
