"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from answerpace.llm.arrays import lengths_to_offsets
from answerpace.session import session_settings
from answerpace.sources import files
from answerpace.sources.scratch import (
    own_scratch,
    scratch_path,
    shared_folder,
    unique_name,
    write_parquet,
)

# Result columns in schema order: Arrow arrays, NumPy arrays or lists.
Columns = Sequence

# Bytes of text per slice, small enough for the derived arrays to fit in the CPU cache.
SLICE_SIZE = 1 << 19
_ROW_OVERHEAD = 64

_contexts_with_library = WeakSet()
_step_caches = []


def cached_for_step(build: Callable) -> Callable:
    """Cache the last result of ``build`` on each worker until it runs a task from another step.

    A step is one call to a mapping function in this module. Python workers live as long as their
    executor, so a plain cache would hold its memory through all later steps of the application.
    """
    _step_caches.append(lru_cache(maxsize=1)(build))
    return _step_caches[-1]


@lru_cache(maxsize=1)
def _switch_step(step: str) -> None:
    """Clear this worker's step caches and release unused memory whenever ``step`` changes."""
    if populated_caches := [
        cache for cache in _step_caches if cache.cache_info().currsize
    ]:
        for cache in populated_caches:
            cache.cache_clear()
        gc.collect()
    pa.default_memory_pool().release_unused()


def _wrap_as_step(func: Callable) -> Callable:
    step = unique_name("step")

    def wrapper(data):
        _switch_step(step)
        return func(data)

    return wrapper


def _ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors via the shared folder, once per application."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(package, resources.files(package))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = files.to_absolute_uri(
        spark, f"{shared_folder(spark)}/{unique_name(package)}.zip"
    )
    file_system, hadoop_path = files.resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    stream.write(buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def _batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(dtype)
                if isinstance(column, pa.Array)
                else pa.array(column, dtype)
            )
            for column, dtype in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def iter_slices(
    batch: pa.RecordBatch, sized_by: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``size`` bytes or items in ``sized_by``, or a single oversized row."""
    column = batch[sized_by]
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(
        length_func(column).fill_null(0).to_numpy() + _ROW_OVERHEAD
    )
    start = 0
    while start < batch.num_rows:
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + size, "right") - 1
        )
        yield batch.slice(start, end - start)
        start = end


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns instead of record batches."""
    build_batch = _batch_builder(df.sparkSession, schema)
    run_step = _wrap_as_step(func)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, run_step(batches))
        # Arrow's pool retains freed memory; release it so that NumPy and other workers can use it.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` (see :func:`iter_slices`)."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(func, iter_slices(batch, sized_by, size))

    return map_partitions(df, process_slices, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must bound the group size."""
    build_batch = _batch_builder(df.sparkSession, schema)
    run_step = _wrap_as_step(func)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [build_batch(run_step(pa.concat_batches(group.to_batches())))]
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def struct_from_slices(
    spark: SparkSession,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **inputs: Column,
) -> Column:
    """Like :func:`map_slices`, but return a struct column. ``inputs`` must include ``text``."""
    build_batch = _batch_builder(spark, schema)
    run_step = _wrap_as_step(func)
    names = list(inputs)

    def evaluate(*columns: pa.Array) -> pa.Array:
        batches = iter_slices(
            pa.record_batch(list(columns), names=names), "text", SLICE_SIZE
        )
        return pa.concat_arrays(
            [build_batch(run_step(batch)).to_struct_array() for batch in batches]
        )

    # Mark the UDF nondeterministic, or the optimizer would rerun it for every filter on its fields.
    return F.arrow_udf(evaluate, schema).asNondeterministic()(*inputs.values())


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables and shuffle files."""
    path = scratch_path(spark, "result")
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with own_scratch(spark), session_settings(spark, cleanup_conf):
        return write_parquet(compute(), path)
