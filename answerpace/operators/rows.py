"""General row operators: filters, projections, unions and deduplication."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerpace.functions import ColumnOrName, as_column
from answerpace.functions.text import is_blank, is_valid_long

# Column holding the number of identical rows that a collapsed row represents.
COPIES = "copies"

_COPIES_PER_RUN = 1 << 16


def filter_post_type(posts: DataFrame, post_type: int) -> DataFrame:
    """Keep posts of the given type."""
    return posts.filter(F.col("post_type_id") == post_type)


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all ``columns`` are non-null."""
    return df.filter(reduce(and_, (F.col(column).isNotNull() for column in columns)))


def filter_not_blank(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all ``columns`` contain non-whitespace characters."""
    return df.filter(reduce(and_, (~is_blank(column) for column in columns)))


def filter_valid_long(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` parses as a 64-bit integer."""
    return df.filter(is_valid_long(column))


def filter_sentinel(df: DataFrame, column: str, sentinel: int = 0) -> DataFrame:
    """Keep rows where ``column`` is neither null nor the ``sentinel`` value."""
    return df.filter(F.col(column) != sentinel)


def project_fields(df: DataFrame, /, **fields: ColumnOrName) -> DataFrame:
    """Select, compute, rename and reorder columns: ``project_fields(df, user_id="id")``."""
    return df.select(*(as_column(value).alias(name) for name, value in fields.items()))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(
    dfs: Mapping[str, DataFrame], tag_column: str = "record_type"
) -> DataFrame:
    """Union DataFrames, prepending a ``tag_column`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(tag).alias(tag_column), "*") for tag, df in dfs.items()
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keep the row with the highest ``version`` per key. Rows that tie must be identical.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    values = (
        F.max_by(column, version).alias(column) for column in df.drop(*keys).columns
    )
    return df.groupBy(*keys).agg(*values).select(*df.columns)


def row_weight(df: DataFrame) -> Column:
    """Return each row's weight: :data:`COPIES` if ``df`` has that column, otherwise 1."""
    return F.col(COPIES) if COPIES in df.columns else F.lit(1)


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in :data:`COPIES`."""
    return df.groupBy(*df.drop(COPIES).columns).agg(F.sum(row_weight(df)).alias(COPIES))


def _split_into_runs(df: DataFrame) -> DataFrame:
    run_starts = F.sequence(F.lit(1), F.col(COPIES), F.lit(_COPIES_PER_RUN))
    return df.withColumn("run_start", F.explode(run_starts))


def _explode_runs(runs: DataFrame) -> DataFrame:
    run_end = F.least(F.col(COPIES), F.col("run_start") + (_COPIES_PER_RUN - 1))
    numbered = runs.withColumn("copy", F.explode(F.sequence("run_start", run_end)))
    return numbered.drop(COPIES, "run_start")


def expand_with_copy_number(df: DataFrame) -> DataFrame:
    """Expand each collapsed row into its duplicates, numbered from 1 in ``copy``.

    Rows with many copies are first split into runs and repartitioned; other rows are not shuffled.
    """
    is_large = F.col(COPIES) > _COPIES_PER_RUN
    runs = _split_into_runs(df.filter(is_large)).repartition(
        *df.drop(COPIES).columns, "run_start"
    )
    return _explode_runs(
        df.filter(~is_large).withColumn("run_start", F.lit(1)).union(runs)
    )


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Restore the rows removed by :func:`collapse_duplicates`."""
    return expand_with_copy_number(df).drop("copy")


def expand_without_shuffle(df: DataFrame) -> DataFrame:
    """Expand rows in one pass, for a writer that needs every copy anyway; no-op if uncollapsed."""
    return (
        _explode_runs(_split_into_runs(df)).drop("copy") if COPIES in df.columns else df
    )


def fill_gaps(series: DataFrame, index: str, start: int | None = None) -> DataFrame:
    """Add zero-filled rows for integers missing from ``index``, beginning at ``start`` if given.

    The series is sorted in a single task, so use this only for series whose length does not grow
    with data volume, such as buckets or days.
    """
    first = F.col(index) if start is None else F.lit(start)
    gap_start = F.coalesce(F.lag(index).over(Window.orderBy(index)) + 1, first)
    expanded = series.withColumn("_gap_start", gap_start).withColumn(
        "_index", F.explode(F.sequence("_gap_start", index))
    )
    in_input = F.col("_index") == F.col(index)
    values = (
        F.when(in_input, F.col(c)).otherwise(0).alias(c)
        for c in series.drop(index).columns
    )
    return expanded.select(F.col("_index").alias(index), *values)


def find_hot_keys(df: DataFrame, key: str, one_in: int) -> DataFrame:
    """Return each ``key`` found in at least ``1 / one_in`` of the rows, with its ``count``.

    Rows with a null key are ignored, and at most ``one_in`` keys qualify. Counts are exact, and
    map-side aggregation means that a hot key shuffles only one row per task.
    """
    counts = filter_not_null(df, [key]).groupBy(key).count()
    return counts.filter(F.col("count") * one_in >= counts.agg(F.sum("count")).scalar())
