"""Window aggregates over groups of any size.

A window shuffles an entire group to one task, which fails for a site-wide ranking or for a user who
accounts for a third of the rows. This module range-partitions the rows into evenly sized slices
and computes the window per slice, then merges in slice totals for groups that span several slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from answerpace.functions import ColumnOrName
from answerpace.sources.scratch import materialize

_SLICE = "_slice"

Aggregate = Callable[[ColumnOrName], Column]


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


# Merge functions for partial aggregates. For an empty frame, sum is 0 and min and max are null.
_COMBINE = {F.sum: _add, F.min: F.least, F.max: F.greatest}


def _preceding_window(group: WindowSpec, order: Sequence[ColumnOrName]) -> WindowSpec:
    return group.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _following_window(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    # Spark recomputes an unbounded following frame for every row; reversing the sort is linear.
    return _preceding_window(group, [F.desc(column) for column in order])


def _whole_group_window(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return group


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a window frame within each row's group."""

    aggregate: Aggregate
    value: ColumnOrName
    frame: Callable[[WindowSpec, Sequence[str]], WindowSpec]

    def complete(self, within_slice: Column, across_slices: Column) -> Column:
        """Merge the frame's partial results over the slice's rows and over the slice totals."""
        if self.frame is _whole_group_window:
            return F.coalesce(across_slices, within_slice)
        return _COMBINE[self.aggregate](within_slice, across_slices)


def before(aggregate: Aggregate, value: ColumnOrName) -> RunningAggregate:
    """Aggregate over the preceding rows of the group."""
    return RunningAggregate(aggregate, value, _preceding_window)


def after(aggregate: Aggregate, value: ColumnOrName) -> RunningAggregate:
    """Aggregate over the following rows of the group."""
    return RunningAggregate(aggregate, value, _following_window)


def group_aggregate(aggregate: Aggregate, value: ColumnOrName) -> RunningAggregate:
    """Aggregate over the whole group."""
    return RunningAggregate(aggregate, value, _whole_group_window)


def with_running(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    /,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group ``by`` (empty for the whole table), ascending by ``order``.

    Rows that tie on ``by`` and ``order`` share a slice and have no deterministic order, so collapse
    them first.
    """
    # Range bounds are resampled on each evaluation. Materialize so both reads see the same slices.
    sliced = materialize(
        df.repartitionByRange(*by, *order).withColumn(_SLICE, F.spark_partition_id())
    )
    slice_keys = [_SLICE, *by]

    # In these windows a group has only one row per slice.
    group_window = Window.partitionBy(*by)
    slice_totals = (
        sliced.groupBy(*slice_keys)
        .agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
        )
        .select(
            F.struct(*slice_keys).alias("_piece"),
            F.count("*").over(group_window).alias("_pieces"),
            F.struct(
                *(
                    spec.aggregate(name)
                    .over(spec.frame(group_window, [_SLICE]))
                    .alias(name)
                    for name, spec in columns.items()
                )
            ).alias("_across"),
        )
    )
    # Only a slice's first and last group can span slices, so at most two rows each are broadcast.
    spanning_totals = F.broadcast(slice_totals.filter(F.col("_pieces") > 1))

    slice_window = Window.partitionBy(*slice_keys)
    partials = sliced.withColumns(
        {
            name: spec.aggregate(spec.value).over(spec.frame(slice_window, order))
            for name, spec in columns.items()
        }
    )
    return partials.join(
        spanning_totals, F.struct(*slice_keys) == F.col("_piece"), "left"
    ).select(
        *df.columns,
        *(
            spec.complete(F.col(name), F.col("_across")[name]).alias(name)
            for name, spec in columns.items()
        ),
    )
