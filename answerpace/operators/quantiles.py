"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` holds all values of a group in one task's memory. Instead,
:func:`sorted_runs` run-length encodes each sorted group, recording the positions that each distinct
value occupies. The other functions here are ordinary aggregates over those runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.operators.rows import COPIES, row_weight
from answerpace.operators.running import (
    RunningAggregate,
    before,
    group_aggregate,
    with_running,
)

GROUP_SIZE = "group_size"
_RUN_START = "run_start"


def sorted_runs(
    df: DataFrame, by: Sequence[str], value: str, **extra: RunningAggregate
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its ``copies``, offset and group size.

    ``extra`` running aggregates are computed in the same pass.
    """
    runs = df.groupBy(*by, value).agg(F.sum(row_weight(df)).alias(COPIES))
    position_aggs = {
        _RUN_START: before(F.sum, COPIES),
        GROUP_SIZE: group_aggregate(F.sum, COPIES),
    }
    return with_running(runs, by, [value], **position_aggs, **extra)


def _percent_of(count: Column, percent: int) -> Column:
    """Compute ``floor(count * percent / 100)`` using integer arithmetic."""
    return F.call_function("div", count * percent, F.lit(100))


def _value_at(value: str, position: Column) -> Column:
    """Return the value at a zero-based position in the sorted group."""
    in_run = position.between(F.col(_RUN_START), F.col(_RUN_START) + F.col(COPIES) - 1)
    return F.max(F.when(in_run, F.col(value)))


def interpolated_percentile(value: str, percent: int) -> Column:
    """Compute a percentile by linear interpolation between the two adjacent values."""
    last = F.col(GROUP_SIZE) - 1
    position = _percent_of(last, percent)
    low = _value_at(value, position)
    high = _value_at(value, F.least(position + 1, last))
    return low + (high - low) * (F.max(last * percent - position * 100) / 100)


def nearest_rank_percentile(value: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of the group at or below it."""
    size = F.col(GROUP_SIZE)
    return _value_at(value, size - _percent_of(size, 100 - percent) - 1)


def trimmed_mean(value: str, percent: int) -> Column:
    """Average integer values after trimming ``percent`` percent (rounded down) from each tail."""
    size, start = F.col(GROUP_SIZE), F.col(_RUN_START)
    trim = _percent_of(size, percent)
    weight = F.greatest(
        F.least(start + F.col(COPIES), size - trim) - F.greatest(start, trim), F.lit(0)
    )
    return F.sum(F.col(value).cast("decimal(18,0)") * weight).cast("double") / F.sum(
        weight
    )


def sample_stddev(value: str, group_total: str) -> Column:
    """Compute the sample standard deviation, given the group's sum column; null for one value."""
    deviation = F.col(value) - F.col(group_total).cast("double") / F.col(GROUP_SIZE)
    return F.sqrt(
        F.try_divide(F.sum(deviation * deviation * F.col(COPIES)), F.sum(COPIES) - 1)
    )
