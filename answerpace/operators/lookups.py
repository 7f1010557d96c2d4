"""Key lookups that use predicate pushdown to skip irrelevant parts of a stored table."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.operators.joins import skewed_join

_BLOCK_BITS = 12
_MAX_BLOCKS = 10_000
_MAX_RANGES = 64


class KeyRanges:
    """A small set of ranges covering all values of an integer column, for predicate pushdown.

    If the data is sorted by the key, Parquet skips files, row groups and pages outside the ranges.
    Keys too scattered to collect fall back to an open-ended range, which prunes less but never
    drops a match.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        blocks_df = (
            keys_df.select(F.shiftright(key, _BLOCK_BITS).alias("block"))
            .dropna()
            .distinct()
        )
        blocks = [block for (block,) in blocks_df.orderBy("block").take(_MAX_BLOCKS)]
        gaps = sorted(
            (high - low, low, high) for low, high in pairwise(blocks) if high > low + 1
        )
        widest_gap_bounds = (
            bound for _, *bounds in gaps[1 - _MAX_RANGES :] for bound in bounds
        )
        bounds = sorted([*blocks[:1], *widest_gap_bounds, *blocks[-1:]])
        if len(blocks) == _MAX_BLOCKS:
            bounds[-1] = (1 << 63 - _BLOCK_BITS) - 1
        self._ranges = [
            (low << _BLOCK_BITS, (high + 1 << _BLOCK_BITS) - 1)
            for low, high in zip(bounds[::2], bounds[1::2])
        ]

    def cover(self, column: str) -> Column:
        """Return a predicate on ``column`` that matches all keys, with possible false positives."""
        return reduce(
            or_,
            (F.col(column).between(*bounds) for bounds in self._ranges),
            F.lit(False),
        )


def lookup_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the ``table`` rows whose ``key`` is in ``keys_df``. Both should be materialized."""
    candidates = table.filter(KeyRanges(keys_df, key).cover(key))
    return skewed_join(candidates, keys_df.select(key).distinct(), key, "left_semi")
