"""Ranking and row numbering without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerpace.functions import ColumnOrName
from answerpace.operators.joins import skewed_join
from answerpace.operators.running import after, before, group_aggregate, with_running
from answerpace.sources.scratch import materialize


def with_position(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``position``, the one-based row number within each group. ``order`` must have no ties."""
    zero_based = with_running(df, by, order, position=before(F.sum, F.lit(1)))
    return zero_based.withColumn("position", F.col("position") + 1)


def with_rank_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rank each row's non-null ``value`` within its group; tied rows share a rank.

    Adds ``rank`` (1 plus the number of lower values), ``higher_count``, ``group_size`` and
    ``next_lower`` (the greatest lower value, if any).
    """
    rows = materialize(df)
    rank_stats = with_running(
        rows.groupBy(*by, value).agg(F.count("*").alias("tied")),
        by,
        [value],
        rank=before(F.sum, "tied"),
        higher_count=after(F.sum, "tied"),
        group_size=group_aggregate(F.sum, "tied"),
        next_lower=before(F.max, value),
    )
    one_based = rank_stats.withColumn("rank", F.col("rank") + 1).drop("tied")
    return skewed_join(rows, one_based, [*by, value])


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Keep each group's first ``limit`` rows and number them in ``position``.

    Spark applies the limit within each task before the shuffle, so even a large group shuffles at
    most ``limit`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
