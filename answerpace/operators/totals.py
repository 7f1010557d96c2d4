"""Counts, latency sums and mean latencies of question-answer pairs.

Latencies are summed as integer milliseconds and divided once at the end, so a mean does not depend
on row order or partitioning, and totals from different sources can be merged exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.functions import ColumnOrName, as_column
from answerpace.functions.dates import SECOND_MS
from answerpace.operators.rows import row_weight


def weighted_latency(
    pairs: DataFrame, latency_ms: ColumnOrName = "latency_ms"
) -> Column:
    """Return latency times row weight, or the total of pre-aggregated pairs, as a decimal.

    A 64-bit sum would overflow at six million pairs whose question date is read as 1970.
    """
    if "total_latency_ms" in pairs.columns:
        return F.col("total_latency_ms")
    return as_column(latency_ms).cast("decimal(18,0)") * row_weight(pairs).cast(
        "decimal(18,0)"
    )


def count_where(pairs: DataFrame, condition: Column) -> Column:
    """Return an aggregate counting pairs that match ``condition``, including collapsed copies."""
    return F.sum(F.when(condition, row_weight(pairs)).otherwise(0))


def log_seconds(latency_ms: ColumnOrName = "latency_ms") -> Column:
    """Return the natural logarithm of the latency in seconds."""
    return F.log(as_column(latency_ms) / SECOND_MS)


def mean_seconds(total_ms: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the unrounded mean in seconds, or null if the count is 0."""
    return F.try_divide(as_column(total_ms).cast("double"), count) / SECOND_MS


def mean_latency_where(pairs: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate for the mean latency in seconds, optionally filtered by ``condition``."""
    condition = F.lit(True) if condition is None else condition
    total = F.sum(F.when(condition, weighted_latency(pairs)))
    return mean_seconds(total, count_where(pairs, condition))


def agg_count_sum(
    pairs: DataFrame, by: Sequence[ColumnOrName] = ("user_id",)
) -> DataFrame:
    """Compute the count and total latency per group of raw, collapsed or pre-aggregated pairs."""
    return pairs.groupBy(*by).agg(
        F.sum(row_weight(pairs)).alias("answer_count"),
        F.sum(weighted_latency(pairs)).alias("total_latency_ms"),
    )


def merge_totals(
    totals: DataFrame, by: Sequence[ColumnOrName] = ("user_id",)
) -> DataFrame:
    """Merge partial aggregates from :func:`agg_count_sum`."""
    return totals.groupBy(*by).agg(
        F.sum("answer_count").alias("answer_count"),
        F.sum("total_latency_ms").alias("total_latency_ms"),
    )


def agg_finalize_mean(totals: DataFrame) -> DataFrame:
    """Add ``answer_speed``, the mean latency in seconds, computed from the counts and sums."""
    return totals.withColumn(
        "answer_speed", mean_seconds("total_latency_ms", "answer_count")
    )


def with_integer_total(totals: DataFrame) -> DataFrame:
    """Cast ``total_latency_ms`` to a 64-bit integer. Use only after the final aggregation."""
    return totals.withColumn(
        "total_latency_ms", F.col("total_latency_ms").cast("bigint")
    )


def speeds(pairs: DataFrame, by: Sequence[ColumnOrName] = ("user_id",)) -> DataFrame:
    """Compute ``answer_count`` and ``answer_speed`` per group."""
    return agg_finalize_mean(agg_count_sum(pairs, by)).drop("total_latency_ms")


def agg_mean_by_user(named_pairs: DataFrame) -> DataFrame:
    """Compute the mean latency per user id and name, for pairs that include ``display_name``."""
    return speeds(named_pairs, ["user_id", "display_name"]).drop("answer_count")
