"""Joins that stay parallel when the join key is heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.operators.rows import filter_not_null

_HOT_KEY_INVERSE_SUPPORT = 100
_MIN_HOT_KEY_ROWS = 10_000
# Number of counters in the hot-key sketch; its count error is below 0.2% of the row count.
_SKETCH_SIZE = 1000


def skewed_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``left.join(right, on, how)`` so that adaptive query execution (AQE) can split hot keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys never match.

    Spark splits a skewed join only if both sides come straight from a shuffle and no later step
    relies on the join's partitioning. Grouping by the join key directly before or after the join
    silently disables the optimization. A null-safe comparison is planned on derived keys, so this
    join shares its partitioning with neither aggregation. A small side is still auto-broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    aliased_right = filter_not_null(right, keys).withColumnsRenamed(right_aliases)
    return left.join(aliased_right, conditions, how).drop(*right_aliases.values())


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key``, including null, that account for about 1% of rows or more.

    Uses a frequent-items sketch in a single pass over the column and returns at most 100 values.
    """
    top_k = F.call_function(
        "approx_top_k", F.col(key), F.lit(_HOT_KEY_INVERSE_SUPPORT), F.lit(_SKETCH_SIZE)
    )
    candidates, row_count = df.agg(top_k, F.count("*")).first()
    return [
        value
        for value, count in candidates
        if count >= max(row_count / _HOT_KEY_INVERSE_SUPPORT, _MIN_HOT_KEY_ROWS)
    ]


def with_salt(
    df: DataFrame, is_hot: Column, num_salts: int, salt_col: str
) -> DataFrame:
    """Salt hot rows by input partition id, which spreads even identical rows and is retry-safe."""
    return df.withColumn(
        salt_col, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )


def replicate_for_salts(
    df: DataFrame, is_hot: Column, num_salts: int, salt_col: str
) -> DataFrame:
    """Replicate hot rows once per salt, so they match all rows salted by :func:`with_salt`."""
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt)))


def salted_join(
    table: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run :func:`skewed_join` on the raw rows of a stored ``table``, salting its hot keys.

    AQE measures skew in compressed bytes, so it misses hot keys made up of duplicate rows.
    Detecting these keys costs a single-column scan, whereas collapsing the duplicates first
    would cost a shuffle. ``lookup`` should have few rows per key.
    """
    hot_keys = find_hot_keys(table, key)
    if not hot_keys:
        return skewed_join(table, lookup, key, how)
    num_salts = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.col(key).isin(hot_keys)
    salted = with_salt(table, is_hot | F.isnull(key), num_salts, "_salt")
    replicated = replicate_for_salts(lookup, is_hot, num_salts, "_salt")
    return skewed_join(salted, replicated, [key, "_salt"], how).drop("_salt")
