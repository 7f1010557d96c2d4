"""As-of join: point-in-time lookup of the latest record for a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.operators.rows import union_all
from answerpace.operators.running import before, with_running


def asof_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    fact_time_col: str,
    history_order_cols: Sequence[str],
) -> DataFrame:
    """Join each fact to the latest ``history`` row for its key at or before ``fact_time_col``.

    ``history_order_cols`` starts with the history's time column; further columns break ties.
    Unmatched facts get nulls. Both tables are unioned into one timeline, so the cost is a sort
    rather than a per-key cross product of facts and history.
    """
    value_cols = [
        column for column in history.columns if column not in (key, *history_order_cols)
    ]
    entries = history.select(
        key,
        F.col(history_order_cols[0]).alias(fact_time_col),
        F.lit(False).alias("_is_fact"),
        F.struct(*history_order_cols, *value_cols).alias("_entry"),
    )
    latest_entries = entries.groupBy(key, fact_time_col, "_is_fact").agg(
        F.max("_entry").alias("_entry")
    )
    timeline = union_all([facts.withColumn("_is_fact", F.lit(True)), latest_entries])
    order_cols = [fact_time_col, "_is_fact", *facts.drop(key, fact_time_col).columns]
    matched = with_running(timeline, [key], order_cols, _known=before(F.max, "_entry"))
    return matched.filter("_is_fact").select(*facts.columns, "_known.*")
