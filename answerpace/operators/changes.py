"""Change data capture (CDC) logs: ``change_id``, ``op``, ``id`` and the values after the change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.operators.rows import latest_per_key


def is_delete() -> Column:
    """Return a predicate that matches delete operations."""
    return F.col("op") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each id, regardless of duplicates or arrival order."""
    return latest_per_key(changes, ["id"], "change_id")
