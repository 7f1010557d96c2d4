"""Training label selection and prediction formatting for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.llm.documents import doc_id

_NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return true for ids in the 20% holdout split used for evaluation; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row per id in the training split.

    Null ids, values other than 0 and 1, and ids with conflicting labels are dropped.
    """
    raw_labels = labels.select(doc_id(), F.col(label_col).cast("double").alias("label"))
    valid_labels = raw_labels.filter(
        F.isnotnull("doc_id") & F.col("label").isin(0, 1) & ~is_held_out()
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    return mean_labels.filter(F.col("label").isin(0, 1))


def with_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    """Return ``(doc_id, held_out, score, predicted)`` and the remaining columns of ``scored``."""
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        *scored.drop("doc_id", "score").columns,
    )
