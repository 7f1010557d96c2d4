"""Skew-aware exact deduplication that avoids shuffling the largest duplicate groups.

Misra-Gries summaries identify candidate heavy hitters, and an exact count verifies them. The id to
keep for each is broadcast, so their duplicates are resolved map-side. Every other group is small
relative to a shuffle partition and goes through a regular shuffle.
"""

import math
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerpace.llm.documents import (
    doc_id,
    deduplicate_by_key,
    row_struct,
    text_or_empty,
)
from answerpace.llm.tasks import Columns, map_partitions
from answerpace.sources.scratch import materialize

_MIN_SKETCH_SIZE = 1 << 10
# At most twice this many digests are broadcast (about 20 MB).
_MAX_SKETCH_SIZE = 1 << 17


def _text_digest() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.unhex(F.sha2(lowercased, 256)).alias("digest")


def misra_gries(batches: Iterable[pa.Array], n_counters: int) -> pa.Table:
    """Build a Misra-Gries summary of at most ``n_counters`` rows of ``(item, count)``.

    For n input items, each count is underestimated by at most n / (n_counters + 1).
    """
    summary = pa.table(
        {"item": pa.array([], pa.binary()), "count": pa.array([], pa.int64())}
    )
    for items in batches:
        batch_counts = pa.table(
            [items, np.ones(len(items), np.int64)], schema=summary.schema
        )
        groups = pa.concat_tables([summary, batch_counts]).group_by(
            "item", use_threads=False
        )
        merged = groups.aggregate([("count", "sum")])
        counts = merged["count_sum"].to_numpy()
        if len(counts) > n_counters:
            counts = counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
        summary = pa.table([merged["item"], counts], schema=summary.schema)
        summary = summary.filter(pc.greater(summary["count"], 0))
    return summary


def find_heavy_hitters(digests: DataFrame, sketch_size: int | None = None) -> DataFrame:
    """Find the duplicate groups that account for at least ``1 / sketch_size`` of all rows.

    ``digests`` is a materialized table of ``(doc_id, digest)``. The result is exact and has at most
    ``sketch_size`` rows of ``(digest, keep_id, group_size)``. By default it includes every group
    that would fill a quarter of a shuffle partition.
    """
    if sketch_size is None:
        n_partitions = int(
            digests.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sketch_size = min(max(4 * n_partitions, _MIN_SKETCH_SIZE), _MAX_SKETCH_SIZE)
    if not 1 <= sketch_size <= _MAX_SKETCH_SIZE:
        raise ValueError(f"one_in must be between 1 and {_MAX_SKETCH_SIZE}")
    min_count = digests.count() / sketch_size

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        summary = misra_gries((batch["digest"] for batch in batches), 2 * sketch_size)
        yield [column.combine_chunks() for column in summary.columns]

    # The total undercount is below min_count / 2, and at most 2 * sketch_size estimates reach that.
    estimates = map_partitions(
        digests.select("digest"), sketch_partition, "digest binary, count bigint"
    )
    candidates = estimates.groupBy("digest").agg(F.sum("count").alias("estimate"))
    candidates = candidates.filter(F.col("estimate") >= min_count / 2)
    exact_counts = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize(
        exact_counts.filter(F.col("group_size") >= max(2, math.ceil(min_count)))
    )


def find_exact_duplicates(docs: DataFrame, sketch_size: int | None = None) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row.

    Texts are compared ignoring ASCII case; null and empty texts form one group. ``keep_id`` is the
    group's maximum ``doc_id``, null only if all its ids are. Duplicate rows all count toward
    ``group_size`` and are all marked ``kept`` if they have that id.
    """
    digests = materialize(docs.select(doc_id(), _text_digest()))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, sketch_size))
    window = Window.partitionBy("digest")
    small_groups = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(window),
            "group_size": F.count("*").over(window),
        }
    )
    return small_groups.unionByName(digests.join(heavy_hitters, "digest")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, sketch_size: int | None = None) -> DataFrame:
    """Return exactly one ``kept`` row, unchanged, per :func:`find_exact_duplicates` group."""
    heavy_hitters = find_heavy_hitters(
        materialize(docs.select(doc_id(), _text_digest())), sketch_size
    )
    hashed_docs = docs.select(row_struct(), doc_id(), _text_digest())
    candidates = hashed_docs.join(F.broadcast(heavy_hitters), "digest", "left").filter(
        F.isnull("group_size") | F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )
    return deduplicate_by_key(candidates, "digest", F.desc_nulls_last("doc_id")).select(
        "row.*"
    )
