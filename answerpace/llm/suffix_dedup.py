"""Byte-level exact substring deduplication using suffix arrays.

Spark partitions suffixes into shards by the minimum hash within their first ``min_length`` bytes
(see :mod:`answerpace.llm.repeats`), so all suffixes with a common prefix of that length are in the
same shard. Each shard builds its suffix array bucket by bucket (see
:mod:`answerpace.llm.suffix_array`), which makes those suffixes adjacent.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.llm.arrays import (
    byte_view,
    run_start_mask,
    merge_spans,
    run_bounds,
    span_column,
    span_view,
    window_hashes,
    window_minima,
    window_starts,
    window_strings,
)
from answerpace.llm.documents import SPANS_TYPE, doc_id, text_bytes, row_struct
from answerpace.llm.repeats import (
    MAX_SEGMENT_WINDOWS,
    Segments,
    Windows,
    with_repeated_spans,
)
from answerpace.llm.suffix_array import SuffixSorter
from answerpace.llm.tasks import Columns, map_slices, struct_from_slices


class SuffixArrayDetector:
    """A :class:`~answerpace.llm.repeats.RepeatDetector` for windows of ``length`` bytes."""

    slice_size = 1 << 16

    def __init__(self, length: int):
        if length < 1:
            raise ValueError("min_length must be positive")
        self._length = length
        # Number of window bytes not covered by the anchor, per level.
        self._unseen = [length * 2 // 3]
        while self._unseen[-1]:
            self._unseen.append(self._unseen[-1] // 12)
        self.levels = len(self._unseen)

    def segments(self, texts: pa.Array, level: int) -> Segments:
        """Group windows into segments by minimizer: the minimum hash of their fixed-width substrings."""
        data, offsets = byte_view(texts)
        hashes = window_hashes(data, self._length - self._unseen[level])
        minimizers = window_minima(hashes, self._unseen[level] + 1)
        # The anchor moves when a smaller hash enters the window or the current minimum leaves it.
        is_boundary = run_start_mask(minimizers)
        is_boundary[1:] |= (hashes[: len(minimizers)] == minimizers)[:-1]
        is_boundary[offsets[offsets < len(minimizers)]] = True
        starts, last_starts = run_bounds(is_boundary)
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + self._length <= offsets[rows + 1]
        rows = rows[in_bounds]
        starts = starts[in_bounds]
        last_starts = last_starts[in_bounds]
        ends = np.minimum(last_starts + self._length, offsets[rows + 1]) - offsets[rows]
        anchors = minimizers[starts]
        starts = starts - offsets[rows]
        first, last = run_bounds(
            run_start_mask(rows, anchors, starts // MAX_SEGMENT_WINDOWS)
        )
        return Segments(
            rows[first], starts[first], ends[last], anchors[first], last > first
        )

    def compare(self, texts: pa.Array) -> Windows:
        """Flag duplicate windows by comparing the prefixes of adjacent suffix array entries."""
        data, offsets = byte_view(texts)
        rows, positions = window_starts(offsets, self._length)
        prefixes = window_strings(data, self._length)
        has_duplicate = np.zeros(len(data), bool)
        previous = positions[:0]
        for bucket in SuffixSorter(data).sorted_buckets(positions):
            suffixes = np.concatenate([previous, bucket])
            previous = bucket[-1:]
            is_match = ~run_start_mask(prefixes[suffixes])[1:]
            has_duplicate[suffixes[:-1][is_match]] = has_duplicate[
                suffixes[1:][is_match]
            ] = True
        starts = positions - offsets[rows]
        return Windows(rows, starts, starts + self._length, has_duplicate[positions])


def _split_around_spans(docs: pa.RecordBatch) -> tuple[pa.Array, list[list[bytes]]]:
    """Return each text's merged spans and the fragments before, between and after them."""
    merged = merge_spans(*span_view(docs["spans"]))
    texts = docs["text"].to_pylist()
    fragments_by_row = [[] for _ in texts]
    cursors = [0] * len(texts)
    for row, start, end in zip(*(column.tolist() for column in merged)):
        fragments_by_row[row].append(texts[row][cursors[row] : start])
        cursors[row] = end
    for fragments, text, start in zip(fragments_by_row, texts, cursors):
        fragments.append(text[start:])
    return span_column(*merged, len(docs)), fragments_by_row


def find_repeated_bytes(
    docs: DataFrame, min_length: int = 200, max_per_anchor: int = 512
) -> DataFrame:
    """Remove repeated byte sequences; return ``(doc_id, n_bytes, spans, kept)`` per row.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_length`` bytes that
    also occurs elsewhere, including in the same text. All occurrences are removed. ``spans`` holds
    the maximal removed ranges in order, and ``kept`` the remaining bytes. Nothing is removed from
    texts that are null, empty or shorter than ``min_length``. Duplicate rows count as repeats of
    each other. ``max_per_anchor`` does not affect the result.
    """

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        spans, fragments_by_row = _split_around_spans(batch)
        n_bytes = np.diff(byte_view(batch["text"])[1])
        return [
            batch["doc_id"],
            n_bytes,
            spans,
            [b"".join(fragments) for fragments in fragments_by_row],
        ]

    detector = SuffixArrayDetector(min_length)
    annotated = with_repeated_spans(
        docs, detector, max_per_anchor, doc_id(), text_bytes()
    )
    return map_slices(
        annotated,
        remove_spans,
        f"doc_id bigint, n_bytes bigint, spans {SPANS_TYPE}, kept binary",
    )


def cut_repeated_bytes(
    docs: DataFrame, min_length: int = 200, max_per_anchor: int = 512
) -> DataFrame:
    """Return ``docs`` with the spans found by :func:`find_repeated_bytes` removed from each text.

    A character is dropped entirely if any of its bytes is removed. Null texts and texts without
    repeats are unchanged, and a fully duplicated text becomes empty.
    """

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        _, fragments_by_row = _split_around_spans(batch)
        return [
            [
                "".join(part.decode(errors="ignore") for part in fragments)
                for fragments in fragments_by_row
            ]
        ]

    annotated = with_repeated_spans(
        docs, SuffixArrayDetector(min_length), max_per_anchor, row_struct()
    )
    text = F.col("row.text").cast("string")
    has_no_repeats = F.isnull("spans")
    affected_text = F.when(has_no_repeats, "").otherwise(text).cast("binary")
    deduplicated = struct_from_slices(
        docs.sparkSession,
        remove_spans,
        "text string",
        text=affected_text,
        spans=F.col("spans"),
    )
    row = F.col("row").withField(
        "text", F.when(has_no_repeats, text).otherwise(F.col("rest.text"))
    )
    return (
        annotated.withColumn("rest", deduplicated)
        .select(row.alias("row"))
        .select("row.*")
    )
