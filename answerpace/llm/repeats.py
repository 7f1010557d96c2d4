"""Distributed detection of duplicate text windows across a corpus.

A detector assigns each window an *anchor*, a grouping key that depends only on the window's
content. Consecutive windows usually share an anchor and form one *segment*. Equal windows have
equal anchors, so these steps never miss a duplicate:

1. Count anchors across the corpus and keep only the segments with shared anchors as candidates.
2. Deduplicate segments by SHA-256 digest, keeping a count, before shuffling any text, so a large
   group of duplicates costs little more than a pair.
3. Extract the distinct segments and partition them by anchor into shards of bounded size, where the
   detector compares their windows.
4. Handle skewed anchors, which have too many distinct segments for one shard (e.g. at the boundary
   of a licence text), by recursing on their segments with anchors that cover more of each window.
   The last level covers the whole window.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.llm.arrays import (
    byte_view,
    list_view,
    merge_spans,
    offsets_to_row_indices,
    span_column,
)
from answerpace.llm.documents import SPANS_TYPE, doc_key, text_bytes
from answerpace.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    iter_slices,
    materialize_and_cleanup,
)
from answerpace.operators.joins import skewed_join
from answerpace.operators.rows import project_fields
from answerpace.sources.scratch import materialize

# Approximate cap on windows per segment, needed for text that repeats with a short period.
MAX_SEGMENT_WINDOWS = 2048
_SHARD_BYTES = 1 << 20
_DIGEST_BYTES = 16


class Segments(NamedTuple):
    """Byte ranges of consecutive windows that share an anchor. Each window is in exactly one range.

    ``may_repeat`` must be true if the range itself contains duplicate windows.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    may_repeat: np.ndarray


class Windows(NamedTuple):
    """The byte range of each window in a batch, and whether it has a duplicate in that batch."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    has_twin: np.ndarray


class RepeatDetector(Protocol):
    """Strategy for defining windows, computing their anchors at each level and comparing them."""

    levels: int
    slice_size: int

    def segments(self, texts: pa.Array, level: int) -> Segments: ...

    def compare(self, texts: pa.Array) -> Windows: ...


def _extract_byte_ranges(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    data, offsets = byte_view(texts)
    content, base = data.tobytes(), offsets[rows]
    return [
        content[start:end]
        for start, end in zip((base + starts).tolist(), (base + ends).tolist())
    ]


def _find_candidate_segments(
    texts: DataFrame, detector: RepeatDetector, level: int
) -> DataFrame:
    """Return ``(key, start, end, anchor, digest, copies)`` for segments with a repeated anchor.

    Rows with a null anchor are ranges that are already confirmed duplicates.
    """

    def compute_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in chain.from_iterable(
            iter_slices(b, "text", detector.slice_size) for b in batches
        ):
            rows, starts, ends, anchors, may_repeat = detector.segments(
                batch["text"], level
            )
            contents = _extract_byte_ranges(batch["text"], rows, starts, ends)
            digests = pa.array(
                [sha256(content).digest()[:_DIGEST_BYTES] for content in contents],
                pa.binary(),
            )
            # Resolve duplicate segments within a text locally, so each is shuffled only once.
            dedup_keys = (
                rows * len(rows) + digests.dictionary_encode().indices.to_numpy()
            )
            _, first, inverse, counts = np.unique_all(dedup_keys)
            columns = [
                starts,
                ends,
                anchors.view(np.int64),
                digests,
                batch["copies"].take(rows),
            ]
            yield [
                column.take(first)
                for column in (batch["key"].take(rows), *columns, may_repeat)
            ]
            if (is_duplicate := counts[inverse] > 1).any():
                rows, starts, ends = merge_spans(
                    rows[is_duplicate], starts[is_duplicate], ends[is_duplicate]
                )
                yield [
                    batch["key"].take(rows),
                    starts,
                    ends,
                    *[pa.nulls(len(rows))] * 4,
                ]

    def select_candidates() -> DataFrame:
        schema = (
            f"key {texts.schema['key'].dataType.simpleString()}, start int, end int, "
            "anchor bigint, digest binary, copies bigint, may_repeat boolean"
        )
        segments = materialize(map_partitions(texts, compute_segments, schema))
        is_shared = (F.sum("copies") > 1) | F.bool_or("may_repeat")
        shared_anchors = (
            segments.groupBy("anchor")
            .agg(is_shared.alias("is_shared"))
            .filter("is_shared")
        )
        unresolved = segments.filter(F.isnotnull("anchor"))
        candidates = skewed_join(
            unresolved, materialize(shared_anchors), "anchor", "left_semi"
        )
        return candidates.union(segments.filter(F.isnull("anchor"))).drop("may_repeat")

    return materialize_and_cleanup(texts.sparkSession, select_candidates)


def _deduplicate_segments(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(anchor, digest, copies, text)`` per distinct segment, read from one occurrence."""

    def extract_segments(batch: pa.RecordBatch) -> Columns:
        segments, offsets = list_view(batch["wanted"])
        starts, ends, *metadata = segments.flatten()
        contents = _extract_byte_ranges(
            batch["text"],
            offsets_to_row_indices(offsets),
            starts.to_numpy(),
            ends.to_numpy(),
        )
        return [*metadata, contents]

    segment = F.struct("start", "end", "anchor", "digest", "copies")
    segments_by_key = (
        candidates.groupBy("anchor", "digest")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("key", "start", "end")).alias("first"),
        )
        .select("*", "first.*")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(segment)).alias("wanted"))
    )
    sources = (
        texts.select("key", "text").dropDuplicates(["key"]).join(segments_by_key, "key")
    )
    schema = "anchor bigint, digest binary, copies bigint, text binary"
    return materialize(map_slices(sources.drop("key"), extract_segments, schema))


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches, keeping each anchor's rows together."""
    buffered = []
    for batch in batches:
        for chunk in iter_slices(batch, "text", _SHARD_BYTES):
            anchors = chunk["anchor"].to_numpy()
            if last_group_start := np.searchsorted(anchors, anchors[-1]):
                yield pa.concat_batches([*buffered, chunk[:last_group_start]])
                buffered = []
            elif buffered and buffered[0]["anchor"][0].as_py() != anchors[0]:
                yield pa.concat_batches(buffered)
                buffered = []
            buffered.append(chunk[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _compare_in_shards(segments: DataFrame, detector: RepeatDetector) -> DataFrame:
    """Return ``(key, spans)`` with the repeated spans of each distinct segment, keyed by digest."""

    def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_shards(batches):
            rows, starts, ends, has_duplicate = detector.compare(shard["text"])
            is_repeated = has_duplicate | (shard["copies"].to_numpy() > 1)[rows]
            spans = merge_spans(
                rows[is_repeated], starts[is_repeated], ends[is_repeated]
            )
            yield [shard["digest"], span_column(*spans, len(shard))]

    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    matches = map_partitions(
        by_anchor, compare_windows, f"key binary, spans {SPANS_TYPE}"
    )
    return materialize(matches.filter(F.size("spans") > 0))


def _find_repeated_spans(
    texts: DataFrame, detector: RepeatDetector, max_per_anchor: int, level: int
) -> DataFrame:
    """Return ``(key, spans)`` for the ``(key, copies, text)`` rows that contain repeated text."""
    candidates = _find_candidate_segments(texts, detector, level)
    confirmed = candidates.filter(F.isnull("anchor"))
    candidates = candidates.filter(F.isnotnull("anchor"))
    segments = _deduplicate_segments(texts, candidates)

    anchor_counts = segments.groupBy("anchor").count()
    skewed_anchors = materialize(
        anchor_counts.filter(F.col("count") > max_per_anchor).select("anchor")
    )
    if level + 1 == detector.levels or skewed_anchors.isEmpty():
        matches = _compare_in_shards(segments, detector)
    else:
        skewed, non_skewed = (
            skewed_join(segments, skewed_anchors, "anchor", how)
            for how in ("semi", "anti")
        )
        skewed = materialize(
            project_fields(skewed, key="digest", copies="copies", text="text")
        )
        matches = _find_repeated_spans(skewed, detector, max_per_anchor, level + 1)
        matches = materialize(matches).union(_compare_in_shards(non_skewed, detector))

    offsets = project_fields(candidates, owner="key", key="digest", offset="start")
    relative_spans = skewed_join(offsets, matches, "key").select(
        "owner", "offset", F.inline("spans")
    )
    absolute_spans = relative_spans.select(
        "owner", *(F.col("offset") + F.col(bound) for bound in ("start", "end"))
    )
    spans = confirmed.select("key", "start", "end").union(absolute_spans)
    return spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def with_repeated_spans(
    docs: DataFrame, detector: RepeatDetector, max_per_anchor: int, *columns: Column
) -> DataFrame:
    """Select ``columns`` and add ``spans``, the byte ranges covering each row's repeated text.

    Spans are unordered and may overlap; ``spans`` is null for a text without repeats. A shard holds
    about a megabyte of segments, plus at most ``max_per_anchor`` more to avoid splitting an anchor.
    """
    key = doc_key().alias("key")
    texts = docs.select(key, F.lit(1).cast("bigint").alias("copies"), text_bytes())
    spans = materialize_and_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_spans(texts, detector, max_per_anchor, 0),
    )
    return skewed_join(docs.select(key, *columns), spans, "key", "left").drop("key")
