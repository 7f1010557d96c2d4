"""Word-level exact substring deduplication using recompression (Jeż, 2016).

Each recompression step collapses runs of the same symbol, classifies all symbols as left or right,
and replaces each adjacent left-right pair with a new symbol. Symbol ids and sides are derived from
content hashes, so they are consistent across the corpus without a shared dictionary.

Context can only change how a window is parsed at its two ends. Dropping these context-dependent
symbols at each step leaves the window's *interior*, and equal windows have equal interiors at every
height. Spark counts the highest interior symbols across the corpus and groups the windows that
share one (see :mod:`answerpace.llm.repeats`), then compares them word by word.
"""

from collections.abc import Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from answerpace.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    list_column,
    merge_spans,
    mix64,
    lengths_to_offsets,
    ranges,
    run_bounds,
    span_column,
    span_view,
    window_hashes,
    window_ids,
    window_starts,
)
from answerpace.llm.documents import SPANS_TYPE, doc_id, text_bytes
from answerpace.llm.repeats import (
    MAX_SEGMENT_WINDOWS,
    Segments,
    Windows,
    with_repeated_spans,
)
from answerpace.llm.tasks import Columns, map_slices
from answerpace.llm.words import Words

# After this many steps the interior still spans most of a window, yet changes only every few words.
_MIDDLE_HEIGHT = 4


class Parse(NamedTuple):
    """The symbols at one parse height, and the bounds of each non-empty window interior.

    ``names`` holds the symbol hashes. ``sizes`` is the number of words per symbol, counting a run
    only once. The interior of ``windows[i]`` spans symbols ``first[i]`` through ``last[i]``.
    """

    names: np.ndarray
    sizes: np.ndarray
    windows: np.ndarray
    first: np.ndarray
    last: np.ndarray


def recompress(parse: Parse, height: int) -> Parse:
    """Apply one recompression step to ``parse``: collapse runs, then merge pairs.

    A run takes the hash of its repeated symbol regardless of length. Its hash is therefore the same
    when a window boundary truncates it, and periodic windows keep a non-empty interior.
    """
    is_run_start = run_start_mask(parse.names)
    run_indices = np.cumsum(is_run_start) - 1
    hashes = parse.names[is_run_start]
    sizes = parse.sizes[is_run_start]

    is_right = (hashes >> height % 64 & 1).astype(bool)
    is_symbol_start = np.ones(len(hashes), bool)
    is_symbol_start[1:] = is_right[:-1] | ~is_right[1:]
    right = np.flatnonzero(~is_symbol_start)
    hashes[right - 1] = mix64(hashes[right - 1] * GOLDEN_RATIO_64 + hashes[right])
    sizes[right - 1] += sizes[right]

    # A leading right symbol or trailing left symbol may pair with one outside the interior.
    symbol_indices = np.cumsum(is_symbol_start) - 1
    first = (symbol_indices + is_right)[run_indices][parse.first]
    last = (symbol_indices - ~is_right)[run_indices][parse.last]
    symbols = np.flatnonzero(is_symbol_start)
    has_interior = first <= last
    return Parse(
        hashes[symbols],
        sizes[symbols],
        parse.windows[has_interior],
        first[has_interior],
        last[has_interior],
    )


def iter_parses(names: np.ndarray, starts: np.ndarray, length: int) -> Iterator[Parse]:
    """Yield parses from the word level upwards, until no window at ``starts`` has an interior."""
    sizes = np.ones(len(names), np.uint64)
    parse = Parse(names, sizes, np.arange(len(starts)), starts, starts + length - 1)
    for height in count():
        if not len(parse.windows):
            return
        yield parse
        parse = recompress(parse, height)


def highest_symbols(names: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return each window's largest interior symbol across all heights.

    Checking the ends is sufficient: a symbol that is never merged leaves the interior at an end.
    """
    highest = np.zeros(len(starts), np.uint64)
    for parse in iter_parses(names, starts, length):
        sort_keys = np.minimum(parse.sizes, 63) << 58 | parse.names >> 6
        boundary_max = np.maximum(sort_keys[parse.first], sort_keys[parse.last])
        highest[parse.windows] = np.maximum(highest[parse.windows], boundary_max)
    return highest


def whole_interiors(names: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a hash of each window's interior symbols at an intermediate height."""
    interior_hashes = np.zeros(len(starts), np.uint64)
    for parse in islice(iter_parses(names, starts, length), _MIDDLE_HEIGHT + 1):
        prefix_sums = np.cumsum(parse.names)
        interior_hashes[parse.windows] = (
            prefix_sums[parse.last] - (prefix_sums - parse.names)[parse.first]
        )
    return interior_hashes


def whole_windows(names: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a hash of all the words in each window."""
    return window_hashes(names, length)[starts]


class RecompressionDetector:
    """A :class:`~answerpace.llm.repeats.RepeatDetector` for windows of ``length`` words."""

    _ANCHORS = (highest_symbols, whole_interiors, whole_windows)
    levels = len(_ANCHORS)
    slice_size = 1 << 18

    def __init__(self, length: int):
        if length < 1:
            raise ValueError("window_words must be positive")
        self._length = length

    def _byte_ranges(
        self, words: Words, rows: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        base = words.byte_offsets[rows]
        return (
            rows,
            words.starts[first] - base,
            words.ends[last + self._length - 1] - base,
        )

    def segments(self, texts: pa.Array, level: int) -> Segments:
        """Group windows into segments, using the anchor function for ``level``."""
        words = Words.of(texts)
        word_hashes = words.hashes()
        rows, starts = window_starts(words.offsets, self._length)
        anchors = self._ANCHORS[level](word_hashes, starts, self._length)
        first, last = run_bounds(run_start_mask(rows, anchors))
        is_segment_start = (
            ranges(np.zeros_like(first), last - first + 1) % MAX_SEGMENT_WINDOWS == 0
        )
        first, last = run_bounds(is_segment_start)

        # Sort by segment and hash so that duplicate windows within a segment are adjacent.
        segment_ids = (np.cumsum(is_segment_start) - 1).astype(np.uint64)
        keys = np.sort(
            segment_ids << 32 | whole_windows(word_hashes, starts, self._length) >> 32
        )
        may_repeat = np.zeros(len(first), bool)
        may_repeat[segment_ids[~run_start_mask(keys)]] = True
        byte_ranges = self._byte_ranges(words, rows[first], starts[first], starts[last])
        return Segments(*byte_ranges, anchors[first], may_repeat)

    def compare(self, texts: pa.Array) -> Windows:
        """Flag duplicate windows by exact word-by-word comparison."""
        words = Words.of(texts)
        rows, starts = window_starts(words.offsets, self._length)
        ids = window_ids(words.ids(), starts, self._length)
        return Windows(
            *self._byte_ranges(words, rows, starts, starts), np.bincount(ids)[ids] > 1
        )


def find_repeated_words(
    docs: DataFrame, window_words: int = 35, max_per_anchor: int = 512
) -> DataFrame:
    """Remove repeated word sequences; return ``(doc_id, n_words, n_removed, spans, kept)`` per row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of a sequence of ``window_words`` words that also occurs elsewhere, including in the same
    text. All occurrences are removed. ``spans`` holds the maximal removed ranges of word indices,
    and ``kept`` the remaining words joined by spaces. Nothing is removed from texts that are null,
    empty or shorter than a window. Duplicate rows count as repeats of each other.
    ``max_per_anchor`` does not affect the result.
    """

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        rows, *byte_bounds = span_view(batch["spans"])
        byte_base = words.byte_offsets[rows]
        word_base = words.offsets[rows]
        word_bounds = (
            np.searchsorted(words.starts, byte_base + bound) - word_base
            for bound in byte_bounds
        )
        rows, starts, ends = merge_spans(rows, *word_bounds)
        keep_mask = np.ones(len(words.starts), bool)
        keep_mask[ranges(words.offsets[rows] + starts, ends - starts)] = False
        kept_offsets = lengths_to_offsets(keep_mask)[words.offsets]
        kept_words = list_column(words.column().filter(keep_mask), kept_offsets)
        return [
            batch["doc_id"],
            np.diff(words.offsets),
            np.diff(words.offsets - kept_offsets),
            span_column(rows, starts, ends, len(batch)),
            pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary())),
        ]

    annotated = with_repeated_spans(
        docs,
        RecompressionDetector(window_words),
        max_per_anchor,
        doc_id(),
        text_bytes(),
    )
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
    result = map_slices(annotated, remove_spans, schema)
    return result.withColumn("kept", result["kept"].cast("string"))
