"""Compare byte-level and word-level substring deduplication with a brute-force reference."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from answerpace.llm import repeats
from answerpace.llm.substring_dedup import RecompressionDetector, find_repeated_words
from answerpace.llm.suffix_array import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from answerpace.llm.suffix_dedup import (
    SuffixArrayDetector,
    cut_repeated_bytes,
    find_repeated_bytes,
)
from tests.llm.corpora import (
    to_multiset,
    frame,
    edge_case_rows,
    with_clashing_columns,
    words,
)

REPETITIVE = st.lists(
    st.tuples(st.text("ab \x00é", min_size=1, max_size=6), st.integers(1, 70)),
    max_size=6,
).map(lambda runs: "".join(pattern * count for pattern, count in runs).encode())


def brute_force(sequences: list, width: int) -> list[tuple]:
    """Return each sequence's maximal repeated spans and the items outside those spans."""
    windows = [[s[i : i + width] for i in range(len(s) - width + 1)] for s in sequences]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    results = []
    for sequence, seq_windows in zip(sequences, windows):
        removed = np.zeros(len(sequence), bool)
        for start, window in enumerate(seq_windows):
            if counts[window] > 1:
                removed[start : start + width] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(removed)), removed.item)
            if is_removed
        )
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        results.append(
            (
                spans,
                [item for item, is_removed in zip(sequence, removed) if not is_removed],
            )
        )
    return results


def corpus() -> list[tuple]:
    rng = random.Random(5)
    boilerplate = words(rng, 60)
    repeated = words(rng, 50)
    base_text = words(rng, 45)
    texts = [
        f"{words(rng, 30, 9)} {boilerplate} {words(rng, 30, 9)}" for _ in range(40)
    ]
    texts += [
        words(rng, 300, 2),
        f"{repeated} and {repeated}",
        "la di " * 30 + "da",
        "ha " * 36,
    ]
    texts += [
        "ho " * 35,
        "b" * 200,
        "c" * 201,
        base_text,
        base_text.replace(" ", "\n\t"),
        base_text.upper(),
    ]
    for shared in (
        words(rng, 34),
        words(rng, 35),
        words(rng, 60)[:199],
        words(rng, 60)[:200],
    ):
        texts += [f"{words(rng, 9)} {shared}\t{words(rng, 9)}", f"x\n{shared}\ny"]
    # Two adjacent documents that duplicate a third only when concatenated.
    halves = words(rng, 25), words(rng, 25)
    texts += [halves[0] + " ", halves[1], " ".join(halves), "z " * 5000]
    return [*enumerate(texts), *edge_case_rows()]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None)
@given(REPETITIVE, st.integers(1, 200))
def test_sorted_buckets_form_suffix_array(text, size):
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        np.arange(len(text)), size
    )
    actual = [position for bucket in buckets for position in bucket]
    assert actual == sorted(range(len(text)), key=lambda position: text[position:])


@pytest.mark.parametrize(
    ("method", "items"),
    [(SuffixArrayDetector, bytes), (RecompressionDetector, bytes.split)],
)
@settings(deadline=None)
@given(texts=st.lists(REPETITIVE, min_size=1, max_size=4), width=st.integers(1, 40))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    method, items, texts, width
):
    def get_windows(text):
        parts = tuple(items(text))
        return [parts[i : i + width] for i in range(len(parts) - width + 1)]

    for level in range(method(width).levels):
        seen, anchors = [[] for _ in texts], defaultdict(set)
        for row, start, end, anchor, may_repeat in zip(
            *method(width).segments(pa.array(texts, pa.binary()), level)
        ):
            segment_windows = get_windows(texts[row][start:end])
            assert may_repeat or len(set(segment_windows)) == len(segment_windows)
            seen[row] += segment_windows
            for window in segment_windows:
                anchors[window].add(anchor)
        assert seen == list(map(get_windows, texts))
        assert all(len(window_anchors) == 1 for window_anchors in anchors.values())


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30).map(sorted), st.integers(1, 7))
def test_anchor_groups_are_not_split_across_shards(anchors, batch_size):
    table = pa.table(
        {"anchor": anchors, "text": pa.array([b"x"] * len(anchors), pa.binary())}
    )
    shards = [
        s["anchor"].to_pylist()
        for s in repeats._iter_shards(table.to_batches(batch_size))
    ]
    assert sum(shards, []) == anchors
    assert sum(len(set(shard)) for shard in shards) == len(set(anchors))


@pytest.mark.parametrize("max_per_anchor", [2, 512])
def test_find_repeated_bytes_matches_brute_force(spark, max_per_anchor):
    docs = with_clashing_columns(frame(spark, corpus()))
    texts = [(text or "").encode() for _, text in corpus()]
    expected = [
        (doc_id, len(text), spans, bytes(retained))
        for (doc_id, _), text, (spans, retained) in zip(
            corpus(), texts, brute_force(texts, 200)
        )
    ]
    actual = find_repeated_bytes(docs, max_per_anchor=max_per_anchor).collect()
    assert to_multiset(
        (r.doc_id, r.n_bytes, tuple(r.spans), r.kept) for r in actual
    ) == to_multiset(expected)


@pytest.mark.parametrize("max_per_anchor", [1, 512])
def test_find_repeated_words_matches_brute_force(spark, max_per_anchor):
    docs = with_clashing_columns(frame(spark, corpus()))
    texts = [tuple((text or "").encode().split()) for _, text in corpus()]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(retained),
            spans,
            b" ".join(retained).decode(),
        )
        for (doc_id, _), text, (spans, retained) in zip(
            corpus(), texts, brute_force(texts, 35)
        )
    ]
    actual = find_repeated_words(docs, max_per_anchor=max_per_anchor).collect()
    assert to_multiset(
        (*row[:3], tuple(row.spans), row.kept) for row in actual
    ) == to_multiset(expected)


def test_cut_repeated_bytes_preserves_utf8_boundaries_and_other_columns(spark):
    # The accented characters share a first or last byte, so the span boundaries fall mid-character.
    rows = [
        (1, "aé0123456789éb"),
        (2, "cĩ0123456789èd"),
        (3, None),
        (4, "0123456789"),
        (5, "own"),
    ]
    docs = with_clashing_columns(frame(spark, rows))
    deduped_df = cut_repeated_bytes(docs, min_length=10)
    assert deduped_df.columns == docs.columns
    expected = {1: "ab", 2: "cd", 3: None, 4: "", 5: "own"}
    assert to_multiset(deduped_df) == to_multiset(
        (row[0], expected[row[0]], *row[2:]) for row in docs.collect()
    )


@pytest.mark.parametrize(
    "operator", [find_repeated_bytes, cut_repeated_bytes, find_repeated_words]
)
def test_empty_table(spark, operator):
    assert operator(frame(spark, [])).collect() == []
