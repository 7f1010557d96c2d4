import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from answerpace.llm.arrays import merge_spans, window_hashes, window_ids, window_minima
from answerpace.llm.tasks import iter_slices
from answerpace.llm.words import WordTokenCache, Words

TEXTS = st.lists(st.text("aB\x00é \n\x1c", max_size=40).map(str.encode), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_match_bytes_split_and_have_content_based_ids(texts):
    words = Words.of(pa.array([b"skipped", *texts], pa.binary())[1:], lower_case=True)
    expected = [word for text in texts for word in text.lower().split()]
    assert words.column().to_pylist() == expected
    assert np.diff(words.offsets).tolist() == [len(text.split()) for text in texts]
    for keys in (words.hashes().tolist(), words.ids().tolist()):
        assert len(set(zip(expected, keys))) == len(set(expected)) == len(set(keys))


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_sliding_window_functions_match_brute_force(values, width):
    array = np.array(values, np.uint8)
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert window_minima(array, width).tolist() == list(map(min, windows))
    for keys in (
        window_hashes(array, width),
        window_ids(array, np.arange(len(windows)), width),
    ):
        assert (
            len(set(zip(windows, keys, strict=True)))
            == len(set(windows))
            == len(set(keys))
        )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5)), max_size=12
    )
)
def test_merges_overlapping_and_adjacent_spans(spans):
    rows, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    covered = {
        (row, pos)
        for row, start, length in spans
        for pos in range(start, start + length)
    }
    merged = list(zip(*merge_spans(rows, starts, starts + lengths)))
    assert [
        (row, pos) for row, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert not any((row, end) in covered for row, _, end in merged)


def test_slices_keep_every_row_and_isolate_large_rows():
    texts = ["a" * 100, None, "b" * 5000, "c", "d"]
    slices = iter_slices(pa.record_batch({"text": texts}), "text", 1000)
    assert [batch["text"].to_pylist() for batch in slices] == [
        texts[:2],
        texts[2:3],
        texts[3:],
    ]


def test_token_cache_reuses_entries_and_stays_correct_after_eviction():
    cache_misses = []

    def encode(new_words):
        cache_misses.extend(new_words.to_pylist())
        return pa.array(
            [list(word) for word in new_words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordTokenCache(encode, capacity=5)
    for texts in ([b"ab c", b"", b"ab"], [b"c def"], [b"def ab c"]):
        words = Words.of(pa.array(texts))
        encoded = cache.encode(words.column(), words.offsets).to_pylist()
        assert encoded == [list(text.replace(b" ", b"")) for text in texts]
    assert cache_misses == [b"ab", b"c", b"def", b"ab"]
