"""Vectorized word splitting, hashing and encoding for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from answerpace.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_column,
    byte_view,
    list_column,
    list_view,
    mix64,
    lengths_to_offsets,
    ranges,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, TAB, LF, VT, FF, CR)."""
    return (data != ord(" ")) & ~is_between(data, "\t", "\r")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as ranges of ``data``; ``offsets`` groups them by text."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        lower_case: bool = False,
        in_word: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> "Words":
        """Split texts into maximal runs of ``in_word`` bytes. ``lower_case`` affects only A-Z."""
        data, byte_offsets = byte_view(texts)
        if lower_case:
            data = data | is_between(data, "A", "Z") * np.uint8(32)
        is_word_byte = np.concatenate([[False], in_word(data), [False]])
        continues_word = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(is_word_byte[1:] & ~continues_word)
        ends = np.flatnonzero(is_word_byte[:-1] & ~continues_word)
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @classmethod
    def whole(cls, texts: pa.Array) -> "Words":
        """Treat each text as a single word, even if it is empty or contains spaces."""
        data, byte_offsets = byte_view(texts)
        starts, ends = byte_offsets[:-1], byte_offsets[1:]
        return cls(data, byte_offsets, starts, ends, np.arange(len(byte_offsets)))

    def column(self) -> pa.Array:
        """Return all words as one binary column."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return binary_column(self.data, boundaries).take(
            np.arange(len(self.starts)) * 2
        )

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based ids, valid only within this batch."""
        return self.column().dictionary_encode().indices.to_numpy() + 1

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each offset in ``starts`` into a uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self.packed(self.starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_indices = np.flatnonzero(lengths > 8)
        if len(long_indices):
            chunk_counts = (lengths[long_indices] - 1) // 8
            word_indices = np.repeat(long_indices, chunk_counts)
            chunk_offsets = 8 * ranges(np.ones_like(long_indices), chunk_counts)
            chunks = self.packed(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            )
            chunks = mix64(chunks + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
            hashes[long_indices] += np.add.reduceat(
                chunks, lengths_to_offsets(chunk_counts)[:-1]
            )
        return mix64(hashes)


class WordTokenCache:
    """Cache of token ids per word, reset when the cached words exceed ``capacity`` bytes.

    Words are looked up by hash and then compared, so a collision only causes a cache miss.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int = 10 << 20
    ):
        self._encode, self._capacity = encode, capacity
        self._forget()

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return the token ids of each text, where ``offsets`` delimits the texts in ``words``."""
        dict_encoded = words.dictionary_encode()
        token_ids, word_offsets = list_view(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return list_column(token_ids, word_offsets[offsets])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        hashes = Words.whole(words).hashes()
        cache_indices = self._look_up(words, hashes)
        if (is_miss := cache_indices < 0).any():
            new_words = words.filter(is_miss)
            cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
            self._remember(new_words, hashes[is_miss], self._encode(new_words))
        token_ids = self._ids.take(cache_indices)
        if self._words.total_values_length > self._capacity:
            self._forget()
            self._remember(words, hashes, token_ids)
        return token_ids

    def _look_up(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the cache index of each word, or -1 on a miss."""
        if not len(self._words):
            return np.full(len(words), -1)
        # Search in ascending order for better CPU cache locality.
        order = np.argsort(hashes)
        cache_indices = np.empty(len(words), np.int64)
        positions = np.searchsorted(self._hashes, hashes[order])
        cache_indices[order] = self._numbers.take(positions, mode="clip")
        return np.where(
            pc.equal(self._words.take(cache_indices), words), cache_indices, -1
        )

    def _remember(
        self, words: pa.Array, hashes: np.ndarray, token_ids: pa.Array
    ) -> None:
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._numbers = np.insert(self._numbers, positions, len(self._words) + order)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, token_ids])
        # Arrow's pool would otherwise retain the old buffers, which are too small to be reused.
        pa.default_memory_pool().release_unused()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], TOKEN_IDS_TYPE
        )
        # Hashes of the cached words in ascending order, and the cache index for each hash.
        self._hashes, self._numbers = np.empty(0, np.uint64), np.empty(0, np.int32)
