"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, some shift smaller than the period moves both into the cover sample. Given
the ranks of the sampled suffixes, two suffixes that match for one period can be ordered with a
single lookup, however long their common prefix is. Only the sample ranks and one bucket of sort
keys are held in memory at a time.
"""

from collections.abc import Iterator

import numpy as np

from answerpace.llm.arrays import run_start_mask, run_bounds, window_strings

# A perfect difference set: every residue modulo the period is a difference of two of its members.
COVER_PERIOD = 57
DIFFERENCE_COVER = (0, 1, 3, 13, 32, 36, 43, 52)

_IN_COVER = np.isin(np.arange(COVER_PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IN_COVER) - 1
_REACHES_COVER = _IN_COVER[
    np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD
]
_COMMON_SHIFT = (_REACHES_COVER[:, None] & _REACHES_COVER[None, :]).argmax(axis=2)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods, residues = np.divmod(positions, COVER_PERIOD)
    return periods * len(DIFFERENCE_COVER) + _COVER_INDEX[residues]


def _is_tied(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs of length two or more."""
    return ~(is_run_start & np.append(is_run_start[1:], True))


class SuffixSorter:
    """Sorts the suffixes of a byte string. A suffix that is a prefix of another sorts first."""

    def __init__(self, data: np.ndarray):
        self._length = len(data)
        self._padded = np.concatenate([data, np.zeros(COVER_PERIOD, np.uint8)])
        self._heads = window_strings(self._padded, COVER_PERIOD)
        self._ranks = self._rank_sample()

    def sorted_buckets(
        self, positions: np.ndarray, size: int = 1 << 14
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in order, in buckets of about ``size`` suffixes."""
        prefixes = np.ndarray(self._length, ">u8", self._padded, strides=(1,))[
            positions
        ]
        order = np.argsort(prefixes := prefixes.astype(np.uint64))
        prefixes = prefixes[order]
        split_points = np.unique(np.searchsorted(prefixes, prefixes[size::size]))
        for bucket in np.split(positions[order], split_points):
            if len(bucket):
                order, is_run_start = self._order_by_head(bucket)
                yield self._resolve_ties(bucket[order], is_run_start)

    def _order_by_head(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first ``COVER_PERIOD`` bytes; return the order and its run-start mask."""
        prefixes = self._heads[positions]
        order = np.argsort(prefixes, kind="stable")
        return order, run_start_mask(prefixes[order])

    def _rank_sample(self) -> np.ndarray:
        """Rank sampled suffixes by prefix doubling, which relies on the sample being periodic."""
        sample = np.add.outer(
            np.arange(0, self._length + 2 * COVER_PERIOD, COVER_PERIOD),
            DIFFERENCE_COVER,
        ).ravel()
        # Past the end of the data, later positions rank lower because they belong to shorter suffixes.
        ranks = -1 - np.arange(len(sample))
        order, is_run_start = self._order_by_head(sample[sample < self._length])
        indices = np.arange(len(order))
        step = len(DIFFERENCE_COVER)
        while len(order):
            ranks[order] = np.maximum.accumulate(indices * is_run_start)
            tied = _is_tied(is_run_start)
            order, indices = order[tied], indices[tied]
            lookahead = order + step
            next_ranks = np.where(
                lookahead < len(ranks),
                ranks.take(lookahead, mode="clip"),
                -1 - lookahead,
            )
            keys = ranks[order] * (4 * len(ranks)) + next_ranks
            key_order = np.argsort(keys, kind="stable")
            order = order[key_order]
            is_run_start = run_start_mask(keys[key_order])
            step = 2 * step
        return ranks

    def _resolve_ties(
        self, suffixes: np.ndarray, is_run_start: np.ndarray
    ) -> np.ndarray:
        """Quicksort all runs of equal prefixes at once, comparing suffixes by sample rank."""
        indices = np.arange(len(suffixes))
        rng = np.random.default_rng(0)
        while (tied := _is_tied(is_run_start)).any():
            indices = indices[tied]
            is_run_start = is_run_start[tied]
            tied_suffixes, run_indices = suffixes[indices], np.cumsum(is_run_start) - 1
            pivots = tied_suffixes[
                rng.integers(*run_bounds(is_run_start), endpoint=True)
            ][run_indices]
            shift = _COMMON_SHIFT[tied_suffixes % COVER_PERIOD, pivots % COVER_PERIOD]
            suffix_ranks, pivot_ranks = (
                self._ranks[_sample_index(pos + shift)]
                for pos in (tied_suffixes, pivots)
            )
            keys = 3 * run_indices + np.sign(suffix_ranks - pivot_ranks)
            order = np.argsort(keys, kind="stable")
            suffixes[indices], is_run_start = tied_suffixes[order], run_start_mask(
                keys[order]
            )
        return suffixes
