"""Byte-pair merging with a segment tree over the byte positions of each piece of text.

Leaf ``p`` holds ``rank * width + p`` for the pair of active tokens starting at byte ``p``, and each
internal node holds the minimum of its children, so the root identifies the leftmost lowest-rank
pair. A merge updates three leaves: those of the pair's two tokens and that of the preceding token.
A piece of n bytes therefore takes O(n log n) steps in the worst case.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from answerpace.llm.arrays import byte_view, list_column, lengths_to_offsets

# Sentinel for the rank of an unmergeable pair and for positions where no token starts.
NO_TOKEN = (1 << 24) - 1
# Target number of leaves per batch of equal-width trees.
_LEAF_BATCH_SIZE = 1 << 16
# Below this many trees, the overhead of vectorized operations outweighs the speedup.
_MIN_TREES_PER_BATCH = 16


class MergeTable:
    """Lookup table from adjacent token pairs to merged tokens. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if max(ranks.values()) >= NO_TOKEN:
            raise ValueError(f"ranks must be below {NO_TOKEN}")
        self.byte_tokens = np.array([ranks[bytes([value])] for value in range(256)])
        self._merged = {
            ranks[token[:split]] << 24 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(self._merged, np.int64))
        self._ranks = np.array([*self._merged.values(), NO_TOKEN])

    def rank(self, left: int, right: int) -> int:
        """Return the merged token's rank, or ``NO_TOKEN`` if the pair cannot be merged."""
        return self._merged.get(left << 24 | right, NO_TOKEN)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized version of :meth:`rank`."""
        return self._ranks[self._pairs.get_indexer(left << 24 | right)]


def merge_one(tokens: list[int], table: MergeTable) -> list[int]:
    """Apply BPE merges to one piece, padded to a power of two with at least one ``NO_TOKEN``.

    Each merge replaces its right token with ``NO_TOKEN``. The last position is the sentinel
    neighbour of both ends.
    """
    width = len(tokens)
    next_pos = [*range(1, width), width - 1]
    prev_pos = [width - 1, *range(width - 1)]

    def compute_leaf(pos: int) -> int:
        return table.rank(tokens[pos], tokens[next_pos[pos]]) * width + pos

    tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < NO_TOKEN * width:
        rank, pos = divmod(tree[1], width)
        right_pos = next_pos[pos]
        tokens[pos], tokens[right_pos] = rank, NO_TOKEN
        next_pos[pos] = next_pos[right_pos]
        prev_pos[next_pos[pos]] = pos
        for changed_pos in (right_pos, prev_pos[pos], pos):
            node = width + changed_pos
            min_value = compute_leaf(changed_pos)
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])
    return tokens


def merge_many(pieces: np.ndarray, table: MergeTable) -> np.ndarray:
    """Vectorized :meth:`merge_one` over rows of ``pieces``, with one merge per tree per step."""
    n_pieces, width = pieces.shape
    height = width.bit_length() - 1
    tokens = pieces.ravel()
    positions = np.arange(len(tokens)).reshape(n_pieces, width)
    next_pos = np.roll(positions, -1, 1).ravel()
    prev_pos = np.roll(positions, 1, 1).ravel()

    def compute_leaves(pos: np.ndarray) -> np.ndarray:
        return (
            table.ranks(tokens[pos], tokens[next_pos[pos]]) << height | pos & width - 1
        )

    # Each level stores all trees contiguously, so a node's parent is at half its index.
    levels = [compute_leaves(positions.ravel())]
    for _ in range(height):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    roots = levels[-1]

    while len(active := np.flatnonzero(roots < NO_TOKEN << height)):
        pos = active << height | roots[active] & width - 1
        right_pos = next_pos[pos]
        tokens[pos], tokens[right_pos] = roots[active] >> height, NO_TOKEN
        next_pos[pos] = next_pos[right_pos]
        prev_pos[next_pos[pos]] = pos
        nodes = np.concatenate([right_pos, prev_pos[pos], pos])
        levels[0][nodes] = compute_leaves(nodes)
        for children, parents in zip(levels, levels[1:]):
            min_values = np.minimum(children[nodes], children[nodes ^ 1])
            nodes >>= 1
            parents[nodes] = min_values
    return tokens.reshape(n_pieces, width)


def merge_pieces(pieces: pa.Array, table: MergeTable) -> pa.Array:
    """Apply BPE merges to each byte string and return its list of token ids."""
    data, offsets = byte_view(pieces)
    tokens = table.byte_tokens[data]
    lengths = np.diff(offsets)
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights[lengths > 1]).tolist():
        bucket_rows = np.flatnonzero(heights == height)
        columns = np.arange(1 << height)
        batch_size = max(_LEAF_BATCH_SIZE >> height, 1)
        for rows in np.split(
            bucket_rows, range(batch_size, len(bucket_rows), batch_size)
        ):
            token_mask = columns < lengths[rows, None]
            positions = (offsets[rows, None] + columns)[token_mask]
            padded = np.full(token_mask.shape, NO_TOKEN)
            padded[token_mask] = tokens[positions]
            if len(rows) >= _MIN_TREES_PER_BATCH:
                merged = merge_many(padded, table)
            else:
                merged = np.array(
                    [merge_one(piece, table) for piece in padded.tolist()]
                )
            tokens[positions] = merged[token_mask]
    is_token = tokens != NO_TOKEN
    return list_column(
        tokens[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]
    )
