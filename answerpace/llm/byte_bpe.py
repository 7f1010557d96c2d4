"""Byte-level BPE encoding and decoding of a corpus, without a shuffle.

The ranks are broadcast. Each task pre-tokenizes its texts, merges each distinct piece once in a
segment tree (see :mod:`answerpace.llm.merge_trees`) and concatenates the token ids.
"""

import base64
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.llm.arrays import (
    binary_column,
    byte_view,
    list_column,
    list_view,
    lengths_to_offsets,
)
from answerpace.llm.documents import doc_id, text_bytes
from answerpace.llm.merge_trees import MergeTable, merge_pieces
from answerpace.llm.tasks import Columns, cached_for_step, map_slices
from answerpace.llm.vocabulary import TOKENIZER_SLICE_SIZE, broadcast_vocabulary
from answerpace.llm.words import WordTokenCache

# The published GPT-2 pre-tokenization pattern. Merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible UTF-8 lead bytes of whitespace. A space before any other byte starts a new piece.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class Codec:
    """A BPE codec for Arrow columns. Each line of the rank file is a base64 token and its rank."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        self._table = MergeTable(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._memo = WordTokenCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = byte_view(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = is_boundary[
            offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        return self._memo.encode(
            binary_column(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        matches = [
            self._split(word.decode(errors="replace")) for word in words.to_numpy(False)
        ]
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.large_binary()
        ).dictionary_encode()
        # A piece in the vocabulary maps directly to its id, even if no merge sequence produces it.
        vocab_ids = pc.index_in(pieces.dictionary, self._tokens)
        encoded = pc.if_else(
            vocab_ids.is_valid(),
            list_column(vocab_ids.fill_null(0), np.arange(len(vocab_ids) + 1)),
            merge_pieces(pieces.dictionary, self._table),
        )
        ids, piece_offsets = list_view(encoded.take(pieces.indices))
        return list_column(
            ids, piece_offsets[lengths_to_offsets(list(map(len, matches)))]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes; null if any id is not in the vocabulary."""
        ids, offsets = list_view(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        return pc.binary_join(
            list_column(tokens, offsets), pa.scalar(b"", pa.large_binary())
        )


@cached_for_step
def _load_codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def _broadcast_codec(spark: SparkSession, ranks_path: str) -> Callable[[], Codec]:
    rank_file = broadcast_vocabulary(spark, ranks_path)
    return lambda: _load_codec(rank_file.value)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each row as ``(doc_id, ids)``, with no special-token handling.

    Null or empty text produces no ids. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_codec = _broadcast_codec(docs.sparkSession, ranks_path)
    return map_slices(
        docs.select(doc_id(), text_bytes()),
        lambda batch: [batch["doc_id"], get_codec().encode(batch["text"])],
        "doc_id bigint, ids array<int>",
        size=TOKENIZER_SLICE_SIZE,
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row to ``(doc_id, decoded)``; ``decoded`` is binary.

    A null list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, ranks_path)
    return map_slices(
        encoded.select(doc_id(), F.col("ids").cast("array<int>").alias("ids")),
        lambda batch: [batch["doc_id"], get_codec().decode(batch["ids"])],
        "doc_id bigint, decoded binary",
        sized_by="ids",
    )


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass, returning ``(doc_id, ids, decoded)``."""
    get_codec = _broadcast_codec(docs.sparkSession, ranks_path)

    def round_trip(batch: pa.RecordBatch) -> Columns:
        ids = get_codec().encode(batch["text"])
        return [batch["doc_id"], ids, get_codec().decode(ids)]

    return map_slices(
        docs.select(doc_id(), text_bytes()),
        round_trip,
        "doc_id bigint, ids array<int>, decoded binary",
        size=TOKENIZER_SLICE_SIZE,
    )
