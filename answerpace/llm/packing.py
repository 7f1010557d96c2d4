"""Sequence packing: concatenate document tokens and split them into fixed-length sequences.

The first pass materializes each document's tokens with their offset within the partition. Prefix
sums over the partition totals convert these to global offsets, and the second pass splits at
multiples of the sequence length. Tokens are never shuffled, and only the last sequence can be short.

Tokens are stored in ``ids``, a binary column of little-endian unsigned 32-bit integers.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerpace.llm.arrays import binary_column, byte_view, list_view, ranges
from answerpace.llm.documents import doc_id, text_bytes
from answerpace.llm.tasks import (
    Columns,
    cached_for_step,
    map_partitions,
    map_slices,
    iter_slices,
)
from answerpace.llm.tokenizing import ColumnTokenizer
from answerpace.llm.vocabulary import TOKENIZER_SLICE_SIZE, broadcast_vocabulary
from answerpace.sources.scratch import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")


@cached_for_step
def _load_encoder(
    definition: bytes, word_by_word: bool
) -> Callable[[pa.Array], pa.Array]:
    tokenizer = ColumnTokenizer(definition)
    return tokenizer.encode_word_by_word if word_by_word else tokenizer.encode


def _tokenize_with_offsets(
    docs: DataFrame, tokenizer_path: str, eos_id: int, word_by_word: bool
) -> DataFrame:
    """Return ``(doc_id, position, ids)``, where ``position`` is the row's global token offset."""
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        token_count = 0
        for batch in batches:
            for rows in iter_slices(batch, "text", TOKENIZER_SLICE_SIZE):
                ids, offsets = list_view(
                    _load_encoder(definition.value, word_by_word)(rows["text"])
                )
                ids = np.insert(
                    ids.to_numpy().astype(TOKEN_ID_DTYPE), offsets[1:], eos_id
                )
                offsets += np.arange(len(offsets))
                packed_ids = binary_column(
                    ids.view(np.uint8), offsets * TOKEN_ID_DTYPE.itemsize
                )
                partition_ids = np.full(len(rows), partition_id)
                yield [
                    rows["doc_id"],
                    partition_ids,
                    token_count + offsets[:-1],
                    np.diff(offsets),
                    packed_ids,
                ]
                token_count += offsets[-1]

    # Materialize so that partition ids and offsets stay valid across task retries.
    schema = "doc_id bigint, part int, in_part bigint, tokens bigint, ids binary"
    tokenized = materialize(
        map_partitions(docs.select(doc_id(), text_bytes()), tokenize, schema)
    )

    # The global window and the broadcast hold only one row per input partition.
    partition_totals = tokenized.groupBy("part").agg(F.sum("tokens").alias("total"))
    preceding_tokens = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    partition_offsets = F.broadcast(
        partition_totals.select("part", preceding_tokens.alias("base"))
    )
    position = (F.col("base") + F.col("in_part")).alias("position")
    return tokenized.join(partition_offsets, "part").select("doc_id", position, "ids")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = 2048,
    word_by_word: bool = False,
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per segment.

    Each segment has a ``doc_id``, its ``start`` in the document, its ``length`` and ``ids``, the
    document's ``doc_tokens``, and its ``sequence_id`` and ``offset`` in that sequence. Documents
    are packed in input order and terminated with ``eos_id``; null or empty text yields only that
    token. Input rows are not deduplicated.

    Set ``word_by_word`` for a tokenizer that drops whitespace and never merges across it. This
    produces the same ids while tokenizing each distinct word only once.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")

    def split_into_segments(rows: pa.RecordBatch) -> Columns:
        data, offsets = byte_view(rows["ids"])
        doc_tokens = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
        position = rows["position"].to_numpy()
        first_sequence = position // sequence_length
        n_segments = (position + doc_tokens - 1) // sequence_length - first_sequence + 1
        row_idx = np.repeat(np.arange(len(rows)), n_segments)
        sequence_id = ranges(first_sequence, n_segments)
        window_start = sequence_id * sequence_length - position[row_idx]
        start = np.maximum(window_start, 0)
        length = np.minimum(window_start + sequence_length, doc_tokens[row_idx]) - start
        ids = binary_column(
            data,
            np.append(offsets[row_idx] + start * TOKEN_ID_DTYPE.itemsize, len(data)),
        )
        offset = start - window_start
        return [
            rows["doc_id"].take(row_idx),
            start,
            length,
            ids,
            doc_tokens[row_idx],
            sequence_id,
            offset,
        ]

    return map_slices(
        _tokenize_with_offsets(docs, tokenizer_path, eos_id, word_by_word),
        split_into_segments,
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
        "sequence_id bigint, offset bigint",
        sized_by="ids",
        size=TOKENIZER_SLICE_SIZE,
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Build ``(sequence_id, n_tokens, ids, boundaries)`` from :func:`pack_documents` segments.

    A short sequence is padded to ``sequence_length`` unless its own length is a power of two.
    """
    segment = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(segment)).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    pad = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded = F.rpad(ids, sequence_length * TOKEN_ID_DTYPE.itemsize, pad)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("boundaries"),
    )
