import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from answerpace.llm.jobs import PACKING_TOKENIZER_FILE
from answerpace.llm.packing import TOKEN_ID_DTYPE, assemble_sequences, pack_documents
from answerpace.llm.vocabulary import vocabulary_path
from tests.llm.corpora import to_multiset, frame, edge_case_rows, with_clashing_columns


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()


@pytest.mark.parametrize(
    ("file_name", "word_by_word"),
    [(PACKING_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_packed_pieces_are_contiguous_and_reconstruct_documents(
    spark, file_name, word_by_word
):
    rng = random.Random(4)
    parts = [*"aeΣ's1.é\u0301  \n\x0b\x1c\x85\u00a0", "'ll", "<|endoftext|>", "the"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(200)]
    rows = [*enumerate(texts), *edge_case_rows()]
    path = vocabulary_path(file_name)
    pieces = pack_documents(
        with_clashing_columns(frame(spark, rows)), path, 1, 64, word_by_word
    )

    position, documents = 0, []
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert divmod(position, 64) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(unpack_ids(piece.ids)) <= 64 - piece.offset
        if piece.start == 0:
            documents.append([piece.doc_id, piece.doc_tokens])
        assert documents[-1][:2] == [piece.doc_id, piece.doc_tokens]
        assert piece.start == len(documents[-1]) - 2
        documents[-1] += unpack_ids(piece.ids)
        position += piece.length

    tokenizer = Tokenizer.from_file(path)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    assert to_multiset(documents) == to_multiset(
        (row[0], len(ids), *ids) for row, ids in zip(rows, expected_ids)
    )


@pytest.mark.parametrize(
    ("documents", "last"), [(11, [1, 1, 1, 7, 7, 7, 7, 7]), (12, [1] * 4)]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, documents, last):
    docs = frame(spark, [(doc_id, "") for doc_id in range(documents)])
    pieces = pack_documents(
        docs, vocabulary_path(PACKING_TOKENIZER_FILE), 1, 8, word_by_word=True
    )
    full_seq, last_seq = (
        assemble_sequences(pieces, 7, 8).orderBy("sequence_id").collect()
    )
    assert (unpack_ids(full_seq.ids), unpack_ids(last_seq.ids)) == ([1] * 8, last)
    assert [piece.doc_id for piece in last_seq.boundaries] == list(range(8, documents))


def test_empty_table(spark):
    pieces = pack_documents(
        frame(spark, []), vocabulary_path(PACKING_TOKENIZER_FILE), 1
    )
    assert pieces.collect() == assemble_sequences(pieces, 0).collect() == []
