import base64
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from answerpace.llm.byte_bpe import (
    SPLIT_PATTERN,
    Codec,
    decode,
    encode,
    encode_and_decode,
)
from answerpace.llm.jobs import BYTE_RANKS_FILE
from answerpace.llm.merge_trees import MergeTable, merge_pieces
from answerpace.llm.vocabulary import vocabulary_path
from tests.llm.corpora import to_multiset, frame, edge_case_rows, with_clashing_columns


def library_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(vocabulary_path(BYTE_RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks_path():
    return vocabulary_path(BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def codec(ranks_path):
    return Codec(Path(ranks_path).read_bytes())


@pytest.fixture(scope="module")
def expected():
    return library_encoding().encode_ordinary


@pytest.mark.parametrize("copies", [1, 40])
def test_merges_lowest_rank_first_and_leftmost_on_ties(copies):
    ranks = {bytes([value]): value for value in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
    }
    merged = merge_pieces(
        pa.array([b"abc", b"aaa", b"", b"z"] * copies), MergeTable(ranks)
    )
    assert merged.to_pylist() == [[97, 256], [258, 97], [], [122]] * copies


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("aest'lE19.é漢🙂  \n\t\x1c\x85\u00a0\u2003\u3000\u0301\x00"), min_size=1
    )
)
def test_token_ids_match_tiktoken_and_round_trip(codec, expected, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_common_scripts_and_all_whitespace_match_tiktoken(codec, expected):
    texts = [
        f"a{c}1{c}.  {c} {c}{c}"
        for c in map(chr, [*range(0x800), *range(0x1680, 0x3100)])
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected, texts))


def test_very_long_pieces_match_tiktoken(codec, expected):
    rng = random.Random(3)
    texts = ["a" * 30_001, " " * 9000, "".join(rng.choices("etaoinshr", k=30_000))]
    texts += ["".join(rng.choices("abé", k=rng.randrange(300))) for _ in range(300)]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected, texts))


def test_edge_case_rows_round_trip(spark, ranks_path, expected):
    rows = [*edge_case_rows(), (1, "no <|endoftext|> is special")]
    encoded = encode(with_clashing_columns(frame(spark, rows)), ranks_path)
    assert to_multiset(
        (doc_id, *ids) for doc_id, ids in encoded.collect()
    ) == to_multiset((doc_id, *expected(text or "")) for doc_id, text in rows)
    assert to_multiset(decode(encoded, ranks_path)) == to_multiset(
        (i, (text or "").encode()) for i, text in rows
    )


def test_decode_handles_null_empty_and_invalid_token_ids(spark, ranks_path):
    rows = [(1, None), (2, []), (3, [5, None]), (4, [-1]), (5, [10**6])]
    decoded = decode(frame(spark, rows, "doc_id bigint, ids array<int>"), ranks_path)
    assert dict(decoded.collect()) == {1: b"", 2: b"", 3: None, 4: None, 5: None}


def test_empty_table(spark, ranks_path):
    assert encode_and_decode(frame(spark, []), ranks_path).collect() == []
