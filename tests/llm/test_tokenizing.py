import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, normalizers

from answerpace.llm.jobs import PACKING_TOKENIZER_FILE
from answerpace.llm.tokenizing import ColumnTokenizer
from answerpace.llm.vocabulary import vocabulary_path
from answerpace.llm.words import Words


@pytest.fixture
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER_FILE))


def assert_same_ids(tokenizer: Tokenizer, *batches: list[str]) -> None:
    encode = ColumnTokenizer(tokenizer.to_str().encode()).encode_word_by_word
    for texts in batches:
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encode(pa.array(texts, pa.binary())).to_pylist() == expected


def test_all_latin1_character_pairs(tokenizer):
    characters = list(map(chr, range(0x100)))
    assert_same_ids(
        tokenizer, [f"{a}{b} x{a}{b}" for a in characters for b in characters]
    )


def test_contractions_combining_marks_and_special_tokens(tokenizer):
    rng = random.Random(5)
    parts = [*"JIaeßÉΣ1   \u0301\u030c\u0338\u00a0", *string.punctuation]
    parts += ["'S", "'ll", "The", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(9000)]
    assert_same_ids(tokenizer, texts[:6000], texts[3000:])


def test_batches_with_missing_word_types(tokenizer):
    assert_same_ids(
        tokenizer, [""], ["17"], ["word"], ["..."], ["Word"], ["word 17"], [" "], []
    )


def test_sample_documents(tokenizer, sample_dir):
    texts = (
        pq.read_table(Path(sample_dir, "documents.parquet"))["text"]
        .fill_null("")
        .to_pylist()
    )
    assert_same_ids(tokenizer, texts[::2], texts[1::2])


def test_matches_added_token_inside_word(tokenizer):
    tokenizer.add_tokens(["qzq"])
    assert_same_ids(tokenizer, ["aqzqa, QZQ."])


def test_respects_custom_normalizer(tokenizer):
    tokenizer.normalizer = normalizers.NFD()
    assert_same_ids(tokenizer, ["Café, THE end."])


def test_hash_collisions_do_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    assert_same_ids(tokenizer, ["one two, three"], ["three four. one"], ["two four"])
