"""Tokenization of text columns using a serialized ``tokenizers`` definition."""

import json
import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from answerpace.llm.arrays import binary_column, byte_view
from answerpace.llm.words import TOKEN_IDS_TYPE, WordTokenCache, Words

_TEXT_BATCH_SIZE = 4096

# A plain word is Latin-1 letters followed by ASCII punctuation. The pattern matches UTF-8 bytes.
_PLAIN_WORD_PATTERN = rf"^([A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])*[{re.escape(string.punctuation)}]*$"

# Normalizer and pre-tokenizer of lowercasing word-level tokenizers. They split a plain word between
# its letters and its punctuation, and map each character independently of context.
_WORD_SPLITTING_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def _is_plain_word(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(False)


class ColumnTokenizer:
    """Encodes binary columns without adding special tokens; invalid UTF-8 is read as U+FFFD."""

    def __init__(self, definition: bytes):
        # Disable parallelism because Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = self._plain_spellings(json.loads(definition))
        self._words = WordTokenCache(
            self._encode_words if self._spellings else self.encode
        )
        self._pieces = WordTokenCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts[start : start + _TEXT_BATCH_SIZE].to_numpy(False)
            strings = [text.decode(errors="replace") for text in batch]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)

    def encode_word_by_word(self, texts: pa.Array) -> pa.Array:
        """A faster :meth:`encode` for tokenizers that drop whitespace and never merge across it."""
        words = Words.of(texts)
        return self._words.encode(words.column(), words.offsets)

    def _plain_spellings(self, definition: dict) -> dict[int, str]:
        """Map plain-word characters to their pre-tokenized form, or return ``{}`` if that is unsafe."""
        if any(
            definition.get(step) != expected
            for step, expected in _WORD_SPLITTING_CONFIG.items()
        ):
            return {}
        normalize = self._tokenizer.normalizer.normalize_str
        added_tokens = [
            normalize(token["content"]) for token in definition.get("added_tokens", [])
        ]
        if _is_plain_word(pa.array(added_tokens, pa.binary())).any():
            return {}
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        code_points = np.flatnonzero(
            _is_plain_word(pa.array(map(chr, range(256)), pa.binary()))
        ).tolist()
        return {
            code_point: pre_tokenize(normalize(chr(code_point)))[0][0]
            for code_point in code_points
        }

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, passing plain ones directly to the model at a quarter of the full cost."""
        is_plain = _is_plain_word(words)
        plain_words = pc.ascii_lower(words.filter(is_plain).cast(pa.large_string()))
        data, offsets = byte_view(plain_words)
        n_letter_bytes = pc.binary_length(
            pc.ascii_rtrim(plain_words, string.punctuation)
        ).to_numpy()
        piece_offsets = np.append(
            np.column_stack([offsets[:-1], offsets[:-1] + n_letter_bytes]), len(data)
        )
        plain_ids = self._pieces.encode(
            binary_column(data, piece_offsets), np.arange(0, len(piece_offsets), 2)
        )

        ids = pa.concat_arrays([plain_ids, self.encode(words.filter(~is_plain))])
        input_order = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return ids.take(input_order)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        pre_tokenized = (
            piece.decode().translate(self._spellings)
            for piece in pieces.to_numpy(False)
        )
        return pa.array(
            [[token.id for token in tokenize(piece)] for piece in pre_tokenized],
            TOKEN_IDS_TYPE,
        )
