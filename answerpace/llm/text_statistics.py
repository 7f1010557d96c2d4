"""Per-document character, word and repetition statistics for any whitespace-delimited script."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from answerpace.llm.arrays import (
    run_start_mask,
    offsets_to_row_indices,
    run_bounds,
    window_hashes,
    window_starts,
)
from answerpace.llm.documents import doc_id, text_bytes
from answerpace.llm.tasks import map_slices
from answerpace.llm.words import Words

# ASCII character classes. Any other ASCII character is classified as a symbol.
_CHARS_BY_CLASS = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "punctuation": ".,;:?'\"-()",
    "space": " \t\x0b\x0c\r",
    "line_break": "\n",
}
_CHAR_CLASSES = [*_CHARS_BY_CLASS, "symbol", "non_ascii"]
_CHAR_CLASS_BY_BYTE = np.repeat(
    np.uint8([_CHAR_CLASSES.index("symbol"), _CHAR_CLASSES.index("non_ascii")]), 128
)
for _kind, _members in enumerate(_CHARS_BY_CLASS.values()):
    _CHAR_CLASS_BY_BYTE[list(_members.encode())] = _kind


def _count_occurrences(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and occurrence count of each distinct (row, hash) pair."""
    first, last = run_bounds(
        run_start_mask(np.sort(rows.astype(np.uint64) << 44 | hashes >> 20))
    )
    return rows[first], last - first + 1


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text statistics keyed by name; all are 0 for an empty text.

    Ratios are square-root transformed and sizes are log transformed to even out their spread.
    """
    words, n_texts = Words.of(texts), len(texts)
    n_bytes = np.diff(words.byte_offsets)
    n_words = np.diff(words.offsets)
    rows = offsets_to_row_indices(words.offsets)
    lengths = words.ends - words.starts
    word_hashes = words.hashes()
    char_classes = _CHAR_CLASS_BY_BYTE[words.data]

    def average_per_word(
        values: np.ndarray, row_indices: np.ndarray = rows
    ) -> np.ndarray:
        return np.bincount(row_indices, values, n_texts) / np.maximum(n_words, 1)

    bins = (
        offsets_to_row_indices(words.byte_offsets) * len(_CHAR_CLASSES) + char_classes
    )
    class_counts = (
        np.bincount(bins, minlength=n_texts * len(_CHAR_CLASSES))
        .reshape(-1, len(_CHAR_CLASSES))
        .T
    )
    ratios = {
        f"{char_class}_bytes": n / np.maximum(n_bytes, 1)
        for char_class, n in zip(_CHAR_CLASSES, class_counts)
    }
    ratios["short_words"] = average_per_word(lengths <= 3)
    ratios["long_words"] = average_per_word(lengths > 20)
    ratios["words_from_symbol"] = average_per_word(
        char_classes[words.starts] == _CHAR_CLASSES.index("symbol")
    )
    ratios["words_to_symbol"] = average_per_word(
        char_classes[words.ends - 1] == _CHAR_CLASSES.index("symbol")
    )
    ratios["stuttered_words"] = average_per_word(~run_start_mask(rows, word_hashes))

    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, *_count_occurrences(rows, word_hashes))
    ratios["commonest_word"] = top_word_counts / np.maximum(n_words, 1)
    for ngram_size in (1, 2, 5):
        ngram_rows, starts = window_starts(words.offsets, ngram_size)
        ngram_rows, counts = _count_occurrences(
            ngram_rows, window_hashes(word_hashes, ngram_size)[starts]
        )
        ratios[f"repeated_{ngram_size}_grams"] = average_per_word(
            counts - 1, ngram_rows
        )

    sizes = {"words": n_words, "word_length": average_per_word(lengths)}
    return {
        **{f"log_{name}": np.log1p(size) for name, size in sizes.items()},
        **{name: np.sqrt(ratio) for name, ratio in ratios.items()},
    }


STATISTIC_NAMES = list(compute_text_statistics(pa.array([b""])))


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and one column per entry in :data:`STATISTIC_NAMES` for every row."""
    return map_slices(
        docs.select(doc_id(), text_bytes()),
        lambda batch: [
            batch["doc_id"],
            *compute_text_statistics(batch["text"]).values(),
        ],
        ", ".join(["doc_id bigint", *(f"{name} float" for name in STATISTIC_NAMES)]),
    )
