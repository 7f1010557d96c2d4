"""Tokenization and features for the toxicity tagger, with weak supervision from document labels."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from answerpace.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
)
from answerpace.llm.crf import TokenSequences
from answerpace.llm.words import Words, is_between

_STEM_BYTES = (4, 5, 6, 7, 8)
# Feature selection thresholds: how many times more frequent a feature must be in toxic documents than
# in clean ones, and the log-likelihood ratio needed for that to be significant among all features.
_MIN_LIFT = 12
_MIN_EVIDENCE = 9


def _is_token_byte(data: np.ndarray) -> np.ndarray:
    """Flag ASCII alphanumerics and all non-ASCII bytes outside two punctuation and symbol ranges."""
    mask = is_between(data | 32, "a", "z") | is_between(data, "0", "9") | (data >= 0x80)
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[np.add.outer(np.flatnonzero(data == lead_byte), np.arange(length))] = False
    return mask


class Tokens:
    """The tokens of a batch of texts. Tokens that match when lowercased share an id in ``terms``.

    The ``features`` of a term are hashes of the term and of its stems.
    """

    def __init__(self, texts: pa.Array):
        self.words = Words.of(texts, in_word=_is_token_byte)
        self.rows = offsets_to_row_indices(self.words.offsets)
        self.n_texts = len(texts)
        encoded = self.words.column().dictionary_encode()
        lowercased = pc.utf8_lower(
            encoded.dictionary.cast(pa.large_string())
        ).dictionary_encode()
        self.terms = lowercased.indices.to_numpy()[encoded.indices.to_numpy()]

        terms = Words.of(lowercased.dictionary)
        lengths = terms.ends - terms.starts
        stem_hashes = (
            mix64(mix64(terms.packed(terms.starts, lengths.clip(0, n))) + n)
            for n in _STEM_BYTES
        )
        self.features = np.column_stack([terms.hashes(), *stem_hashes])

    def chains(
        self,
        feature_index: pd.Index,
        selection: np.ndarray | slice,
        seq_ids: np.ndarray,
    ) -> TokenSequences:
        """Group the selected tokens into sequences by ``seq_ids``, keeping features in ``feature_index``."""
        feature_ids = feature_index.get_indexer(self.features.ravel()).reshape(
            self.features.shape
        )
        counts = (feature_ids >= 0).sum(axis=1)
        terms = self.terms[selection]
        token_indices = np.flatnonzero(counts[terms])
        terms = terms[token_indices]
        features = feature_ids[feature_ids >= 0][
            ranges(lengths_to_offsets(counts)[terms], counts[terms])
        ]
        return TokenSequences(
            ~run_start_mask(seq_ids[selection]),
            np.repeat(token_indices, counts[terms]),
            features,
        )

    def first_uses(self, token_indices: np.ndarray) -> np.ndarray:
        """Deduplicate ``token_indices`` by text and term, keeping the first occurrence."""
        keys = self.rows[token_indices] * len(self.features) + self.terms[token_indices]
        return token_indices[~pd.Index(keys).duplicated()]

    def characters(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert batch-wide byte offsets to code point offsets within each text."""
        continuations = np.flatnonzero(self.words.data & 0xC0 == 0x80)
        base = self.words.byte_offsets[rows]
        n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, base
        )
        return positions - base - n_continuations


def select_toxic_features(
    tokens: Tokens, is_toxic: np.ndarray, token_mask: np.ndarray
) -> pd.Index:
    """Select features that indicate toxicity among tokens in ``token_mask``. A term counts once per text."""
    occurrences = tokens.first_uses(np.flatnonzero(token_mask))
    in_toxic = is_toxic[tokens.rows[occurrences]]
    if in_toxic.all() or not in_toxic.any():
        return pd.Index(np.empty(0, np.uint64))
    feature_ids, features = pd.factorize(tokens.features.ravel())

    def count_features(mask: np.ndarray) -> np.ndarray:
        term_counts = np.bincount(
            tokens.terms[occurrences[mask]], minlength=len(tokens.features)
        )
        return np.bincount(
            feature_ids, np.repeat(term_counts, tokens.features.shape[1])
        )

    toxic_counts = count_features(in_toxic)
    clean_counts = count_features(~in_toxic)
    toxic_rate = in_toxic.mean()
    log_likelihood_ratio = sum(
        observed
        * np.log(
            np.maximum(observed, 1)
            / (np.maximum(toxic_counts + clean_counts, 1) * expected_rate)
        )
        for observed, expected_rate in (
            (toxic_counts, toxic_rate),
            (clean_counts, 1 - toxic_rate),
        )
    )
    meets_min_lift = toxic_counts / toxic_rate >= _MIN_LIFT * clean_counts / (
        1 - toxic_rate
    )
    return pd.Index(features[meets_min_lift & (log_likelihood_ratio >= _MIN_EVIDENCE)])
