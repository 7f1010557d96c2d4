"""Detect toxic documents and spans with a conditional random field (CRF).

The CRF is trained on labelled tokens from a bounded sample. Corpora rarely have token-level labels,
so weak labels are derived: a token is toxic if it has a toxic feature and its document is toxic,
and clean otherwise. Each task then runs forward-backward over its full texts. The marginals give
the spans, and a logistic calibrator maps their aggregates to a document-level toxicity probability.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerpace.llm.arrays import (
    run_start_mask,
    mix64,
    run_bounds,
    span_column,
    window_hashes,
    window_starts,
)
from answerpace.llm.crf import Crf, minimize
from answerpace.llm.documents import SPANS_TYPE, doc_id, row_struct, text_or_empty
from answerpace.llm.tasks import Columns, map_slices, struct_from_slices
from answerpace.llm.toxic_tokens import Tokens, select_toxic_features
from answerpace.llm.words import Words
from answerpace.operators.rows import union_all
from answerpace.sources.scratch import materialize

THRESHOLD = 0.5
_PREDICTION_SCHEMA = f"score double, spans {SPANS_TYPE}"
# The CRF trains on excerpts of this many tokens: all with a toxic feature, and a sample of the rest.
_EXCERPT_TOKENS = 8
_PLAIN_DOWNSAMPLE_FACTOR = 32
_CALIBRATION_FOLDS = 4
_NEGLIGIBLE = 0.01
_PASSAGE_TOKENS = 200


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _summarize_marginals(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, peak tag confidence, toxic term count and density."""
    candidates = tokens.first_uses(np.flatnonzero(marginals > _NEGLIGIBLE))
    rows = tokens.rows[candidates]
    probs = marginals[candidates]
    offsets = tokens.words.offsets
    max_confidence = np.zeros(tokens.n_texts)
    np.maximum.at(max_confidence, rows, -np.log(1 + 1e-4 - probs))
    expected_count = np.bincount(rows, probs, tokens.n_texts)
    density = expected_count / np.maximum(np.diff(offsets), _PASSAGE_TOKENS / 2)

    # Also measure the passage after each candidate, so a long text cannot dilute a toxic passage.
    cumulative_probs = np.cumsum(probs)
    last = (
        np.searchsorted(
            candidates, np.minimum(candidates + _PASSAGE_TOKENS, offsets[rows + 1])
        )
        - 1
    )
    np.maximum.at(
        density, rows, (cumulative_probs[last] - cumulative_probs) / _PASSAGE_TOKENS
    )
    return np.column_stack(
        [
            np.ones(tokens.n_texts),
            max_confidence,
            *np.log1p([expected_count, 100 * density]),
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger with its feature index (``known``) and calibrator coefficients (``link``)."""

    known: pd.Index
    tagger: Crf
    link: np.ndarray

    def judge(self, texts: pa.Array) -> Columns:
        """Return each text's score and its spans of likely toxic tokens, as code point ranges."""
        tokens = Tokens(texts)
        chains = tokens.chains(self.known, slice(None), tokens.rows)
        marginals = self.tagger.infer(chains).marginals()
        toxic_indices = np.flatnonzero(marginals >= THRESHOLD)
        runs = run_bounds(
            run_start_mask(
                tokens.rows[toxic_indices],
                toxic_indices - np.arange(len(toxic_indices)),
            )
        )
        first, last = (toxic_indices[bound] for bound in runs)
        rows = tokens.rows[first]
        starts = tokens.characters(rows, tokens.words.starts[first])
        ends = tokens.characters(rows, tokens.words.ends[last])
        doc_features = _summarize_marginals(tokens, marginals)
        scores = _sigmoid(doc_features @ self.link) * (
            np.diff(tokens.words.offsets) > 0
        )
        return [scores, span_column(rows, starts, ends, len(texts))]

    @classmethod
    def blind(cls) -> "ToxicityModel":
        """Return a fallback model that scores every text 0."""
        null_tagger = Crf(np.empty(0), -np.inf, 0)
        return cls(
            pd.Index(np.empty(0, np.uint64)), null_tagger, np.array([-np.inf, 0, 0, 0])
        )

    @classmethod
    def fit(
        cls, texts: pa.Array, is_toxic: np.ndarray, weights: np.ndarray
    ) -> "ToxicityModel":
        """Train on labelled texts, with sample ``weights`` that restore the true class balance."""
        dedup_mask = _near_dedup_mask(texts)
        tokens = Tokens(texts.filter(dedup_mask))
        is_toxic = is_toxic[dedup_mask]
        weights = weights[dedup_mask]
        feature_index, tagger = _fit_tagger(
            tokens, is_toxic, np.ones(len(tokens.rows), bool)
        )
        if feature_index.empty:
            return cls.blind()

        # Calibrate on out-of-fold marginals, which reflect how the tagger behaves on unseen texts.
        folds = tokens.rows % _CALIBRATION_FOLDS
        oof_marginals = np.empty(len(tokens.rows))
        for fold in range(_CALIBRATION_FOLDS):
            fold_features, fold_tagger = _fit_tagger(tokens, is_toxic, folds != fold)
            chains = tokens.chains(fold_features, folds == fold, tokens.rows)
            oof_marginals[folds == fold] = fold_tagger.infer(chains).marginals()
        return cls(
            feature_index,
            tagger,
            _fit_calibrator(
                _summarize_marginals(tokens, oof_marginals), is_toxic, weights
            ),
        )


def _fit_tagger(
    tokens: Tokens, is_toxic: np.ndarray, train_mask: np.ndarray
) -> tuple[pd.Index, Crf]:
    """Weakly label the training tokens and fit a CRF on all features of terms flagged as toxic."""
    is_flagged_term = np.isin(
        tokens.features, select_toxic_features(tokens, is_toxic, train_mask)
    ).any(axis=1)
    feature_index = pd.Index(np.unique(tokens.features[is_flagged_term]))
    is_flagged_token = is_flagged_term[tokens.terms]
    excerpt_ids = np.cumsum(
        run_start_mask(tokens.rows, np.arange(len(is_flagged_token)) // _EXCERPT_TOKENS)
    )
    in_flagged_excerpt = (np.bincount(excerpt_ids, is_flagged_token) > 0)[excerpt_ids]
    sample_mask = train_mask & (
        in_flagged_excerpt | (excerpt_ids % _PLAIN_DOWNSAMPLE_FACTOR == 1)
    )
    tags = is_flagged_token[sample_mask] & is_toxic[tokens.rows[sample_mask]]
    weights = np.where(in_flagged_excerpt[sample_mask], 1.0, _PLAIN_DOWNSAMPLE_FACTOR)
    return feature_index, Crf.fit(
        tokens.chains(feature_index, sample_mask, excerpt_ids),
        tags,
        weights,
        len(feature_index),
    )


def _near_dedup_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask keeping one text per MinHash, as near-duplicates would inflate word counts."""
    words = Words.of(texts, lower_case=True)
    rows, starts = window_starts(words.offsets, 5)
    min_hashes = ~np.arange(len(texts), dtype=np.uint64)
    np.minimum.at(min_hashes, rows, mix64(window_hashes(words.hashes(), 5)[starts]))
    return ~pd.Index(min_hashes).duplicated()


def _fit_calibrator(
    doc_features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    def objective(coef: np.ndarray) -> tuple[float, np.ndarray]:
        logits = doc_features @ coef
        loss = (
            weights @ (np.logaddexp(0, logits) - logits * is_toxic) + 0.05 * coef @ coef
        )
        return (
            loss,
            (weights * (_sigmoid(logits) - is_toxic)) @ doc_features + 0.1 * coef,
        )

    return minimize(objective, doc_features.shape[1])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Train on a sample of the ``docs`` that have a ``(doc_id, label)`` row in ``labels``.

    The sample is selected by hash and limited to ``max_documents`` full texts and ``max_bytes`` in
    total. A quarter of the document limit is reserved for toxic texts. Texts larger than a sixteenth
    of ``max_bytes`` are excluded. If the sample yields no toxic features, for example because it
    has only one class, every score is 0.
    """
    class_limits = {1: max_documents // 4, 0: max_documents - max_documents // 4}
    hashed_labels = materialize(
        labels.select("doc_id", "label", F.xxhash64("doc_id").alias("lot"))
    )
    sampled_labels = union_all(
        hashed_labels.where(F.col("label") == label).orderBy("lot").limit(limit)
        for label, limit in class_limits.items()
    )
    text_bytes = F.octet_length("text")
    examples = (
        docs.select(doc_id(), "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("text", _valid_text())
        .where(text_bytes <= max_bytes // 16)
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    # The unpartitioned window is safe because it holds at most `max_documents` rows.
    cumulative_bytes = F.sum(text_bytes).over(
        Window.orderBy(F.xxhash64("doc_id", "label"), "doc_id")
    )
    sample = (
        examples.withColumn("filled", cumulative_bytes)
        .where(F.col("filled") <= max_bytes)
        .toArrow()
    )

    is_toxic = sample["label"].to_numpy() == 1
    toxic_rate = hashed_labels.agg(F.avg("label")).first()[0]
    if not is_toxic.any():
        return ToxicityModel.blind()
    class_priors = np.where(is_toxic, toxic_rate, 1 - toxic_rate)
    weights = class_priors / np.where(is_toxic, is_toxic.mean(), 1 - is_toxic.mean())
    return ToxicityModel.fit(sample["text"].combine_chunks(), is_toxic, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, spans)`` for every row.

    The score is the probability that the text is toxic. It depends only on the full text, so
    identical texts get the same score. ``spans`` are the toxic code point ranges, zero-based and
    end-exclusive. A text without tokens, such as a null or empty one, has no spans and scores 0.
    """
    return map_slices(
        docs.select(doc_id(), _valid_text()),
        lambda batch: [batch["doc_id"], *model.judge(batch["text"])],
        f"doc_id bigint, {_PREDICTION_SCHEMA}",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows whose :func:`score_toxicity` is below ``threshold``, without a shuffle."""
    prediction = struct_from_slices(
        docs.sparkSession,
        lambda batch: model.judge(batch["text"]),
        _PREDICTION_SCHEMA,
        text=_valid_text(),
    )
    scored = docs.select(row_struct(), prediction.alias("verdict"))
    return scored.where(F.col("verdict.score") < threshold).select("row.*")
