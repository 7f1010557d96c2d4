"""A quality classifier: kernel ridge regression on document statistics, then calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-length
dot product. Each partition computes partial sums of the normal equations, so all labelled rows are
used and only one small system is solved. Isotonic regression on leave-one-out scores then maps the
ridge score to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.llm.tasks import Columns, map_partitions
from answerpace.llm.text_statistics import STATISTIC_NAMES, document_statistics
from answerpace.operators.joins import skewed_join
from answerpace.sources.scratch import materialize

# Clip z-scores so that one outlier statistic cannot drive a document's kernel similarity to zero.
_MAX_Z_SCORE = 4
_ROW_BATCH_SIZE = 2048
_CALIBRATION_STEPS = 256


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose dot product approximates ``exp(-|x - y|^2 / (2 * bandwidth^2))``.

    ``x`` and ``y`` are standardized document statistics.
    """

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, stddevs: np.ndarray, n_features: int, bandwidth: float
    ) -> "FourierFeatures":
        """Sample the kernel's spectrum; each frequency yields a cosine and a sine feature."""
        frequencies = np.random.default_rng(0).normal(
            0, 1 / bandwidth, (len(means), n_features // 2)
        )
        return cls(means, np.where(stddevs > 1e-6, stddevs, np.inf), frequencies)

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of statistics into a feature vector."""
        z_scores = (statistics - self.means) / self.deviations
        angles = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])

    def of_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield mini-batches of rows with their feature matrices."""
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                rows = batch.slice(start, _ROW_BATCH_SIZE)
                yield rows, self.of(
                    np.column_stack([rows[name] for name in STATISTIC_NAMES])
                )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and the isotonic curve that calibrates scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` for every row produced by ``document_statistics``."""

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for rows, features in self.features.of_batches(batches):
                yield [rows["doc_id"], np.interp(features @ self.weights, *self.curve)]

        return map_partitions(
            statistics, score_partition, "doc_id bigint, score double"
        )


def fit_isotonic_curve(
    points: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of an isotonic fit to ``(x, y, weight)`` using pool adjacent violators."""
    pools = []
    for x, y, weight in sorted(points):
        pool = np.array([x * weight, y * weight, weight])
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    xs, ys, weights = np.transpose(pools)
    return xs / weights, ys / weights


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the augmented matrix ``[Z'Z | Z'y]`` by tree-reducing per-partition sums."""
    n_features = 2 * features.frequencies.shape[1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros((n_features, n_features + 1))
        for rows, z in features.of_batches(batches):
            total += z.T @ np.column_stack([z, rows["label"]])
        yield [[total.tobytes()]]

    partial_sums = map_partitions(examples, sum_partition, "total binary").rdd
    return (
        partial_sums.map(lambda row: np.frombuffer(row.total))
        .treeReduce(np.add)
        .reshape(n_features, -1)
    )


def _calibration_points(
    examples: DataFrame,
    features: FourierFeatures,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> list[tuple[float, float, float]]:
    """Return the mean label and example count for each leave-one-out score bin."""

    def score_leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, z in features.of_batches(batches):
            labels = rows["label"].to_numpy()
            leverage = (z @ gram_inverse * z).sum(axis=1)
            scores = ((z @ weights - leverage * labels) / (1 - leverage)).clip(-1, 2)
            yield [np.rint(scores * _CALIBRATION_STEPS) / _CALIBRATION_STEPS, labels]

    scored = map_partitions(examples, score_leave_one_out, "step double, label double")
    return scored.groupBy("step").agg(F.avg("label"), F.count("*")).collect()


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 5.0,
    ridge: float = 0.03,
) -> QualityModel:
    """Fit a model on all rows of ``statistics`` with a matching ``(doc_id, label)`` in ``labels``.

    With no labelled rows, every score is 0.5. With only one class, every score equals its label.
    """
    examples = materialize(
        skewed_join(statistics, labels.select("doc_id", "label"), "doc_id")
    )
    moments = examples.agg(
        *(f(name) for f in (F.avg, F.stddev_pop) for name in STATISTIC_NAMES)
    ).first()
    means, stddevs = np.nan_to_num(np.array(moments, float)).reshape(2, -1)
    features = FourierFeatures.draw(means, stddevs, n_features, bandwidth)
    if moments[0] is None:
        return QualityModel(
            features, np.zeros(n_features // 2 * 2), fit_isotonic_curve([(0, 0.5, 1)])
        )

    augmented_matrix = _normal_equations(examples, features)
    eigenvalues, eigenvectors = np.linalg.eigh(augmented_matrix[:, :-1])
    gram_inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = gram_inverse @ augmented_matrix[:, -1]
    points = _calibration_points(examples, features, gram_inverse, weights)
    return QualityModel(features, weights, fit_isotonic_curve(points))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` and return ``(doc_id, score)`` with each row's probability of label 1.

    Documents are scanned once. A score depends only on the full text, so identical texts get the
    same score. Null or empty text is scored normally, with all statistics set to 0.
    """
    statistics = materialize(document_statistics(docs))
    return fit_quality_model(statistics, labels).score(statistics)
