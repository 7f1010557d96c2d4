"""Gradient-boosted decision trees for binary classification, small enough to run in any task.

The trees are oblivious: all nodes at a level share the same split, so inference needs only a few
vectorized comparisons per tree. Feature matrices have shape ``(n_features, n_samples)``.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 16
_L2_PENALTY = 3.0


def _compute_leaf_indices(
    features: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaves = np.zeros(features.shape[1], np.uint8)
    for feature, threshold in zip(split_features, thresholds):
        leaves += leaves + (features[feature] > threshold)
    return leaves


def _find_best_split(
    bins: np.ndarray, leaves: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> tuple[int, int]:
    """Return the feature and bin with the highest total split gain across all ``leaves``."""
    size = (leaves.max() + 1) * _NUM_BINS
    base = leaves * _NUM_BINS
    histograms = [
        [np.bincount(bin_indices, values, size) for values in (gradients, hessians)]
        for bin_indices in base + bins
    ]
    left_sums = np.reshape(histograms, (len(bins), 2, -1, _NUM_BINS)).cumsum(axis=3)
    child_sums = left_sums, left_sums[..., -1:] - left_sums
    gains = sum(
        sums[:, 0] ** 2 / (sums[:, 1] + _L2_PENALTY) for sums in child_sums
    ).sum(axis=1)
    return divmod(int(gains.argmax()), _NUM_BINS)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing each tree's split features (``asked``), thresholds and leaf values."""

    asked: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each column of ``features``."""
        total = np.zeros(features.shape[1])
        for split_features, thresholds, leaf_values in zip(
            self.asked, self.thresholds, self.values
        ):
            total += leaf_values.take(
                _compute_leaf_indices(features, split_features, thresholds)
            )
        return total

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 120,
        depth: int = 6,
        learning_rate: float = 0.35,
        rows_per_tree: int = 4000,
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on the logistic loss; ``depth`` must be at most 8.

        Each tree selects its splits on about ``rows_per_tree`` examples, importance-sampled by
        gradient magnitude, and computes its leaf values on all examples.
        """
        edges = np.quantile(
            features, np.linspace(0, 1, _NUM_BINS), axis=1, method="lower"
        ).T
        bins = np.array(
            [np.searchsorted(*pair).astype(np.uint8) for pair in zip(edges, features)]
        )
        rng = np.random.default_rng(0)
        scores = np.zeros(len(labels))
        fitted_trees = []
        for _ in range(trees):
            probs = 1 / (1 + np.exp(-scores))
            gradients, hessians = probs - labels, probs * (1 - probs)
            importance = np.sqrt(np.abs(gradients) + 1e-9)
            sample_rates = np.minimum(importance * rows_per_tree / importance.sum(), 1)
            rows = np.flatnonzero(rng.random(len(sample_rates)) < sample_rates)
            sampled_bins = bins[:, rows]
            weighted = (
                gradients[rows] / sample_rates[rows],
                hessians[rows] / sample_rates[rows],
            )

            leaves, split_features, thresholds = np.zeros(len(rows), np.int64), [], []
            for _ in range(depth):
                feature, split_bin = _find_best_split(sampled_bins, leaves, *weighted)
                leaves += leaves + (sampled_bins[feature] > split_bin)
                split_features.append(feature)
                thresholds.append(edges[feature, split_bin])

            leaves = _compute_leaf_indices(features, split_features, thresholds)
            grad_sums, hess_sums = (
                np.bincount(leaves, x, 1 << depth) for x in (gradients, hessians)
            )
            leaf_values = -learning_rate * grad_sums / (hess_sums + _L2_PENALTY)
            scores += leaf_values[leaves]
            fitted_trees.append((split_features, thresholds, leaf_values))
        return cls(*map(np.array, zip(*fitted_trees)))
