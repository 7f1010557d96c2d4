"""A linear-chain conditional random field (CRF) with binary tags, over concatenated sequences.

A tag sequence's score is the sum of its positive tokens' emissions, plus a transition weight
(``cohesion``) per adjacent positive pair. All other transition weights reduce to an emission bias.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Clip scores to keep products from overflowing; probabilities are effectively 0 or 1 beyond this.
_MAX_SCORE = 30


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1)`` for all t, starting from 0.

    Two steps compose into one of the same form, so recursive halving takes log n array operations.
    """
    if len(b) <= 1:
        return b
    even = slice(0, len(b) - 1, 2)
    odd = slice(1, None, 2)
    rest = slice(2, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.empty(len(b))
    x[0] = b[0]
    x[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    x[rest] = (a[rest] * x[1:-1:2] + b[rest]) / (c[rest] * x[1:-1:2] + 1)
    return x


class ForwardBackward:
    """Exact forward-backward inference. ``has_prev`` is false for each sequence's first token."""

    def __init__(
        self, emissions: np.ndarray, transition_weight: float, has_prev: np.ndarray
    ):
        self._odds = np.exp(emissions.clip(-_MAX_SCORE, _MAX_SCORE))
        self._bond = np.exp(np.clip(transition_weight, -_MAX_SCORE, _MAX_SCORE))
        self._follows = has_prev
        self._forward = self._sweep(self._odds, has_prev)
        self._backward = self._sweep(self._odds[::-1], np.roll(has_prev, -1)[::-1])[
            ::-1
        ]

    def _sweep(self, odds: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
        """Compute each token's odds of a positive tag, given the tokens up to and including it."""
        return _solve_recurrence(
            odds * self._bond * has_prev, odds, has_prev.astype(float)
        )

    def marginals(self) -> np.ndarray:
        """Return each token's marginal probability of a positive tag."""
        odds_product = self._forward * self._backward
        return odds_product / (odds_product + self._odds)

    def pair_marginals(self) -> np.ndarray:
        """Return the probability that each token and its predecessor are both positive."""
        prev_odds = np.roll(self._forward, 1) * self._follows
        joint_odds = prev_odds * self._backward * self._bond
        return joint_odds / (1 + prev_odds + self._backward + joint_odds)

    def log_partitions(self) -> np.ndarray:
        """Return per-token terms that sum to each sequence's log partition function."""
        return np.log1p(self._forward)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS; ``objective`` returns (value, gradient)."""
    params = np.zeros(n_params)
    history = deque(maxlen=12)
    value, gradient = objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(np.abs(gradient).max(), 1)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        while (expected_decrease := -gradient @ direction) > 1e-7 * max(value, 1):
            new_value, new_gradient = objective(params + direction)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        params = params + direction
        value = new_value
        gradient = new_gradient
    return params


@dataclass(frozen=True)
class TokenSequences:
    """Token sequences with sparse features: token ``tokens[i]`` has feature ``features[i]``."""

    follows: np.ndarray
    tokens: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A CRF with feature weights, a shared emission bias and a transition weight (``cohesion``)."""

    weights: np.ndarray
    bias: float
    cohesion: float

    def emissions(self, sequences: TokenSequences) -> np.ndarray:
        """Compute each token's emission score for the positive tag."""
        sums = np.bincount(
            sequences.tokens, self.weights[sequences.features], len(sequences.follows)
        )
        return sums + self.bias

    def infer(self, sequences: TokenSequences) -> ForwardBackward:
        """Compute the posterior distribution over tags."""
        return ForwardBackward(
            self.emissions(sequences), self.cohesion, sequences.follows
        )

    @classmethod
    def fit(
        cls,
        sequences: TokenSequences,
        tags: np.ndarray,
        sample_weights: np.ndarray,
        n_features: int,
        ridge: float = 1,
    ) -> "Crf":
        """Maximize the likelihood of ``tags``, weighting each token by its sequence's weight."""
        pairs = tags & np.roll(tags, 1) & sequences.follows
        penalties = np.array([*[ridge] * n_features, ridge / 100, ridge])

        def count_features(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
            sums = np.bincount(
                sequences.features,
                (sample_weights * unary)[sequences.tokens],
                n_features,
            )
            return np.append(sums, [sample_weights @ unary, sample_weights @ pairwise])

        # Scale down the steps for frequent features, which greatly improves conditioning.
        observed = count_features(tags, pairs)
        scale = (observed + 1) ** -0.5

        def objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
            params = scaled_params * scale
            posterior = cls(params[:-2], *params[-2:]).infer(sequences)
            loss = (
                sample_weights @ posterior.log_partitions()
                - observed @ params
                + penalties @ params**2 / 2
            )
            expected = count_features(posterior.marginals(), posterior.pair_marginals())
            return loss, (expected - observed + penalties * params) * scale

        best_params = minimize(objective, len(scale)) * scale
        return cls(best_params[:-2], *best_params[-2:])
