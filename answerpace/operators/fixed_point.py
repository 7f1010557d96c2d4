"""Fixed-point solver for systems of equations with one unknown per row."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerpace.sources.scratch import IterationStateTable


class ConvergenceError(RuntimeError):
    """The estimates did not reach the required accuracy."""


def solve_fixed_point(
    initial_state: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    history_size: int = 16,
    max_sweeps: int = 1000,
    linear_within: float = math.inf,
    evaluate_stores: bool = False,
) -> DataFrame:
    """Iterate on the ``estimate`` column until ``evaluate`` reports that all rows have converged.

    Plain fixed-point iteration can take hundreds of sweeps, each with a few shuffles. This uses
    Anderson acceleration (Walker and Ni, 2011): the next estimate is the combination of the last
    ``history_size`` corrected estimates that minimizes the combined residual. The history is stored
    in the rows; a sweep collects only ``history_size`` inner products and convergence metrics. The
    history dominates shuffle and write volume, so it holds only deltas, for which single precision
    is enough.

    Args:
        initial_state: One row per unknown, with an initial ``estimate`` and any columns that
            ``evaluate`` needs.
        evaluate: Returns its input with three more columns: ``step``, the suggested correction;
            ``weight``, the weight of the row's correction (the first sweep's value is kept); and
            ``settled``, whether the current estimate has converged.
        linear_within: The largest step over which the equations are nearly linear. Mixing is
            unreliable beyond it, so a larger step resets the history unless it reverses direction.
        evaluate_stores: Whether ``evaluate`` materializes the rows itself, avoiding a second write.
    """
    state_table = IterationStateTable(initial_state.sparkSession)
    empty_history = F.array().cast("array<float>")
    # A target is a corrected estimate; `moves` holds the deltas between consecutive targets.
    state = state_table.replace(initial_state).withColumns(
        {
            "last_target": F.col("estimate"),
            "steps": empty_history,
            "moves": empty_history,
        }
    )
    target = F.col("estimate") + F.col("step")
    gram_matrix = np.zeros((0, 0))

    for sweep in range(max_sweeps):
        depth = min(len(gram_matrix) + 1, history_size)
        evaluated = evaluate(state).select(
            *initial_state.columns,
            # Inner products from different sweeps are only comparable under the same weights.
            F.col("first_weight" if len(gram_matrix) else "weight").alias(
                "first_weight"
            ),
            "settled",
            target.alias("last_target"),
            _push_history("steps", F.col("step"), depth),
            _push_history("moves", target - F.col("last_target"), depth - 1),
        )
        materialized = evaluated if evaluate_stores else state_table.replace(evaluated)
        lags = list(map(str, range(depth)))
        metrics_df = materialized.selectExpr(
            "count_if(NOT settled) AS open",
            "max(abs(steps[0])) AS longest",
            *(
                f"sum(double(first_weight) * steps[0] * steps[{lag}]) AS `{lag}`"
                for lag in lags
            ),
        )
        metrics = metrics_df.first().asDict()
        if not metrics["open"]:
            return materialized.select(*initial_state.columns)

        gram_matrix = np.pad(gram_matrix, (1, 0))[:depth, :depth]
        gram_matrix[0, :] = gram_matrix[:, 0] = [metrics[lag] for lag in lags]
        if not np.isfinite(gram_matrix).all():
            raise ConvergenceError(f"the estimates diverged in sweep {sweep + 1}")
        if metrics["longest"] > linear_within and metrics.get("1", 0) >= 0:
            gram_matrix = gram_matrix[:1, :1]
        state = _apply_mixing_weights(materialized, _solve_mixing_weights(gram_matrix))
    raise ConvergenceError(
        f"{metrics['open']} estimates are still moving after {max_sweeps} sweeps"
    )


def _push_history(history_col: str, value: Column, depth: int) -> Column:
    return F.slice(F.concat(F.array(value.cast("float")), history_col), 1, depth).alias(
        history_col
    )


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimize the norm of the combined steps."""
    norms = np.sqrt(np.diag(gram_matrix))
    # Ridge regularization keeps the system solvable when steps are collinear.
    cosines = gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def _apply_mixing_weights(state: DataFrame, weights: list[float]) -> DataFrame:
    # Subtract each delta, scaled by the total weight of all older targets. Starting from the
    # latest target avoids catastrophic cancellation when the weights are large.
    terms = [
        f"{math.fsum(weights[lag + 1 :])!r}D * moves[{lag}]"
        for lag in range(len(weights) - 1)
    ]
    return state.withColumn(
        "estimate", F.expr(f"last_target - ({' + '.join(terms) or 0})")
    )
