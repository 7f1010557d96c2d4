"""Bradley-Terry strengths estimated from answer order.

A duel is a pairwise comparison of two users who answer the same question at different times; the
earlier one wins. Wins and losses are derived from a user's rank in the thread. Expected wins must
be recomputed in every iteration. For small threads, duels are pre-aggregated per user pair. Large
threads may have billions of duels, so these are never enumerated. They use a histogram of ratings
(log strengths) instead, whose size depends on the rating range rather than the number of users.
"""

import math
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.operators.fixed_point import ConvergenceError, solve_fixed_point
from answerpace.operators.joins import skewed_join
from answerpace.operators.pairs import select_dated_rows
from answerpace.operators.ranking import with_rank_stats
from answerpace.operators.rows import filter_not_null, filter_post_type, project_fields
from answerpace.registry import job
from answerpace.rules import ANSWER
from answerpace.sources.scratch import IterationStateTable, materialize
from answerpace.sources.tables import read_table

# Grid spacing of the rating histograms. Interpolating between grid points changes a duel's odds
# by less than 0.03%, and the two win probabilities still sum to exactly 1.
_GRID_STEP = 1 / 32
# Up to this many users, a thread's duels are cheaper to shuffle than its histogram.
_SMALL_THREAD_THRESHOLD = 12
# Knot spacing of the piecewise linear function used to update all ratings jointly.
_KNOT_SPACING = 2
_MAX_JOINT_SWEEPS = 50

# An opponent group is either all users in a large thread (tie = 0) or those tied at one rank.
_OPPONENT_GROUP_KEYS = ("thread_id", "tie")

# A rating has converged when its next step and its win residual are both within tolerance. To
# allow for users with very many duels, the wins tolerance grows by the effect of a negligible step.
_STEP_TOLERANCE = 2e-4
_WINS_TOLERANCE = 5e-3
_NEGLIGIBLE_STEP = 1e-6
_MIN_CURVATURE = 1e-9


def _win_probability(rating_diff: Column) -> Column:
    return 1 / (1 + F.exp(-rating_diff))


def compute_thread_results(posts: DataFrame) -> DataFrame:
    """Compute ``wins`` and ``losses`` per user and thread, with ``tie`` set to the rank if tied.

    ``entrants`` is the number of users in the thread.
    """
    answers = filter_not_null(
        filter_post_type(posts, ANSWER), ["parent_id", "owner_user_id"]
    )
    by_thread_user = select_dated_rows(answers).groupBy("parent_id", "owner_user_id")
    first_answers = by_thread_user.agg(F.min("created_at").alias("at"))
    is_tied = F.col("rank") + F.col("higher_count") < F.col("group_size")
    results = project_fields(
        with_rank_stats(first_answers, "at", by=["parent_id"]),
        thread_id="parent_id",
        user_id="owner_user_id",
        wins="higher_count",
        losses=F.col("rank") - 1,
        tie=F.when(is_tied, F.col("rank")),
        entrants="group_size",
    )
    return results.filter(F.col("wins") + F.col("losses") > 0)


def _count_pairwise_duels(results: DataFrame) -> DataFrame:
    """Aggregate small-thread results to ``(user_id, rival_id, duels)`` in both directions."""
    rivals = project_fields(
        results, thread_id="thread_id", rival_id="user_id", rival_wins="wins"
    )
    duels = results.join(rivals, "thread_id").filter(
        F.col("wins") != F.col("rival_wins")
    )
    duel_counts = duels.groupBy("user_id", "rival_id").agg(F.count("*").alias("duels"))
    # Sorting improves shuffle compression in every iteration.
    return duel_counts.orderBy("rival_id", "user_id")


def _pairwise_terms(rivalries: DataFrame, grid_positions: DataFrame) -> DataFrame:
    """Compute the terms of :func:`_expected_wins` for individual opponents.

    Interpolates on the histogram grid so that a duel's contribution is independent of thread size.
    """
    rivals = project_fields(grid_positions, rival_id="user_id", rival_place="place")
    joined = skewed_join(
        skewed_join(rivalries, rivals, "rival_id"), grid_positions, "user_id"
    )
    grid_diff = F.floor("place") - F.floor("rival_place")

    def interpolate(position_col: str, lower: Column, upper: Column) -> Column:
        return lower + (F.col(position_col) - F.floor(position_col)) * (upper - lower)

    lower, upper = (
        interpolate(
            "rival_place",
            _win_probability(diff * _GRID_STEP),
            _win_probability((diff - 1) * _GRID_STEP),
        )
        for diff in (grid_diff, grid_diff + 1)
    )
    return project_fields(
        joined,
        user_id="user_id",
        expected=F.col("duels") * interpolate("place", lower, upper),
        slope=F.col("duels") * (upper - lower) / _GRID_STEP,
    )


def _opponent_group_terms(members: DataFrame, grid_positions: DataFrame) -> DataFrame:
    """Compute the terms of :func:`_expected_wins` for opponent groups.

    A group includes the user. Tied groups are subtracted, because tied users have no duels with
    each other.
    """
    # Linear binning: split each user's weight between the two grid points around their rating.
    binned = (
        skewed_join(members, grid_positions, "user_id")
        .selectExpr("*", "explode(array(floor(place), floor(place) + 1)) AS point")
        .selectExpr("*", "1 - abs(place - point) AS mass")
    )
    histograms = (
        binned.groupBy(*_OPPONENT_GROUP_KEYS, "point")
        .agg(F.sum("mass").alias("mass"))
        .groupBy(*_OPPONENT_GROUP_KEYS)
        .agg(F.collect_list(F.struct("point", "mass")).alias("bars"))
    )
    wins_at_point = F.aggregate(
        "bars",
        F.lit(0.0),
        lambda acc, bucket: acc
        + bucket.mass * _win_probability((F.col("point") - bucket.point) * _GRID_STEP),
    )
    sign = F.when(F.col("tie") == 0, 1).otherwise(-1)
    expected_by_point = histograms.withColumn("point", F.explode("bars.point")).select(
        *_OPPONENT_GROUP_KEYS, "point", (sign * wins_at_point).alias("wins")
    )
    return skewed_join(
        binned, expected_by_point, [*_OPPONENT_GROUP_KEYS, "point"]
    ).selectExpr(
        "user_id",
        "mass * wins AS expected",
        f"if(point > place, wins, -wins) / {_GRID_STEP}D AS slope",
    )


def _expected_wins(
    rivalries: DataFrame, members: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute each user's ``expected`` wins and ``slope``, the derivative by their rating."""
    # Sort-merge hints stop Spark from collecting and broadcasting all users in every iteration.
    grid_positions = ratings.selectExpr(
        "user_id", f"estimate / {_GRID_STEP}D AS place"
    ).hint("merge")
    terms = _pairwise_terms(rivalries, grid_positions).unionByName(
        _opponent_group_terms(members, grid_positions)
    )
    sums = (F.sum(name).alias(name) for name in ("expected", "slope"))
    return terms.groupBy("user_id").agg(*sums).hint("merge")


def _joint_step(users: DataFrame) -> Column:
    """Compute a Newton step restricted to updates that are piecewise linear in the rating.

    Closely rated opponents are tightly coupled, so per-user updates need many iterations to shift
    or rescale a whole large thread. Here duels couple neighbouring knots and the prior regularizes
    each knot, which gives a tridiagonal system with one row per knot.
    """
    position = F.col("estimate") / _KNOT_SPACING
    adjacent_knots = F.floor(position), F.floor(position) + 1
    binned = users.withColumn("knot", F.explode(F.array(*adjacent_knots)))
    weight = 1 - F.abs(position - F.col("knot"))
    sums = (
        F.sum(weight * F.col(name)).alias(name)
        for name in ("surplus", "slope", "prior_slope")
    )
    knots = sorted(binned.groupBy("knot").agg(*sums).collect())

    # The rating difference of two opponents, weighted by outcome uncertainty, has variance pi^2 / 3.
    coupling_scale = math.pi**2 / 12 / _KNOT_SPACING**2
    couplings = [
        (
            1 + coupling_scale * (low.slope + high.slope)
            if high.knot == low.knot + 1
            else 1.0
        )
        for low, high in pairwise(knots)
    ]
    reduced_rows, factor, delta = [], 0.0, 0.0
    for knot, lower, upper in zip(knots, [0.0, *couplings], [*couplings, 0.0]):
        pivot = max(knot.prior_slope + upper + lower * (1 - factor), 1.0)
        factor = upper / pivot
        delta = (knot.surplus + lower * delta) / pivot
        reduced_rows.append((knot.knot, factor, delta))
    deltas, delta = {}, 0.0
    for knot, factor, rhs in reversed(reduced_rows):
        deltas[knot] = delta = rhs + factor * delta

    delta_by_knot = F.map_from_arrays(
        F.lit(list(deltas)).cast("array<bigint>"),
        F.lit(list(deltas.values())).cast("array<double>"),
    )
    return sum(
        (1 - F.abs(position - knot)) * delta_by_knot[knot] for knot in adjacent_knots
    )


def rate_users(posts: DataFrame, prior_duels: int = 5) -> DataFrame:
    """Return the MAP ``strength`` estimate, ``wins`` and ``losses`` of every user with a duel.

    The prior adds ``prior_duels`` wins and as many losses against an opponent of strength 1, which
    fixes the scale and keeps the strengths of undefeated users finite.
    """
    results = materialize(compute_thread_results(posts))
    is_large_thread = F.col("entrants") > _SMALL_THREAD_THRESHOLD
    rivalries = materialize(_count_pairwise_duels(results.filter(~is_large_thread)))
    large_threads = results.filter(is_large_thread)
    columns = [*_OPPONENT_GROUP_KEYS, "user_id"]
    thread_groups = large_threads.withColumn("tie", F.lit(0)).select(*columns)
    members = materialize(
        thread_groups.union(filter_not_null(large_threads, ["tie"]).select(*columns))
    )

    # Histograms count a 50/50 self-duel per large thread. Remove those not cancelled by a tie group.
    rating = F.col("estimate")
    wins = F.col("wins")
    self_duels = F.col("self_duels")
    self_slope = math.tanh(_GRID_STEP / 2) / (2 * _GRID_STEP)
    expected = (
        F.col("expected") - self_duels / 2 + 2 * prior_duels * _win_probability(rating)
    )
    residual_columns = {
        "surplus": wins + prior_duels - expected,
        "slope": F.col("slope") - self_duels * self_slope,
    }
    prior_slope = prior_duels / (1 + F.cosh(rating))
    residual = F.col("surplus")
    curvature = F.greatest(F.col("slope") + F.col("prior_slope"), F.lit(_MIN_CURVATURE))
    # Damped Newton step: asinh limits it to logarithmic growth where the likelihood is nearly flat.
    step = F.asinh(residual / curvature)
    is_residual_small = F.abs(residual) < _WINS_TOLERANCE + _NEGLIGIBLE_STEP * curvature
    converged = is_residual_small & (F.abs(step) < _STEP_TOLERANCE)
    residual_table = IterationStateTable(posts.sparkSession)

    def evaluate(state: DataFrame, use_joint_step: bool = True) -> DataFrame:
        joined = state.join(_expected_wins(rivalries, members, state), "user_id")
        residuals = residual_table.replace(
            joined.withColumns(residual_columns).drop("expected")
        )
        users = residuals.withColumn("prior_slope", prior_slope)
        total_step = step + _joint_step(users) if use_joint_step else step
        return users.withColumns(
            {"step": total_step, "weight": curvature, "settled": converged}
        )

    user_totals = results.groupBy("user_id").agg(
        F.sum("wins").alias("wins"),
        F.sum("losses").alias("losses"),
        F.count_if(is_large_thread & F.isnull("tie")).alias("self_duels"),
    )
    log_odds = F.log((wins + prior_duels) / (F.col("losses") + prior_duels))
    initial = user_totals.withColumn("estimate", log_odds)
    try:
        solution = solve_fixed_point(
            initial,
            evaluate,
            max_sweeps=_MAX_JOINT_SWEEPS,
            linear_within=1,
            evaluate_stores=True,
        )
    except ConvergenceError:
        # The joint step assumes similarly rated users are opponents, which can prevent convergence.
        solution = solve_fixed_point(
            initial, partial(evaluate, use_joint_step=False), evaluate_stores=True
        )
    return solution.select("user_id", "wins", "losses", F.exp(rating).alias("strength"))


@job
def head_to_head_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate users by who answers the same question first, controlling for question difficulty."""
    return rate_users(read_table(spark, data_dir, "posts"))
