"""Leaderboard that ranks users by the mean time from a question to their accepted answer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.operators.bundles import user_speeds
from answerpace.operators.joins import skewed_join
from answerpace.operators.rows import (
    filter_not_null,
    filter_sentinel,
    project_fields,
    union_all,
)
from answerpace.operators.sorting import sort_global
from answerpace.rules import DEFAULT, Rules

# The input columns that the leaderboard reads.
POST_COLUMNS = (
    "id",
    "post_type_id",
    "accepted_answer_id",
    "creation_date",
    "owner_user_id",
)
USER_COLUMNS = ("id", "display_name")

LEADERBOARD_COLUMNS = ("user_id", "display_name", "answer_speed")
LEADERBOARD_ORDER = ("answer_speed", "user_id", "display_name")

# Mean speeds within this tolerance are considered equal.
SPEED_TOLERANCE_SECONDS = 1e-6


def select_users(users: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """``(user_id, display_name)`` of the users that have an id."""
    user_names = project_fields(users, user_id="id", display_name="display_name")
    valid_users = filter_not_null(user_names, ["user_id"])
    if rules.drop_user_zero:
        valid_users = filter_sentinel(valid_users, "user_id")
    return valid_users.distinct() if rules.distinct_users else valid_users


def distinct_user_ids(users: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values."""
    return filter_not_null(project_fields(users, user_id="id"), ["user_id"]).distinct()


def join_users_to_stats(stats: DataFrame, user_names: DataFrame) -> DataFrame:
    """Join display names to per-user stats, which have one row per user and so are not skewed."""
    return stats.join(user_names, "user_id")


def join_users_to_pairs(pairs: DataFrame, user_names: DataFrame) -> DataFrame:
    """Join display names to individual question-answer pairs."""
    return skewed_join(pairs, user_names, "user_id")


def build_leaderboard_rows(
    speeds: DataFrame, users: DataFrame, rules: Rules = DEFAULT
) -> DataFrame:
    """Build unsorted leaderboard rows from the given per-user speeds."""
    return join_users_to_stats(speeds, select_users(users, rules)).select(
        *LEADERBOARD_COLUMNS
    )


def build_leaderboard(
    posts: DataFrame, users: DataFrame, rules: Rules = DEFAULT
) -> DataFrame:
    """Rank users by the mean time from a question to their accepted answer, fastest first.

    Args:
        posts: Must contain :data:`POST_COLUMNS`; ``creation_date`` may be a string or a timestamp.
        users: Must contain :data:`USER_COLUMNS`.
        rules: Which answers qualify, for example ``Rules(min_seconds=60)``.

    Returns:
        ``(user_id, display_name, answer_speed)`` with the speed in seconds and no row limit.
    """
    return sort_global(
        build_leaderboard_rows(user_speeds(posts, rules), users, rules),
        LEADERBOARD_ORDER,
    )


def compare_leaderboards(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = ("user_id", "display_name"),
    sides: tuple[str, str] = ("left", "right"),
    tolerance: float = SPEED_TOLERANCE_SECONDS,
) -> DataFrame:
    """Compare two leaderboards, returning one row per distinct ``keys``; null keys compare equal.

    Adds ``<side>_speed`` for both sides and a ``status``: ``<side>_only``, ``match`` if the speeds
    are within ``tolerance`` seconds, else ``differs``.
    """
    left_speed, right_speed = (f"{side}_speed" for side in sides)
    unioned = union_all(
        leaderboard.select(*keys, F.col("answer_speed").alias(speed_col))
        for leaderboard, speed_col in ((left, left_speed), (right, right_speed))
    )
    status = (
        F.when(F.col(right_speed).isNull(), f"{sides[0]}_only")
        .when(F.col(left_speed).isNull(), f"{sides[1]}_only")
        .when(F.abs(F.col(left_speed) - F.col(right_speed)) <= tolerance, "match")
        .otherwise("differs")
    )
    return (
        unioned.groupBy(*keys)
        .agg(F.max(left_speed).alias(left_speed), F.max(right_speed).alias(right_speed))
        .withColumn("status", status)
    )
