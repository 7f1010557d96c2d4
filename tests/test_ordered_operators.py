"""Test running aggregates, ranks, quantiles and as-of joins on groups that span partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from answerpace.operators import quantiles
from answerpace.operators.asof import asof_join
from answerpace.operators.ranking import with_position, with_rank_stats
from answerpace.operators.rows import (
    fill_gaps,
    collapse_duplicates,
    find_hot_keys,
    expand_duplicates,
)
from answerpace.operators.running import after, before, group_aggregate, with_running
from tests.sites import frame, collect_rows, sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def lopsided_rows():
    """Skewed ``(team, step, value)`` rows: about half in one team and a fifth with a null team."""
    rng = random.Random(3)
    teams = [*[7] * 5, None, None, *range(3)]
    return [
        (rng.choice(teams) or rng.choice([None, step]), step, rng.randrange(40))
        for step in range(600)
    ]


@pytest.fixture
def lopsided(spark, lopsided_rows):
    return frame(spark, "team bigint, step bigint, value bigint", lopsided_rows)


@pytest.mark.parametrize("by", [["team"], []])
def test_running_aggregates_match_window_functions(lopsided, by):
    window = Window.partitionBy(*by)
    preceding = window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    following = window.orderBy("step").rowsBetween(1, Window.unboundedFollowing)
    cases = {
        "sum_before": (
            before(F.sum, "value"),
            F.coalesce(F.sum("value").over(preceding), F.lit(0)),
        ),
        "sum_after": (
            after(F.sum, "value"),
            F.coalesce(F.sum("value").over(following), F.lit(0)),
        ),
        "sum_overall": (group_aggregate(F.sum, "value"), F.sum("value").over(window)),
        "previous": (before(F.max, "step"), F.max("step").over(preceding)),
        "next": (after(F.min, "step"), F.min("step").over(following)),
        "last": (group_aggregate(F.max, "step"), F.max("step").over(window)),
    }
    actual_df = with_running(
        lopsided, by, ["step"], **{name: case[0] for name, case in cases.items()}
    )
    expected_df = lopsided.withColumns({name: case[1] for name, case in cases.items()})
    assert sorted_rows(actual_df) == sorted_rows(expected_df)


def test_positions_and_rank_stats_match_row_number_and_rank(lopsided, lopsided_rows):
    positions_df = with_position(lopsided, [], ["value", "step"]).select(
        "position", "value", "step"
    )
    ordered_rows = sorted((value, step) for _, step, value in lopsided_rows)
    assert sorted_rows(positions_df) == [
        (i, *row) for i, row in enumerate(ordered_rows, 1)
    ]

    values = [value for value, _ in ordered_rows]
    ranked_rows = with_rank_stats(lopsided, "value").collect()
    assert len(ranked_rows) == len(values)
    for row in ranked_rows:
        lower = [value for value in values if value < row.value]
        assert (row.rank, row.next_lower) == (len(lower) + 1, max(lower, default=None))
        assert (row.higher_count, row.group_size) == (
            sum(v > row.value for v in values),
            len(values),
        )


def test_order_statistics_match_in_memory_reference(lopsided, lopsided_rows):
    runs_df = quantiles.sorted_runs(
        lopsided,
        ["team"],
        "value",
        total=group_aggregate(F.sum, F.col("value") * F.col("copies")),
    )
    stats_df = runs_df.groupBy("team").agg(
        *(
            quantiles.interpolated_percentile("value", percent)
            for percent in (0, 50, 90, 100)
        ),
        quantiles.nearest_rank_percentile("value", 99),
        quantiles.trimmed_mean("value", 10),
        quantiles.sample_stddev("value", "total"),
    )
    for team, *actual in collect_rows(stats_df):
        values = sorted(
            value for row_team, _, value in lopsided_rows if row_team == team
        )
        size, trim_count = len(values), len(values) // 10
        assert actual == pytest.approx(
            [
                *np.percentile(values, [0, 50, 90, 100]),
                values[-(-99 * size // 100) - 1],
                np.mean(values[trim_count : size - trim_count]),
                np.std(values, ddof=1) if size > 1 else None,
            ]
        )


def test_asof_join_matches_latest_entry_at_or_before_fact_time(spark):
    rng = random.Random(5)
    history = [
        (rng.choice([1, 1, 1, 2]), rng.randrange(5, 30), n, rng.choice(["a", None]))
        for n in range(60)
    ]
    facts = [(rng.choice([1, 1, 2, 3]), rng.randrange(35), n) for n in range(200)]
    joined_df = asof_join(
        frame(spark, "key bigint, at bigint, fact bigint", facts),
        frame(
            spark, "key bigint, since bigint, entry bigint, name string", history * 2
        ),
        *("key", "at", ["since", "entry"]),
    )

    def lookup_as_of(key, ts):
        return max(
            (row[1:] for row in history if row[0] == key and row[1] <= ts),
            default=[None] * 3,
        )

    assert sorted_rows(joined_df) == [
        (*fact, *lookup_as_of(*fact[:2])) for fact in sorted(facts)
    ]


def test_heavily_duplicated_row_is_expanded_across_partitions(spark):
    collapsed_df = frame(
        spark, "name string, copies bigint", [("hot", 500_000), ("once", 1), (None, 2)]
    )
    expanded_df = expand_duplicates(collapsed_df)
    assert sorted_rows(collapse_duplicates(expanded_df)) == sorted_rows(collapsed_df)
    partition_sizes_df = expanded_df.groupBy(F.spark_partition_id()).count()
    assert max(count for _, count in collect_rows(partition_sizes_df)) < 300_000


def test_gaps_are_filled_with_zeros(spark):
    series_df = frame(spark, "place int, count bigint", [(2, 5), (4, 1)])
    assert sorted_rows(fill_gaps(series_df, "place")) == [(2, 5), (3, 0), (4, 1)]
    assert sorted_rows(fill_gaps(series_df, "place", start=1)) == [
        (1, 0),
        (2, 5),
        (3, 0),
        (4, 1),
    ]


def test_find_hot_keys_ignores_nulls_and_uses_inclusive_threshold(spark):
    keys_df = frame(
        spark, "key bigint", [(0,)] * 5 + [(1,)] * 4 + [(2,)] * 11 + [(None,)] * 50
    )
    assert sorted_rows(find_hot_keys(keys_df, "key", one_in=4)) == [(0, 5), (2, 11)]
