"""Tests for skewed joins, where many distinct questions and answers share one answer id."""

import random

import pytest
from pyspark.sql import functions as F

from answerpace.operators import pairs
from answerpace.operators.bundles import bundled_pairs
from answerpace.operators.totals import agg_count_sum
from answerpace.sources.tables import read_table
from tests.sites import (
    DAY,
    HOUR,
    answer,
    make_change,
    question,
    collect_rows,
    sorted_rows,
    make_thread,
    write_site,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a site with two hot keys, regular threads and many latencies on bucket boundaries."""
    rng = random.Random(3)

    def sample_time() -> float:
        base_offset = rng.choice([0, 0, 0, HOUR, 1400 * DAY, -20_000 * DAY])
        return base_offset + 5 * rng.randrange(14) + rng.choice([0, 0, 0.001, 0.9])

    def make_question(post_id: int) -> dict:
        tags = rng.choice([None, "<a>", "<a><b>"])
        return question(
            post_id,
            sample_time(),
            rng.randrange(2),
            rng.choice([None, 1, 2]),
            tags=tags,
        )

    posts = [make_question(post_id) for post_id in range(1000, 1400)]
    posts += [
        answer(rng.randrange(2), sample_time(), rng.randrange(5)) for _ in range(600)
    ]
    posts += [
        row
        for n in range(1, 50)
        for row in make_thread(n, n % 7, n, asker=n % 3, tags="<b>")
    ]
    changes = [
        make_change(n, 10 * n * DAY, "update", make_question(1000 + n % 4))
        for n in range(6)
    ]
    users = [{"id": user} for user in range(7)]
    folder = tmp_path_factory.mktemp("crowded")
    return write_site(
        folder, posts=posts + posts[::9], users=users, post_changes=changes
    )


@pytest.mark.usefixtures("as_if_large")
def test_totals_match_plain_join_when_hot_keys_exceed_inline_limit(
    spark, crowded_dir, monkeypatch
):
    posts = read_table(spark, crowded_dir, "posts")
    baseline_df = pairs.join_with_min_latency(
        pairs.select_questions(posts), pairs.select_answers(posts)
    )
    monkeypatch.setattr(pairs, "_MAX_INLINED_IDS", 1)
    for join in (bundled_pairs, pairs.folded_pairs):
        assert sorted_rows(agg_count_sum(join(posts))) == sorted_rows(
            agg_count_sum(baseline_df)
        )


@pytest.fixture(scope="module")
def large_site(spark):
    """Generate 2M posts; 10,000 questions and 9,000 later answers (under 1%) share join key 0."""
    return spark.range(2_000_000).selectExpr(
        "if(id < 19000, 0, id) AS id",
        "CASE WHEN id < 10000 THEN 1 WHEN id < 19000 THEN 2 ELSE id % 2 + 1 END AS post_type_id",
        "if(id < 19000, 0, id + 1) AS accepted_answer_id",
        "timestamp_seconds(id * 10) AS creation_date",
        "id % 1000 AS owner_user_id",
    )


def test_bundled_pairs_preserves_totals_with_bounded_fan_out(large_site):
    aggregates = F.count("*"), F.sum("copies"), F.sum("total_latency_ms")
    [(row_count, pair_count, total_ms)] = collect_rows(
        bundled_pairs(large_site).agg(*aggregates)
    )
    assert (pair_count, total_ms) == (
        90_990_500,
        90_000_000 * 95_000_000 + 990_500 * 10_000,
    )
    assert row_count < 990_500 + 9000 * pairs.FAN_OUT


def test_skewed_join_spreads_pairs_across_partitions(large_site):
    partition_counts = (
        pairs.folded_pairs(large_site).groupBy(F.spark_partition_id()).count()
    )
    counts = [count for _, count in partition_counts.collect()]
    assert sum(counts) == 90_990_500 and max(counts) < 0.2 * sum(counts)
