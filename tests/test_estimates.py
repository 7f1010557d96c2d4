"""Compare sketches, samples and bootstrap estimates with exact results."""

import math
from bisect import bisect_left, bisect_right
from fractions import Fraction

import numpy as np
import pytest

from answerpace.plans.estimates import sampling, sketches
from answerpace.sources.tables import read_table
from tests.compare import sql_rows
from tests.sites import DAY, answer, frame, collect_rows, sorted_rows, make_thread

on_both_sites = pytest.mark.parametrize("site", ["sample_dir", "awkward_dir"])


@on_both_sites
def test_approx_quantiles_are_observed_latencies_within_rank_tolerance(
    spark, request, site
):
    data_dir = request.getfixturevalue(site)
    tagged_sql = "SELECT unnest(tags) AS tag, latency_ms FROM pairs"
    exact = dict(
        sql_rows(
            data_dir,
            f"SELECT tag, list_sort(list(latency_ms)) FROM ({tagged_sql}) GROUP BY tag",
        )
    )
    actual = collect_rows(sketches.approx_latency_quantiles(spark, data_dir))
    assert {tag: count for tag, count, *_ in actual} == {
        tag: len(latencies) for tag, latencies in exact.items()
    }
    for tag, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(exact[tag], estimate) + 1
            max_rank = bisect_right(exact[tag], estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@on_both_sites
def test_approx_distinct_answerers_are_within_three_percent(spark, request, site):
    data_dir = request.getfixturevalue(site)
    exact = sql_rows(
        data_dir,
        """SELECT period, count(DISTINCT owner_user_id)
           FROM (SELECT *, unnest([creation_date[:7], creation_date[:4], 'all']) AS period
                 FROM timed_posts WHERE post_type_id = 2 AND owner_user_id + ms IS NOT NULL)
           GROUP BY period""",
    )
    assert dict(
        collect_rows(sketches.approx_distinct_answerers(spark, data_dir))
    ) == pytest.approx(dict(exact), rel=0.03)


def test_monthly_sketches_have_bounded_size_and_count_returning_users_once(spark):
    answers = [
        answer(1, month * 31 * DAY, user + month * 20_000)
        for month in (0, 1)
        for user in range(40_000)
    ]
    sketches_df = sketches.build_answerer_sketches(frame(spark, "posts", answers))
    assert all(len(sketch) < 17_000 for _, sketch in collect_rows(sketches_df))
    expected = {"2020-01": 40_000, "2020-02": 40_000, "2020": 60_000, "all": 60_000}
    assert dict(
        collect_rows(sketches.estimate_distinct_answerers(sketches_df))
    ) == pytest.approx(expected, rel=0.03)


@on_both_sites
def test_sample_keeps_all_rows_for_ten_percent_of_join_keys(spark, request, site):
    data_dir = request.getfixturevalue(site)
    key_counts = sql_rows(
        data_dir,
        """SELECT CASE post_type_id WHEN 1 THEN accepted_answer_id WHEN 2 THEN id END AS link,
                  count(*) FILTER (post_type_id = 1), count(*) FILTER (post_type_id = 2)
           FROM posts WHERE link IS NOT NULL GROUP BY link""",
    )
    sampled = collect_rows(sampling.sample_accepted_threads(spark, data_dir))
    assert set(sampled) <= set(key_counts)
    assert abs(len(sampled) - 0.1 * len(key_counts)) <= 4 * math.sqrt(
        0.09 * len(key_counts)
    )


def test_join_key_sampling_is_deterministic_per_seed(spark, sample_dir):
    posts = read_table(spark, sample_dir, "posts")
    sample = sampling.sample_threads(posts)
    subset_sample = sampling.sample_threads(posts.filter("score > 0").repartition(3))
    assert sample.columns == posts.columns
    assert sorted_rows(subset_sample) == sorted_rows(sample.filter("score > 0"))
    assert sorted_rows(sampling.sample_threads(posts, seed=1)) != sorted_rows(sample)


@on_both_sites
@pytest.mark.usefixtures("as_if_large")
def test_bootstrap_error_matches_standard_error_of_mean(spark, request, site):
    data_dir = request.getfixturevalue(site)
    latencies_sql = "SELECT user_id, list(latency_ms / 1000) FROM pairs GROUP BY 1 HAVING count(*) >= 10"
    latencies = dict(sql_rows(data_dir, latencies_sql))
    actual = collect_rows(sampling.bootstrap_speed_intervals(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(latencies)
    for user, count, mean_latency, ci_lower, ci_upper, std_error in actual:
        seconds = np.array(latencies[user])
        assert (count, mean_latency) == (len(seconds), pytest.approx(seconds.mean()))
        assert seconds.min() <= ci_lower <= mean_latency <= ci_upper <= seconds.max()
        assert std_error == pytest.approx(seconds.std() / math.sqrt(count), rel=0.3)


def test_bootstrap_resamples_duplicates_independently_and_is_deterministic(spark):
    rows = (
        make_thread(1, 1, 10) * 30
        + make_thread(2, 1, 30) * 30
        + make_thread(3, 2, 7) * 4
    )
    posts = frame(spark, "posts", rows)
    mixed, constant = sorted_rows(sampling.bootstrap_speeds(posts))
    assert mixed[:3] == (1, 1800, 20.0)
    assert mixed[5] == pytest.approx(10 / math.sqrt(1800), rel=0.2)
    assert constant == (2, 16, 7.0, 7.0, 7.0, 0.0)
    assert sorted_rows(sampling.bootstrap_speeds(posts.repartition(5)))[
        0
    ] == pytest.approx(mixed)


def test_bootstrap_uses_integer_weights_for_duplicate_pairs(spark):
    """With a single resample, the mean shows how often each of the two latencies was sampled."""
    (fast_question, fast_answer), (slow_question, slow_answer) = make_thread(
        1, 1, 10
    ), make_thread(2, 1, 11)
    posts = frame(
        spark,
        "posts",
        [*[fast_question] * 47, fast_answer, *[slow_question] * 83, slow_answer],
    )
    [(*_, mean, _, _)] = collect_rows(sampling.bootstrap_speeds(posts, resamples=1))
    assert float(Fraction(mean).limit_denominator(200)) == pytest.approx(
        mean, abs=1e-12
    )
