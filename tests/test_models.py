"""Tests for model quality on held-out data and for data leakage. Injected accounts are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from answerpace.plans.models import acceptance, routing, user_types, waiting_time
from answerpace.sources.tables import read_table
from tests.compare import sql_rows
from tests.sites import DAY, frame, question, collect_rows, sorted_rows, make_thread

CUTOFF = "'2023-07-01'"
AFTER_CUTOFF = 1300 * DAY

on_both_sites = pytest.mark.parametrize("site", ["sample_dir", "awkward_dir"])


def without_votes(posts):
    return posts.withColumns({"score": F.lit(0), "view_count": F.lit(0)})


@on_both_sites
def test_every_held_out_pair_has_finite_predicted_latency(spark, request, site):
    data_dir = request.getfixturevalue(site)
    actual = sql_rows(
        data_dir,
        f"""SELECT question_id, min(latency_ms) / 1000 FROM pairs
            WHERE asked_at >= {CUTOFF} AND question_id IS NOT NULL GROUP BY ALL""",
    )
    predictions = sorted_rows(waiting_time.predict_answer_latency(spark, data_dir))
    assert [row[:2] for row in predictions] == sorted(actual)
    assert all(0 < predicted < float("inf") for *_, predicted in predictions)


def test_latency_model_beats_median_baseline_without_leakage(spark, sample_dir):
    posts = read_table(spark, sample_dir, "posts")
    predictions = sorted_rows(waiting_time.predict_waits(posts))
    [(median,)] = sql_rows(
        sample_dir,
        f"SELECT median(latency_ms) / 1000 FROM pairs WHERE answered_at < {CUTOFF}",
    )
    _, actual, predicted = np.array(predictions).T
    assert (
        np.abs(np.log(predicted / actual)).mean()
        < 0.9 * np.abs(np.log(median / actual)).mean()
    )

    is_held_out_answer = F.expr(f"post_type_id = 2 AND creation_date >= {CUTOFF}")
    shifted_date = F.when(
        is_held_out_answer, F.regexp_replace("creation_date", "^2023", "2025")
    )
    perturbed_posts = without_votes(posts).withColumn(
        "creation_date", F.coalesce(shifted_date, "creation_date")
    )
    perturbed_predictions = {
        question_id: latency
        for question_id, _, latency in collect_rows(
            waiting_time.predict_waits(perturbed_posts)
        )
    }
    assert [
        perturbed_predictions[question_id] for question_id, *_ in predictions
    ] == pytest.approx(predicted)


@pytest.mark.parametrize(
    ("tags", "distinct", "copies"), [("<{}>", 40, 25), ("<any><{}>", 1000, 1)]
)
def test_latency_model_learns_from_duplicate_rows_and_any_tag(
    spark, tags, distinct, copies
):
    def make_tagged_thread(number, asked_at):
        seconds = (10, 10_000)[number % 2]
        return make_thread(number, 1, seconds, asked_at, tags=tags.format(seconds))

    posts = [
        *make_tagged_thread(5000, AFTER_CUTOFF),
        *make_tagged_thread(5001, AFTER_CUTOFF),
    ]
    for number in range(distinct):
        question_row, answer_row = make_tagged_thread(number, 0)
        posts += [*[question_row] * copies, answer_row]
    predictions = sorted_rows(waiting_time.predict_waits(frame(spark, "posts", posts)))
    assert [predicted for *_, predicted in predictions] == pytest.approx(
        [10, 10_000], rel=0.1
    )


@on_both_sites
def test_every_held_out_answer_has_acceptance_probability(spark, request, site):
    data_dir = request.getfixturevalue(site)
    labels = sql_rows(
        data_dir,
        f"""SELECT id, (id IN (SELECT accepted_answer_id FROM posts WHERE post_type_id = 1)) IS TRUE
            FROM timed_posts WHERE post_type_id = 2 AND id IS NOT NULL
            GROUP BY id HAVING epoch_ms(min(ms)) >= {CUTOFF}""",
    )
    predictions = sorted_rows(acceptance.predict_accepted_answer(spark, data_dir))
    assert [row[:2] for row in predictions] == sorted(labels)
    assert all(0 <= probability <= 1 for *_, probability in predictions)


def test_accepted_answers_score_higher_without_label_leakage(spark, sample_dir):
    posts = read_table(spark, sample_dir, "posts")
    predictions = sorted_rows(acceptance.predict_acceptance(posts))
    positive_scores, negative_scores = (
        np.array([p for _, a, p in predictions if a == label])
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.72

    accepts_held_out_answer = F.col("accepted_answer_id").isin(
        [answer_id for answer_id, *_ in predictions]
    )
    masked_accepted_id = F.when(~accepts_held_out_answer, F.col("accepted_answer_id"))
    masked_predictions = sorted_rows(
        acceptance.predict_acceptance(
            without_votes(posts).withColumn("accepted_answer_id", masked_accepted_id)
        )
    )
    assert [p for *_, p in masked_predictions] == pytest.approx(
        [p for *_, p in predictions], abs=1e-6
    )


def collect_shortlists(recommendations) -> dict[int, list[int]]:
    shortlists = defaultdict(list)
    for question_id, position, user in sorted_rows(recommendations):
        shortlists[question_id].append(user)
        assert position == len(shortlists[question_id])
    return shortlists


@on_both_sites
def test_every_held_out_question_gets_ten_distinct_historical_answerers(
    spark, request, site
):
    data_dir = request.getfixturevalue(site)
    shortlists = collect_shortlists(routing.recommend_answerers(spark, data_dir))
    held_out_query = (
        f"FROM timed_posts WHERE post_type_id = 1 AND epoch_ms(ms) >= {CUTOFF}"
    )
    assert set(shortlists) == {row[0] for row in sql_rows(data_dir, held_out_query)} - {
        None
    }
    train_users = {
        row[0]
        for row in sql_rows(
            data_dir, f"SELECT user_id FROM pairs WHERE answered_at < {CUTOFF}"
        )
    }
    assert all(
        len(users) == len(set(users) & train_users) == 10
        for users in shortlists.values()
    )


def test_routing_hit_rate_beats_popularity_baseline(spark, sample_dir):
    shortlists = collect_shortlists(routing.recommend_answerers(spark, sample_dir))
    train_rows = sql_rows(
        sample_dir, f"SELECT user_id FROM pairs WHERE answered_at < {CUTOFF}"
    )
    top_answerers = [user for (user,), _ in Counter(sorted(train_rows)).most_common(10)]
    accepted_answerers = sql_rows(
        sample_dir,
        f"SELECT DISTINCT question_id, user_id FROM pairs WHERE asked_at >= {CUTOFF}",
    )
    hits = sum(
        user in shortlists[question_id] for question_id, user in accepted_answerers
    )
    assert hits > 1.3 * sum(user in top_answerers for _, user in accepted_answerers)


def test_unseen_topics_fall_back_to_global_top_answerers(spark):
    history = [(1, "<a>"), (1, "<a>"), (1, "<a>"), (2, "<a>"), (2, "<a>"), (3, "<b>")]
    posts = [
        row
        for n, (user, tags) in enumerate(history)
        for row in make_thread(n, user, 10, tags=tags)
    ]
    posts += [
        question(100, AFTER_CUTOFF, tags="<B>"),
        question(101, AFTER_CUTOFF, tags="<new>"),
    ]
    recommendations = routing.route_questions(
        frame(spark, "posts", posts), length=2, prior_pairs=1
    )
    assert collect_shortlists(recommendations) == {100: [3, 1], 101: [1, 2]}


def test_routing_recommends_expert_in_second_tag(spark):
    history = [(user, "<any>") for user in range(10)] * 30 + [(99, "<any><niche>")] * 20
    posts = [
        row
        for n, (user, tags) in enumerate(history)
        for row in make_thread(n, user, 9, tags=tags)
    ]
    posts.append(question(9000, AFTER_CUTOFF, tags="<any><niche>"))
    assert collect_shortlists(
        routing.route_questions(frame(spark, "posts", posts), length=2)
    ) == {9000: [99, 0]}


def test_user_clusters_have_low_within_cluster_variance(spark, sample_dir):
    expected_features = sql_rows(
        sample_dir,
        """SELECT user_id, ln(count(*)), avg(ln(latency_ms / 1000)),
                  avg((asker_id IS NOT DISTINCT FROM user_id)::INT)
           FROM pairs GROUP BY user_id HAVING count(*) >= 3""",
    )
    result = np.array(sorted_rows(user_types.cluster_answerers(spark, sample_dir)))
    assert result[:, :4] == pytest.approx(np.array(sorted(expected_features)))

    points = result[:, 1:4] / result[:, 1:4].std(axis=0)
    clusters = result[:, 4].astype(int)
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == clusters).mean() > 0.95
    assert ((points - centroids[clusters]) ** 2).sum() < 0.45 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(("speeds", "types"), [([7, 7], 1), ([7, 7, 900], 2)])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, speeds, types):
    posts = [
        row
        for user, seconds in enumerate(speeds)
        for row in make_thread(user, user, seconds) * 2
    ]
    result = user_types.cluster_users(frame(spark, "posts", posts)).collect()
    assert (len(result), len({row.cluster for row in result})) == (len(speeds), types)
