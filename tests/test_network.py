"""Test the iterative jobs against direct, dense reference solutions."""

import math
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from answerpace.operators import graphs
from answerpace.operators.fixed_point import ConvergenceError, solve_fixed_point
from answerpace.plans.network import duels, helping, topics
from answerpace.sources.scratch import IterationStateTable
from tests.compare import sql_rows
from tests.sites import answer, frame, collect_rows, sorted_rows, make_thread

EDGES_SCHEMA = "source bigint, target bigint"


def query_help_edges(data_dir):
    return sql_rows(
        data_dir, "SELECT asker_id, user_id FROM pairs WHERE asker_id <> user_id"
    )


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    return neighbours


def exact_page_rank(edges):
    index = {node: i for i, node in enumerate(build_adjacency(edges))}
    num_nodes = len(index)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target in edges:
        weights[index[target], index[source]] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return dict(zip(index, scores))


def exact_components(edges):
    neighbours = build_adjacency(edges)
    rows = []
    visited = set()
    for root in sorted(neighbours):
        if root not in visited:
            members = [root]
            visited.add(root)
            for member in members:
                members += neighbours[member] - visited
                visited |= neighbours[member]
            rows += [(member, root, len(members)) for member in members]
    return sorted(rows)


def exact_k_core(edges, k):
    neighbours = build_adjacency(edges)
    core = set(neighbours)
    while low_degree_nodes := {
        node for node in core if len(neighbours[node] & core) < k
    }:
        core -= low_degree_nodes
    return sorted(
        (node, len(neighbours[node] & core), len(neighbours[node])) for node in core
    )


@pytest.fixture(scope="module")
def hard_links():
    """Edges forming a star, a long chain, cycles, parallel edges and a clique joined to a ladder."""
    chain = random.Random(2).sample(range(1000, 1300), 300)
    return [
        *((leaf, 0) for leaf in range(1, 200)),
        *zip(chain, chain[1:]),
        *[
            (-1, -2),
            (-2, -1),
            (-3, -4),
            (-4, -5),
            (-5, -3),
            (-6, -3),
            (-6, -3),
            (-6, -1),
        ],
        *((a, b) for a in range(500, 504) for b in range(a + 1, 504)),
        *((node, node - offset) for node in range(504, 510) for offset in (1, 2)),
        (700, 701),
    ]


def test_expertise_rank_matches_reference_within_tolerance(spark, sample_dir):
    scores = dict(collect_rows(helping.expertise_rank(spark, sample_dir)))
    assert scores == pytest.approx(
        exact_page_rank(query_help_edges(sample_dir)), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_communities_and_k_core_match_reference(spark, sample_dir):
    edges = query_help_edges(sample_dir)
    assert sorted_rows(helping.help_communities(spark, sample_dir)) == exact_components(
        edges
    )
    assert sorted_rows(helping.help_network_core(spark, sample_dir)) == exact_k_core(
        edges, 3
    )


def test_page_rank_on_pathological_graphs(spark, hard_links):
    scores = dict(
        collect_rows(graphs.page_rank(frame(spark, EDGES_SCHEMA, hard_links)))
    )
    assert scores == pytest.approx(exact_page_rank(hard_links), rel=1e-3)


def test_connected_components_and_k_core_on_pathological_graphs(spark, hard_links):
    edges_df = frame(spark, EDGES_SCHEMA, hard_links)
    assert sorted_rows(graphs.connected_components(edges_df)) == exact_components(
        hard_links
    )
    assert sorted_rows(graphs.k_core(edges_df, 3)) == exact_k_core(hard_links, 3)
    assert graphs.k_core(edges_df, 4).count() == 0


def test_k_core_prunes_long_chain_with_few_state_writes(spark):
    ladder_edges = [
        (node, node - offset) for node in range(2, 120) for offset in (1, 2)
    ]
    with patch.object(
        IterationStateTable, "replace", autospec=True, wraps=IterationStateTable.replace
    ) as replace_spy:
        assert graphs.k_core(frame(spark, EDGES_SCHEMA, ladder_edges), 3).count() == 0
    assert replace_spy.call_count < 20


def exact_strengths(first_answers):
    """Return ``{user: (wins, losses, strength)}``, fitted to all duels with damped Newton steps."""
    threads, win_counts = defaultdict(list), Counter()
    for thread_id, user, ts in first_answers:
        threads[thread_id].append((user, ts))
    for answers in threads.values():
        win_counts.update(
            (a, b) for a, a_ts in answers for b, b_ts in answers if a_ts < b_ts
        )
    index = {user: i for i, user in enumerate(build_adjacency(win_counts))}
    wins = np.zeros((len(index), len(index)))
    for (winner, loser), count in win_counts.items():
        wins[index[winner], index[loser]] = count

    duel_counts = wins + wins.T
    ratings = np.zeros(len(index))
    for _ in range(200):
        win_prob = 1 / (1 + np.exp(ratings - ratings[:, None]))
        prior = 1 / (1 + np.exp(-ratings))
        gradient = (
            wins.sum(axis=1) - (duel_counts * win_prob).sum(axis=1) + 5 - 10 * prior
        )
        curvature = duel_counts * win_prob * (1 - win_prob)
        step = np.linalg.solve(
            np.diag(curvature.sum(axis=1) + 10 * prior * (1 - prior)) - curvature,
            gradient,
        )
        ratings += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            return dict(
                zip(index, zip(wins.sum(axis=1), wins.sum(axis=0), np.exp(ratings)))
            )
    raise AssertionError("the dense solution did not converge")


def assert_scores_match(result_df, first_answers):
    actual = {user: tuple(stats) for user, *stats in collect_rows(result_df)}
    expected = exact_strengths(first_answers)
    assert {user: row[:2] for user, row in actual.items()} == {
        user: row[:2] for user, row in expected.items()
    }
    assert [actual[user][2] for user in expected] == pytest.approx(
        [row[2] for row in expected.values()], rel=5e-3
    )


@pytest.mark.parametrize("site", ["sample_dir", "awkward_dir"])
def test_strengths_match_brute_force_reference(spark, request, site):
    data_dir = request.getfixturevalue(site)
    first_answers = sql_rows(
        data_dir,
        """SELECT parent_id, owner_user_id, min(ms) FROM timed_posts
           WHERE post_type_id = 2 AND parent_id + owner_user_id + ms IS NOT NULL GROUP BY ALL""",
    )
    assert_scores_match(duels.head_to_head_strength(spark, data_dir), first_answers)


def test_strengths_with_large_thread_ties_and_one_sided_pair(spark):
    rng = random.Random(4)
    first_answers = [(0, user, rng.choice([500, user, user])) for user in range(400)]
    first_answers += [
        (n, user, rng.randrange(9))
        for n in range(1, 150)
        for user in rng.sample(range(450), 2)
    ]
    first_answers += [(n, user, user) for n in range(200, 900) for user in (1000, 1001)]
    posts_df = frame(
        spark,
        "posts",
        [answer(None, ts, user, parent) for parent, user, ts in first_answers],
    )
    assert_scores_match(duels.rate_users(posts_df), first_answers)


def test_very_large_thread_needs_no_extra_iterations(spark):
    posts_df = frame(
        spark, "posts", [answer(None, user, user, 0) for user in range(5000)]
    )
    with patch.object(
        duels, "_expected_wins", wraps=duels._expected_wins
    ) as expected_wins_spy:
        strengths = [
            strength for *_, strength in sorted_rows(duels.rate_users(posts_df))
        ]
    assert expected_wins_spy.call_count <= 14
    assert strengths == sorted(strengths, reverse=True)
    assert strengths[0] * strengths[-1] == pytest.approx(1, rel=1e-2)


def test_small_threads_are_preaggregated_per_user_pair(spark):
    first_answers = [(n, user, (n + user) % 5) for n in range(600) for user in range(3)]
    posts_df = frame(
        spark,
        "posts",
        [answer(None, ts, user, parent) for parent, user, ts in first_answers],
    )
    with patch.object(
        duels, "_expected_wins", wraps=duels._expected_wins
    ) as expected_wins_spy:
        assert_scores_match(duels.rate_users(posts_df), first_answers)
    *input_dfs, _ratings = expected_wins_spy.call_args.args
    assert sum(df.count() for df in input_dfs) == 3 * 2


def test_each_iteration_writes_history_once_in_single_precision(spark):
    rng = random.Random(6)
    first_answers = [
        (size, user, rng.randrange(9))
        for size in range(20)
        for user in rng.sample(range(30), size)
    ]
    posts_df = frame(
        spark,
        "posts",
        [answer(None, ts, user, parent) for parent, user, ts in first_answers],
    )
    original_replace = IterationStateTable.replace
    with (
        patch.object(
            duels, "_expected_wins", wraps=duels._expected_wins
        ) as expected_wins_spy,
        patch.object(
            IterationStateTable, "replace", autospec=True, side_effect=original_replace
        ) as replace_spy,
    ):
        assert_scores_match(duels.rate_users(posts_df), first_answers)
    history_dtypes = [
        dict(call.args[1].dtypes).get("steps") for call in replace_spy.call_args_list
    ]
    assert (
        list(filter(None, history_dtypes))
        == ["array<float>"] * expected_wins_spy.call_count
    )


def solve_exact_adjusted_speeds(observations):
    """Return ``{user: speed}`` from ``(user, topic, latency_ms)`` rows via the normal equations."""
    effects = dict.fromkeys(
        [("user", u) for u, _, _ in observations]
        + [("topic", t) for _, t, _ in observations]
    )
    index = {effect: i for i, effect in enumerate(effects)}
    design = np.zeros((len(observations), len(index)))
    for row, (user, topic, _) in enumerate(observations):
        design[row, [index["user", user], index["topic", topic]]] = 1
    log_latency = np.log([latency / 1000 for _, _, latency in observations])
    coefficients = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(index)),
        design.T @ (log_latency - log_latency.mean()),
    )
    return {
        key: math.exp(log_latency.mean() + coefficients[i])
        for (kind, key), i in index.items()
        if kind == "user"
    }


def test_topic_adjusted_speeds_match_reference_within_tolerance(spark, sample_dir):
    observations = sql_rows(sample_dir, "SELECT user_id, topic, latency_ms FROM pairs")
    actual = collect_rows(topics.topic_adjusted_speed(spark, sample_dir))
    assert {user: count for user, count, _ in actual} == Counter(
        user for user, _, _ in observations
    )
    assert {u: speed for u, _, speed in actual} == pytest.approx(
        solve_exact_adjusted_speeds(observations), rel=1e-3
    )


def test_topic_adjustment_converges_when_users_and_topics_are_confounded(spark):
    """Alternating updates alone would need thousands of iterations to separate the effects."""
    groups = [
        (1, "<a>", 10, 3000),
        (2, "<b>", 9000, 2000),
        (2, "<a>", 50, 1),
        (3, None, 300, 40),
    ]
    rows, observations = [], []
    for i, (user, tags, seconds, copies) in enumerate(groups):
        question_row, answer_row = make_thread(i, user, seconds, tags=tags)
        rows += [question_row] * copies + [answer_row]
        observations += [(user, tags, seconds * 1000)] * copies
    actual = collect_rows(topics.adjust_for_topics(frame(spark, "posts", rows)))
    assert {u: speed for u, _, speed in actual} == pytest.approx(
        solve_exact_adjusted_speeds(observations), rel=1e-3
    )


def test_unsolvable_system_raises_convergence_error(spark):
    def divergent_update(state_df):
        return state_df.withColumns(
            {"step": F.lit(1.0), "weight": F.lit(1.0), "settled": F.lit(False)}
        )

    with pytest.raises(ConvergenceError):
        solve_fixed_point(
            spark.range(2).withColumn("estimate", F.lit(0.0)),
            divergent_update,
            max_sweeps=3,
        )
