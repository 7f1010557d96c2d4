import math

import numpy as np
import pytest

from answerpace.llm.embedding_dedup import assign_cells, find_similar_vectors
from tests.llm.corpora import (
    to_multiset,
    connected_components,
    frame,
    with_clashing_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def brute_force(vectors: np.ndarray, threshold: float = 0.9) -> list[tuple]:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= threshold
    roots = connected_components(len(vectors), np.argwhere(adjacency).tolist())
    return [
        (i, int(adjacency[i].sum()) - 1, root, root == i)
        for i, root in enumerate(roots)
    ]


@pytest.mark.parametrize("length", [2, 3, 8])
def test_similar_pairs_are_compared_in_exactly_one_cell(length):
    points = normalize_vectors(
        np.random.default_rng(length).normal(size=(1500, length))
    )
    rows, cells, is_primary = assign_cells(points, points[:40], math.sqrt(0.2))
    primary, replica = np.zeros((2, 1500, 40))
    primary[rows[is_primary], cells[is_primary]] = replica[
        rows[~is_primary], cells[~is_primary]
    ] = 1
    comparison_counts = primary @ primary.T + primary @ replica.T + replica @ primary.T
    assert (comparison_counts[points @ points.T >= 0.9] == 1).all()
    assert comparison_counts.max() == 1 and comparison_counts.mean() < 0.6


@pytest.mark.parametrize(
    ("length", "threshold", "block_size"), [(3, 0.99, 16), (8, 0.9, 8192)]
)
def test_link_counts_and_components_match_brute_force(
    spark, length, threshold, block_size
):
    rng = np.random.default_rng(7)
    base_vectors = rng.normal(size=(500, length))
    cluster = base_vectors[0] + 0.1 * rng.normal(size=(150, length))
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, cluster, 3 * base_vectors[:20], [base_vectors[1]] * 100]
        )
    )
    df = with_clashing_columns(frame(spark, enumerate(vectors.tolist()), SCHEMA))
    actual = find_similar_vectors(df, threshold, block_size)
    assert to_multiset(actual) == to_multiset(brute_force(vectors, threshold))


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3e300, 4e300]),
        (21, [3e-300, 4e-300]),
        (21, [3e-300, 4e-300]),
        (None, [4.0, 3.0]),
        (22, [3.0, 4.0, 0.0]),
        (None, [-1.0, 0.0]),
        # The cosine similarity of these two vectors is exactly 0.9.
        (23, [1.0, 0.0, 0.0, 0.0]),
        (24, [9.0, 3.0, 3.0, 1.0]),
    ]
    assert to_multiset(find_similar_vectors(frame(spark, rows, SCHEMA))) == to_multiset(
        [
            *((i, 0, i, True) for i in range(len(invalid_vectors))),
            (20, 3, 20, True),
            (21, 3, 20, False),
            (21, 3, 20, False),
            (None, 3, 20, False),
            (22, 0, 22, True),
            (None, 0, None, True),
            (23, 1, 23, True),
            (24, 1, 23, False),
        ]
    )


def test_empty_table(spark):
    assert find_similar_vectors(frame(spark, [], SCHEMA)).collect() == []
