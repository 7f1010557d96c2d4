import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from answerpace.llm.jaccard_join import (
    SimilarityCriteria,
    posterior_tail_probability,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    to_multiset,
    connected_components,
    frame,
    edge_case_rows,
    with_clashing_columns,
    words,
)


def brute_force(rows, threshold=0.8, shingle_size=5) -> list[tuple]:
    """Compare all pairs and return ``(doc_id, class_id, n_links, component root)`` for each row."""
    tokens = [tuple((text or "").encode().lower().split()) for _, text in rows]
    shingle_sets = [
        {t[i : i + shingle_size] for i in range(max(len(t) - shingle_size, 0) + 1) if t}
        for t in tokens
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and overlap / (len(left) + len(right) - overlap) >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = connected_components(len(rows), edges)
    min_ids = {}
    for (doc_id, _), root in zip(rows, roots):
        ids = [doc_id, min_ids.get(root, doc_id)]
        min_ids[root] = None if None in ids else min(ids)
    return [
        (rows[i][0], min_ids[root], degrees[i], root) for i, root in enumerate(roots)
    ]


def corpus() -> list[tuple]:
    rng = random.Random(6)

    def mutate(text: str, num_edits: int) -> str:
        tokens = text.split()
        for _ in range(num_edits):
            tokens[rng.randrange(len(tokens))] = words(rng, 1)
        return " ".join(tokens)

    base_text = words(rng, 150)
    chain_words = words(rng, 400).split()
    boundary_words = words(rng, 105).split()
    texts = [mutate(base_text, rng.randrange(5)) for _ in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    # Sharing 80 of 100 shingles is exactly at the threshold; 80 of 101 is just below it.
    texts += [" ".join(boundary_words[:count]) for count in (84, 104, 105)]
    texts += ["a b", "A\n b ", "a b c", *(words(rng, 40) for _ in range(30))]
    long_text = edge_case_rows()[-1][1]
    rng.shuffle(texts)
    return [
        *enumerate([*texts, mutate(long_text, 200), mutate(long_text, 1500)]),
        *edge_case_rows(),
    ]


def test_posterior_matches_numerical_integration():
    grid = (np.arange(100_000) + 0.5) / 100_000
    likelihood = grid**20 * (1 - grid) ** 12
    integral = likelihood[grid >= 0.8].sum() / likelihood.sum()
    assert posterior_tail_probability(0.8, 20, 32) == pytest.approx(integral, rel=1e-6)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarities = np.repeat([1, 0.8, 0.35], [1, 5000, 5000])
    signatures = (
        np.random.default_rng(0).random((10_001, 128)) > similarities[:, None]
    ) * 1
    _, candidates = SimilarityCriteria().prune(
        signatures, np.zeros(10_000, int), np.arange(1, 10_001)
    )
    assert candidates.tolist() == list(range(1, 5001))


def test_rejects_settings_with_insufficient_recall():
    with pytest.raises(ValueError, match="too few"):
        SimilarityCriteria(threshold=0.2)


@pytest.mark.parametrize(
    ("threshold", "width", "block_size"), [(0.8, 5, 16), (0.6, 3, 512)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, threshold, width, block_size
):
    docs = with_clashing_columns(frame(spark, corpus()))
    actual = find_near_duplicates(
        docs, SimilarityCriteria(threshold, width), block_size
    ).drop("kept")
    assert to_multiset(actual) == to_multiset(
        row[:3] for row in brute_force(corpus(), threshold, width)
    )


def test_dedup_keeps_one_unchanged_row_per_cluster(spark):
    docs = with_clashing_columns(frame(spark, corpus()))
    deduplicated = drop_near_duplicates(docs)
    class_id_by_root = {
        root: class_id for _, class_id, _, root in brute_force(corpus())
    }
    assert deduplicated.columns == docs.columns
    rows = deduplicated.collect()
    assert Counter(row.doc_id for row in rows) == Counter(class_id_by_root.values())
    assert to_multiset(rows) <= to_multiset(docs)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_table_and_null_or_empty_texts(spark, rows):
    assert to_multiset(find_near_duplicates(frame(spark, rows))) == to_multiset(
        (i, i, 0, True) for i, _ in rows
    )
