import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from answerpace.llm.labels import training_labels, with_predictions
from answerpace.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from answerpace.llm.text_statistics import document_statistics, compute_text_statistics
from tests.llm.corpora import (
    to_multiset,
    frame,
    edge_case_rows,
    with_clashing_columns,
    words,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def make_labelled_examples(count: int = 80) -> tuple[list, list]:
    rng = random.Random(8)
    texts = [
        words(rng, rng.randrange(20, 200), 5000 if i % 2 else 3) for i in range(count)
    ]
    return list(enumerate(texts)), [(i, i % 2) for i in range(count)]


def test_text_statistics_match_known_values():
    stats = compute_text_statistics(pa.array(["", "ab ab C1 ab#", " "]))
    assert all(
        values[0] == 0 and np.isfinite(values).all() for values in stats.values()
    )
    expected_ratios = {
        "upper_case_bytes": 1 / 12,
        "commonest_word": 2 / 4,
        "stuttered_words": 1 / 4,
    }
    assert {name: stats[name][1] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 4))
    features = FourierFeatures.draw(np.zeros(4), np.ones(4), 20_000, bandwidth=2).of(
        points
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    xs, ys = fit_isotonic_curve([(3, 1, 1), (0, 0, 1), (1, 0.8, 1), (2, 0.4, 3)])
    assert [*xs, *ys] == pytest.approx([0, 1.75, 3, 0, 0.5, 1])


def test_aggregated_normal_equations_match_ridge_solution(spark):
    rows, labels = make_labelled_examples()
    statistics = document_statistics(frame(spark, rows))
    model = fit_quality_model(
        statistics, frame(spark, labels, LABELS_SCHEMA), n_features=32, ridge=0.5
    )
    z = model.features.of(np.array([row[1:] for row in statistics.collect()]))
    solution = np.linalg.solve(
        z.T @ z + 0.5 * np.eye(32), z.T @ [label for _, label in labels]
    )
    assert model.weights == pytest.approx(solution)


def test_scores_unlabelled_and_edge_case_rows(spark):
    rows, labels = make_labelled_examples()
    docs = with_clashing_columns(frame(spark, rows + edge_case_rows()))
    scored = score_quality(docs, frame(spark, labels[:60], LABELS_SCHEMA)).collect()
    scores = dict(scored)
    assert to_multiset(row[:1] for row in scored) == to_multiset(
        row[:1] for row in rows + edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scored) and scores[9001] == scores[9002]
    assert [(i, round(scores[i])) for i in range(60, 80)] == labels[60:]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_score_is_constant_with_too_few_labels(spark, labels, score):
    docs = frame(spark, [(1, "a"), (2, "b c"), (3, None)])
    scored = score_quality(docs, frame(spark, labels, LABELS_SCHEMA))
    assert {row.score for row in scored.collect()} == {score}


def test_empty_table(spark):
    assert (
        score_quality(frame(spark, []), frame(spark, [(1, 1)], LABELS_SCHEMA)).collect()
        == []
    )


def test_training_excludes_held_out_null_and_conflicting_labels(spark):
    held_out_ids = [i for i in range(50) if zlib.crc32(str(i).encode()) % 5 == 0]
    a, b, c, d, *_ = (i for i in range(50) if i not in held_out_ids)
    rows = [
        (held_out_ids[0], 1),
        (None, 1),
        (a, 1),
        (a, 1),
        (b, 0),
        (b, 1),
        (c, None),
        (d, 0),
        (d, 7),
    ]
    assert to_multiset(
        training_labels(frame(spark, rows, LABELS_SCHEMA), "label")
    ) == to_multiset([(a, 1), (d, 0)])

    scored = frame(
        spark,
        [(held_out_ids[0], 0.3), (a, 0.29), (None, 1.0)],
        "doc_id bigint, score double",
    )
    assert to_multiset(with_predictions(scored, 0.3)) == to_multiset(
        [(held_out_ids[0], True, 0.3, 1), (a, False, 0.29, 0), (None, False, 1, 1)]
    )
