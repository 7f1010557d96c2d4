import random
from itertools import product

import numpy as np
import pytest

from answerpace.llm.crf import TokenSequences, Crf, ForwardBackward
from answerpace.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    to_multiset,
    frame,
    edge_case_rows,
    with_clashing_columns,
    words,
)

LABELS_SCHEMA = "doc_id bigint, label int"
# Made-up insults.
INSULTS = ["blörk", "zarflet", "zarfling", "gnusp"]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(9), []
    for doc_id in range(300):
        tokens = words(rng, 120, 500).split() + rng.sample(INSULTS, 3) * (
            doc_id % 5 == 0
        )
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
    labels = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id in [*range(300), 9001, 9002, 9004]
    ]
    docs = with_clashing_columns(frame(spark, rows + edge_case_rows()))
    return fit_toxicity_model(docs, frame(spark, labels, LABELS_SCHEMA))


@pytest.mark.parametrize("length", range(1, 11))
def test_forward_backward_matches_brute_force(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(0, 2, length)
    transition_weight = rng.normal(0, 2)
    has_previous = np.append(False, rng.random(length - 1) < 0.8)
    tags = np.array(list(product([0, 1], repeat=length)))
    pairs = tags * np.roll(tags, 1, axis=1) * has_previous
    potentials = np.exp(tags @ emissions + transition_weight * pairs.sum(axis=1))
    posterior = ForwardBackward(emissions, transition_weight, has_previous)
    assert posterior.log_partitions().sum() == pytest.approx(np.log(potentials.sum()))
    assert posterior.marginals() == pytest.approx(potentials @ tags / potentials.sum())
    assert posterior.pair_marginals() == pytest.approx(
        potentials @ pairs / potentials.sum()
    )


def test_long_sequences_with_extreme_emissions_do_not_overflow():
    emissions = np.repeat([900.0, -900.0], 100_000)
    marginals = ForwardBackward(emissions, 5, np.arange(200_000) > 0).marginals()
    assert np.allclose(marginals, emissions > 0)


def test_crf_fit_recovers_true_weights():
    tags = np.array(list(product([False, True], repeat=2)))
    potentials = np.exp(tags @ [2 - 1.5, -1.5] + tags.all(axis=1))
    sequences = TokenSequences(
        np.arange(8) % 2 == 1, np.arange(0, 8, 2), np.zeros(4, int)
    )
    fitted = Crf.fit(
        sequences, tags.ravel(), np.repeat(1e5 * potentials, 2), n_features=1
    )
    assert [*fitted.weights, fitted.bias, fitted.cohesion] == pytest.approx(
        [2, -1.5, 1], abs=0.01
    )


def test_spans_use_code_point_offsets_in_short_and_long_texts(spark, model):
    toxic_text = "é🙂 w1 “BLÖRK” w2 w3 gnusp, zarflet! w4"
    texts = [toxic_text, f"{words(random.Random(1), 50_000)} {toxic_text}"]
    for doc_id, score, spans in score_toxicity(
        frame(spark, enumerate(texts)), model
    ).collect():
        assert score > 0.5
        assert [texts[doc_id][start:end] for start, end in spans] == [
            "BLÖRK",
            "gnusp, zarflet",
        ]


def test_filter_drops_toxic_row_and_preserves_edge_case_rows(spark, model):
    docs = with_clashing_columns(
        frame(spark, [(1, " ".join(INSULTS)), *edge_case_rows()])
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df) == to_multiset(
        row for row in docs.collect() if row.doc_id != 1
    )


@pytest.mark.parametrize(
    "labels", [[], [(9004, 0)], [(9004, 1)], [(9001, 1), (9002, 0)]]
)
def test_no_documents_are_flagged_with_too_few_labels(spark, labels):
    docs = frame(spark, edge_case_rows())
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, frame(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert len(scored) == len(edge_case_rows())
    assert all(0 <= row.score < 0.5 and not row.spans for row in scored)


def test_empty_table(spark, model):
    docs = frame(spark, [])
    assert (
        score_toxicity(docs, model).collect() == drop_toxic(docs, model).collect() == []
    )
