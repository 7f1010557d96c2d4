import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from answerpace.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from tests.llm.corpora import to_multiset, frame, edge_case_rows, with_clashing_columns


def corpus():
    rng = random.Random(2)
    texts = [
        rng.choice(["Hot", "hOT", f"text {rng.randrange(90)}"]) for _ in range(400)
    ]
    return [
        *enumerate([*texts, "É", "é", "K", "\u212a", "a b", "a  b"]),
        *edge_case_rows(),
    ]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(doc_id)
    for digest, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(b"aaaabbcdefg"), max_size=30)), st.integers(1, 5)
)
def test_misra_gries_respects_size_and_error_bounds(batches, num_counters):
    batches = [[bytes([item]) for item in batch] for batch in batches]
    exact_counts = Counter(item for batch in batches for item in batch)
    summary = misra_gries(
        (pa.array(batch, pa.binary()) for batch in batches), num_counters
    )
    estimates = dict(zip(*summary.to_pydict().values()))
    assert len(estimates) <= num_counters
    for item, count in exact_counts.items():
        assert (
            0
            <= count - estimates.get(item, 0)
            <= exact_counts.total() / (num_counters + 1)
        )


def test_heavy_hitters_are_exactly_the_groups_meeting_the_threshold(spark):
    digests = [b"a"] * 30 + [b"b"] * 10 + [b"c"] * 9 + [bytes([i]) for i in range(51)]
    random.Random(0).shuffle(digests)
    actual = find_heavy_hitters(
        frame(spark, enumerate(digests), "doc_id bigint, digest binary"), 10
    )
    max_ids = {digest: doc_id for doc_id, digest in enumerate(digests)}
    assert to_multiset(actual) == to_multiset(
        [(b"a", max_ids[b"a"], 30), (b"b", max_ids[b"b"], 10)]
    )


@pytest.mark.parametrize("one_in", [1, 10, None])
def test_result_is_independent_of_which_groups_are_broadcast(spark, one_in):
    docs = with_clashing_columns(frame(spark, corpus()))
    assert to_multiset(find_exact_duplicates(docs, one_in)) == to_multiset(
        brute_force(corpus())
    )


@pytest.mark.parametrize("one_in", [10, None])
def test_dedup_keeps_one_unchanged_row_per_group(spark, one_in):
    docs = with_clashing_columns(frame(spark, corpus()))
    deduplicated = drop_exact_duplicates(docs, one_in)
    expected = {(digest, keep_id) for _, keep_id, _, _, digest in brute_force(corpus())}
    assert deduplicated.columns == docs.columns
    rows = deduplicated.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        keep_id for _, keep_id in expected
    )
    assert to_multiset(rows) <= to_multiset(docs)


def test_empty_table(spark):
    docs = frame(spark, [])
    assert (
        find_exact_duplicates(docs).collect()
        == drop_exact_duplicates(docs).collect()
        == []
    )
