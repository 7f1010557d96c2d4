"""Tests for caching across tasks in Python workers. All texts are synthetic."""

import gc

import pytest

from answerpace.llm.byte_bpe import encode
from answerpace.llm.jobs import BYTE_RANKS_FILE, packed_pieces
from answerpace.llm.tasks import _wrap_as_step, cached_for_step, map_slices
from answerpace.llm.vocabulary import vocabulary_path
from answerpace.llm.words import WordTokenCache
from tests.llm.corpora import frame


def encoded(docs):
    return encode(docs, vocabulary_path(BYTE_RANKS_FILE))


@pytest.mark.parametrize("tokenize", [packed_pieces, encoded])
def test_later_step_evicts_tokenizer_cache_from_workers(spark, tokenize):
    def count_caches(rows):
        return [[sum(type(obj) is WordTokenCache for obj in gc.get_objects())]]

    docs = frame(
        spark, [(doc_id, f"word{doc_id}") for doc_id in range(200)]
    ).repartition(32)
    assert len(tokenize(docs).collect()) >= 200
    assert {
        row.memos for row in map_slices(docs, count_caches, "memos int").collect()
    } == {0}


def test_cache_is_shared_only_within_a_step():
    build = cached_for_step(lambda name: object())
    first_step = _wrap_as_step(build)
    second_step = _wrap_as_step(build)
    cached = first_step("table")
    assert first_step("table") is cached
    assert second_step("table") is not cached
