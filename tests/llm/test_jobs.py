"""End-to-end tests for the built-in corpus jobs and the corpus pipeline."""

import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from answerpace.llm import jobs
from answerpace.llm.__main__ import main
from answerpace.plain_sql import plain_sql
from answerpace.sources.scratch import materialize
from answerpace.sources.tables import SCHEMAS
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    to_multiset,
    frame,
    edge_case_rows,
    stored_rows,
    with_clashing_columns,
    words,
)
from tests.llm.test_byte_bpe import library_encoding
from tests.llm.test_repeats import brute_force


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "job",
    [jobs.exact_dedup, jobs.jaccard_join, jobs.substring_dedup, jobs.embedding_dedup],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    tables = [*SCHEMAS, "documents", "embeddings"]
    assert (
        assert_matches_sql(job(spark, sample_dir), sample_dir, plain_sql(job), tables)
        > 0
    )


def test_cli_writes_job_output(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("answerpace.llm.__main__.open_session", lambda name: spark)
    main(["exact_dedup", sample_dir, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(stored_rows(sample_dir))


def test_suffix_array_dedup_matches_brute_force(spark, sample_dir):
    ids, texts = zip(
        *((doc_id, text.encode()) for doc_id, text in stored_rows(sample_dir))
    )
    assert to_multiset(jobs.suffix_array_dedup(spark, sample_dir)) == to_multiset(
        (
            doc_id,
            len(text),
            len(text) - len(retained),
            len(spans),
            sha256(bytes(retained)),
        )
        for doc_id, text, (spans, retained) in zip(ids, texts, brute_force(texts, 200))
    )


def test_byte_bpe_digests(spark, sample_dir):
    encode = library_encoding().encode_ordinary
    expected = []
    for doc_id, text in stored_rows(sample_dir):
        ids = list(map(str, encode(text)))
        expected.append(
            (doc_id, len(ids), sha256(",".join(ids).encode()), sha256(text.encode()))
        )
    assert to_multiset(jobs.byte_bpe(spark, sample_dir)) == to_multiset(expected)


def test_packing_fills_all_sequences_but_the_last(spark, sample_dir):
    pieces = jobs.packing(spark, sample_dir).collect()
    seq_lengths = Counter()
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    for piece in pieces:
        seq_lengths[piece.sequence_id] += piece.length
    assert len(token_counts) == len(
        stored_rows(sample_dir)
    ) and seq_lengths.total() == sum(token_counts.values())
    assert {
        seq_lengths[sequence_id] for sequence_id in range(len(seq_lengths) - 1)
    } == {2048}


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_held_out_accuracy(spark, sample_dir, job, label):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    true_labels = dict(stored_rows(data_dir, "labels", ["doc_id", label]))
    scored = job(spark, data_dir).collect()
    assert len(scored) == len(stored_rows(data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    for class_id in (0, 1):
        assert confusion[class_id, class_id] > 9 * (confusion[0, 1] + confusion[1, 0])


def test_html_extraction_returns_article_text(spark, sample_dir):
    article = F.regexp_extract("html", "(?s)<article>(.*)</article>", 1)
    text = F.regexp_replace(
        F.regexp_replace(article, r"\s+", " "), r"( ?<[^>]*> ?)+", "\n"
    )
    for entity, character in (("&quot;", '"'), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(character))
    text = F.btrim(text, F.lit("\n"))
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    expected = pages.select("page_id", "url", text, F.length(text))
    assert to_multiset(jobs.html_extraction(spark, sample_dir)) == to_multiset(expected)


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir):
    rng = random.Random(10)
    exact_dup, near_dup, passage, unique = (words(rng, 150) for _ in range(4))
    # The insults are synthetic test data.
    toxic = f"{words(rng, 80)} idiot, moron, worthless stupid loser"
    texts = [toxic, exact_dup, exact_dup.upper(), near_dup, f"{near_dup} x"]
    texts += [f"{unique}:{passage}", f"é{passage}"]
    docs = frame(spark, [*enumerate(texts), *edge_case_rows()]).withColumn(
        "n_chars", F.length("text")
    )
    docs, dropped_ids = with_clashing_columns(docs), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, sample_dir))
        assert result.dtypes == docs.dtypes
        dropped_ids.append(
            to_multiset(docs.select("doc_id")) - to_multiset(result.select("doc_id"))
        )
        docs = result

    assert dropped_ids == [
        to_multiset(zip(ids)) for ids in ([0], [1, 9001, 9004, None, None], [4], [])
    ]
    remaining = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    assert [remaining[i] for i in (3, 5, 6)] == [
        (text, len(text)) for text in (near_dup, f"{unique}:", "é")
    ]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    assert to_multiset(pieces.filter("start = 0").select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )


def test_pipeline_on_empty_tables(spark, sample_dir, tmp_path):
    for table in ("documents", "labels"):
        source_df = spark.read.parquet(f"{sample_dir}/{table}.parquet")
        source_df.limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
