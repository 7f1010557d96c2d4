"""Predefined corpus jobs, each applying one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.llm import toxicity
from answerpace.llm.byte_bpe import encode_and_decode
from answerpace.llm.documents import ensure_min_partitions, read_corpus_table
from answerpace.llm.embedding_dedup import find_similar_vectors
from answerpace.llm.exact_dedup import find_exact_duplicates
from answerpace.llm.html_extraction import extract_main_text, fit_extractor
from answerpace.llm.jaccard_join import find_near_duplicates
from answerpace.llm.labels import training_labels, with_predictions
from answerpace.llm.packing import pack_documents
from answerpace.llm.quality import score_quality
from answerpace.llm.substring_dedup import find_repeated_words
from answerpace.llm.suffix_dedup import find_repeated_bytes
from answerpace.llm.vocabulary import vocabulary_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUALITY_THRESHOLD = 0.3


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return training_labels(read_corpus_table(spark, data_dir, "labels"), label_col)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(ensure_min_partitions(pages), fit_extractor(pages))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted on the training split."""
    scored = score_quality(
        _read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "quality"),
    )
    return with_predictions(scored, QUALITY_THRESHOLD)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the training split of the documents in ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity and locate its toxic spans."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return with_predictions(scored, toxicity.THRESHOLD)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the copy retained by exact deduplication."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's near-duplicate cluster and number of direct matches."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return every document's token count and hashes of its token ids and decoded text."""
    ranks_path = vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    return encode_and_decode(_read_documents(spark, data_dir), ranks_path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return segments with token ids and checksums."""
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, word_by_word=True
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document segment in the packed training sequences."""
    return packed_pieces(_read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics for duplicate substrings of at least 200 bytes."""
    return find_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics for duplicate sequences of at least 35 words."""
    return find_repeated_words(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by cosine similarity >= 0.9, keeping one per cluster."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


JOBS = {
    job.__name__: job
    for job in (
        html_extraction,
        quality_scores,
        toxicity_scores,
        exact_dedup,
        jaccard_join,
        suffix_array_dedup,
        substring_dedup,
        embedding_dedup,
        byte_bpe,
        packing,
    )
}
