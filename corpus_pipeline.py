"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables. A stage consumes the full output of the previous one. Every stage except the last
preserves its input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.llm.documents import ensure_min_partitions, read_corpus_table
from answerpace.llm.exact_dedup import drop_exact_duplicates
from answerpace.llm.jaccard_join import drop_near_duplicates
from answerpace.llm.jobs import packed_pieces, train_toxicity_model
from answerpace.llm.suffix_dedup import cut_repeated_bytes
from answerpace.llm.toxicity import drop_toxic
from answerpace.sources.scratch import IterationStateTable


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic rows using a model trained on the labels in ``sf_dir``; keep null/empty texts."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id; null and empty texts are equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (smallest id) per near-duplicate cluster; texts without words are all kept."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated spans of 200+ bytes and recompute ``n_chars``; keep rows left empty."""
    deduplicated = cut_repeated_bytes(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows into sequences; a null or empty text yields only an end token."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet for the next one."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    state_table = IterationStateTable(spark)
    for _, stage in STAGES:
        docs = state_table.replace(stage(spark, ensure_min_partitions(docs), sf_dir))
    return docs
