"""Analyses of the help graph, where each accepted answer is an edge from asker to answerer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.functions.dates import SECOND_MS
from answerpace.operators.graphs import connected_components, k_core, page_rank
from answerpace.operators.pairs import folded_pairs
from answerpace.operators.rows import COPIES
from answerpace.registry import job
from answerpace.rules import Rules
from answerpace.sources.tables import read_table


def build_help_edges(posts: DataFrame) -> DataFrame:
    """Build asker-to-answerer edges with duplicate counts, excluding self-loops and null owners."""
    pairs = folded_pairs(posts, source="owner_user_id").withColumnRenamed(
        "user_id", "target"
    )
    return pairs.filter(F.col("source") != F.col("target")).select(
        "source", "target", COPIES
    )


@job
def expertise_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by PageRank on the help graph, so that helping an expert counts for more."""
    return page_rank(build_help_edges(read_table(spark, data_dir, "posts"))).toDF(
        "user_id", "score"
    )


@job
def help_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the help graph to detect isolated groups of users."""
    components = connected_components(
        build_help_edges(read_table(spark, data_dir, "posts"))
    )
    return components.toDF("user_id", "community_id", "community_size")


@job
def help_network_core(
    spark: SparkSession, data_dir: str, min_partners: int = 3
) -> DataFrame:
    """Find the help graph's k-core, in which every user has at least ``min_partners`` partners."""
    core = k_core(build_help_edges(read_table(spark, data_dir, "posts")), min_partners)
    return core.toDF("user_id", "core_partners", "all_partners")


def find_fast_partners(
    posts: DataFrame, max_seconds: int = 60, min_exchanges: int = 3
) -> DataFrame:
    """Find user pairs with at least ``min_exchanges`` accepted answers under ``max_seconds``."""
    pairs = folded_pairs(posts, Rules(min_seconds=0), asker_id="owner_user_id")
    is_fast = F.col("latency_ms") < max_seconds * SECOND_MS
    is_by_low_id = F.col("user_id") < F.col("asker_id")
    return (
        pairs.filter(is_fast & (F.col("asker_id") != F.col("user_id")))
        .groupBy(
            F.least("asker_id", "user_id").alias("low_user_id"),
            F.greatest("asker_id", "user_id").alias("high_user_id"),
        )
        .agg(
            F.count_distinct(F.when(is_by_low_id, F.col("answer_id"))).alias(
                "answers_by_low"
            ),
            F.count_distinct(F.when(~is_by_low_id, F.col("answer_id"))).alias(
                "answers_by_high"
            ),
            F.min("latency_ms").alias("fastest_ms"),
        )
        .filter(F.col("answers_by_low") + F.col("answers_by_high") >= min_exchanges)
    )


@job
def suspicious_fast_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that repeatedly accept each other's near-instant answers."""
    return find_fast_partners(read_table(spark, data_dir, "posts"))
