"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns, plus two that need quoting.
CLASHING_COLUMNS = "doc row digest place spans rest score kept group_size keep_id label node ids a.b `c".split()


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(count))


def frame(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    first_column = df[df.columns[0]]
    extra_columns = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.select(
        "*", *(first_column.cast("string").alias(name) for name in extra_columns)
    )


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank, same-id, duplicate, non-Latin and very long documents."""
    rng = random.Random(1)
    duplicate_text = words(rng, 80)
    null_id_text = words(rng, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9004, words(rng, 60)),
        (None, null_id_text),
        (9005, null_id_text),
        (None, words(rng, 50)),
        (None, None),
        (-9006, "Ünï çödé\u00a0no\u2003break \x00 漢字 🙂 İ " * 30),
        (9007, "x" * 5000),
        (2**62, words(rng, 40_000)),
    ]


def stored_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connected_components(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node in its connected component, using union-find."""
    parents = list(range(num_nodes))

    def find(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parents[high] = low
    return [find(node) for node in range(num_nodes)]
