"""Schemas and I/O for the site's tables, stored in a Parquet folder or in the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerpace.sources import files
from answerpace.sources.scratch import unique_name

_LINES_SCHEMA = "line_id bigint, file_name string, line string"
_CHANGE_FIELDS = "change_id bigint, changed_at timestamp, op string, id bigint"
_POST_VALUE_FIELDS = (
    "post_type_id int, accepted_answer_id bigint, parent_id bigint, creation_date string, "
    "owner_user_id bigint, score int"
)

SCHEMAS = {
    "posts": (
        f"id bigint, {_POST_VALUE_FIELDS}, view_count int, title string, tags string, body string, "
        "loaded_at timestamp"
    ),
    "users": (
        "id bigint, display_name string, reputation int, creation_date string, location string, "
        "about_me string"
    ),
    "post_lines": _LINES_SCHEMA,
    "user_lines": _LINES_SCHEMA,
    "pair_lines": _LINES_SCHEMA,
    "post_changes": f"{_CHANGE_FIELDS}, {_POST_VALUE_FIELDS}",
    "user_changes": f"{_CHANGE_FIELDS}, display_name string",
}

# Schemas of the leaderboard's input columns when loaded from a dump.
TYPED_POST_KEYS = (
    "id bigint, post_type_id int, accepted_answer_id bigint, creation_date timestamp, "
    "owner_user_id bigint"
)
USER_NAMES_SCHEMA = "id bigint, display_name string"


def _table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(_table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several of the site's tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def register_view(spark: SparkSession, data_dir: str, table: str) -> str:
    """Register one of the site's tables as a temporary view and return the view name."""
    view_name = unique_name(table)
    read_table(spark, data_dir, table).createTempView(view_name)
    return view_name


def scan_table(spark: SparkSession, name: str, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from a catalog table or view, matching on normalized column names.

    Case and underscores are ignored, so ``post_type_id`` also matches ``PostTypeId``.
    """

    def normalize(column: str) -> str:
        return column.replace("_", "").lower()

    table = spark.table(name)
    selected = []
    for column in columns:
        matches = [
            actual for actual in table.columns if normalize(actual) == normalize(column)
        ]
        if len(matches) != 1:
            raise ValueError(
                f"table {name} needs exactly one column {column}, found {matches}"
            )
        selected.append(table[matches[0]].alias(column))
    return table.select(*selected)


def write_bucketed_table(
    df: DataFrame, name: str, path: str, key: str, num_buckets: int | None = None
) -> DataFrame:
    """Create a catalog table bucketed by ``key``. Defaults to one bucket per shuffle partition."""
    spark = df.sparkSession
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rebalance to limit the files per bucket while still splitting skewed buckets across tasks.
    bucketed = df.withColumn("_bucket", F.pmod(F.hash(key), F.lit(num_buckets)))
    writer = (
        bucketed.hint("rebalance", "_bucket")
        .drop("_bucket")
        .write.bucketBy(num_buckets, key)
    )
    writer.sortBy(key).saveAsTable(
        name, format="parquet", path=files.to_absolute_uri(spark, path)
    )
    return spark.table(name)
