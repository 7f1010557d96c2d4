"""Load dump and pair files into typed tables, and export a table as a dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from answerpace.functions.fields import count_fields
from answerpace.functions.text import is_valid_long
from answerpace.operators.rows import filter_not_null
from answerpace.registry import job
from answerpace.sources import files
from answerpace.sources.delimited import PAIR_FIELDS, with_parsed_fields
from answerpace.sources.dumps import (
    attribute_names,
    parse_dump,
    parse_lines,
    validate_dump,
    typed_columns,
    write_dump,
)
from answerpace.sources.lines import restore_files, scan_lines
from answerpace.sources.quarantine import MALFORMED, quarantine, write_split_by_validity
from answerpace.sources.scratch import job_folder, unique_name
from answerpace.sources.tables import read_table

LOADED_POSTS = (
    "id bigint, post_type_id int, accepted_answer_id bigint, parent_id bigint, "
    "creation_date timestamp, owner_user_id bigint, score int, view_count int, "
    "title string, tags string, body string"
)
LOADED_USERS = (
    "id bigint, display_name string, reputation int, creation_date timestamp, "
    "location string, about_me string"
)
_EXPORT_SUMMARY_SCHEMA = (
    "id bigint, post_type_id int, accepted_answer_id bigint, creation_date string, "
    "owner_user_id bigint, tags string, body string"
)


def load_posts(spark: SparkSession, path: str, table: str, folder: str) -> DataFrame:
    """Create the catalog table ``table`` from a posts dump, with one row per record.

    Writes the table's files to ``<folder>/table`` and malformed lines to ``<folder>/quarantine``.
    The dump is read once and its text is written once.
    """
    _require_new_table(spark, table)
    parsed = parse_lines(scan_lines(spark, path), attribute_names(LOADED_POSTS))
    rows = parsed.filter("is_record OR is_malformed")
    is_malformed = F.col("is_malformed")
    columns = [
        *typed_columns(LOADED_POSTS),
        F.when(is_malformed, F.col("line")).alias("line"),
    ]
    write_split_by_validity(rows, is_malformed, columns, f"{folder}/table", "parquet")
    malformed = spark.read.schema("line string").parquet(f"{folder}/table/faulty")
    quarantine(
        malformed.select(F.lit(MALFORMED).alias("reason"), "line"),
        f"{folder}/quarantine",
    )
    location = files.to_absolute_uri(spark, f"{folder}/table/sound")
    return spark.catalog.createTable(
        table, location, "parquet", StructType.fromDDL(LOADED_POSTS)
    )


def load_users(spark: SparkSession, path: str, table: str, folder: str) -> DataFrame:
    """Create the catalog table ``table`` from the distinct records of a users dump.

    Writes the table's files to ``<folder>/table``. Malformed lines and records without a valid id
    are written to ``<folder>/quarantine``.
    """
    _require_new_table(spark, table)
    id_error = F.when(~is_valid_long("Id"), "bad_id")
    names = attribute_names(LOADED_USERS)
    columns = typed_columns(LOADED_USERS)
    dump = parse_dump(scan_lines(spark, path), names, columns, {"id": id_error})
    records = validate_dump(dump, "id", f"{folder}/quarantine")
    users = filter_not_null(records, ["id"]).distinct()
    users.write.saveAsTable(
        table, format="parquet", path=files.to_absolute_uri(spark, f"{folder}/table")
    )
    return spark.table(table)


def _require_new_table(spark: SparkSession, table: str) -> None:
    if spark.catalog.tableExists(table):
        raise FileExistsError(f"table already exists: {table}")


@job
def load_posts_dump(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the posts dump into a typed table so that downstream jobs need not parse it again."""
    dump_path = restore_files(spark, data_dir, "post_lines")
    return load_posts(spark, dump_path, unique_name("posts"), job_folder(spark, folder))


@job
def load_users_dump(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the users dump into a typed table, dropping duplicates and users without an id."""
    dump_path = restore_files(spark, data_dir, "user_lines")
    return load_users(spark, dump_path, unique_name("users"), job_folder(spark, folder))


def validate_pair_lines(lines: DataFrame) -> DataFrame:
    """Parse pair file lines into typed columns and record the validation result in ``status``."""
    status = (
        F.when(F.col("field_count") < 4, "short")
        .when(F.isnull("answer_id") | F.isnull("user_id"), "bad_id")
        .when(F.isnull("asked_at") | F.isnull("answered_at"), "bad_date")
        .otherwise("ok")
    )
    with_counts = lines.select(
        "line_id", "line", count_fields("line").alias("field_count")
    )
    return (
        with_parsed_fields(with_counts, PAIR_FIELDS)
        .drop("line")
        .withColumn("status", status)
    )


@job
def load_pair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived pair files into typed columns and flag invalid lines."""
    return validate_pair_lines(read_table(spark, data_dir, "pair_lines"))


@job
def export_posts_dump(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the posts table as an XML dump for file-based jobs and return the reparsed output."""
    path = job_folder(spark, folder)
    write_dump(read_table(spark, data_dir, "posts").drop("loaded_at"), path)
    exported = parse_lines(
        scan_lines(spark, path), attribute_names(_EXPORT_SUMMARY_SCHEMA)
    )
    return exported.select(*typed_columns(_EXPORT_SUMMARY_SCHEMA), "line")
