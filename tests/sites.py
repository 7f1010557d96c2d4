"""Helpers for building small site datasets. All users, posts and malformed lines are synthetic."""

from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from answerpace.sources.dumps import attribute_name
from answerpace.sources.tables import SCHEMAS

START = datetime(2020, 1, 1, tzinfo=timezone.utc)
MINUTE, HOUR, DAY = 60, 3600, 86400

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after the start of 2020."""
    return START + timedelta(seconds=seconds)


def date_string_at(seconds: float) -> str:
    """Return :func:`timestamp_at` as a string in the site's date format."""
    return timestamp_at(seconds).replace(tzinfo=None).isoformat(timespec="milliseconds")


def post(post_id, post_type, at: float, **columns) -> dict:
    """Build a post row created and loaded ``at`` seconds after the start of 2020."""
    timestamps = {"creation_date": date_string_at(at), "loaded_at": timestamp_at(at)}
    return {"id": post_id, "post_type_id": post_type, **timestamps, **columns}


def question(post_id, at: float = 0, accepts=None, owner=None, **columns) -> dict:
    return post(
        post_id, 1, at, accepted_answer_id=accepts, owner_user_id=owner, **columns
    )


def answer(post_id, at: float, owner=None, parent=None, **columns) -> dict:
    return post(post_id, 2, at, owner_user_id=owner, parent_id=parent, **columns)


def make_thread(
    thread_id: int, user, latency: float, at: float = 0, asker=None, **columns
) -> list[dict]:
    """Build question ``2 * thread_id`` and its accepted answer; ``columns`` apply to the question."""
    question_id = 2 * thread_id
    answer_id = 2 * thread_id + 1
    return [
        question(question_id, at, answer_id, asker, **columns),
        answer(answer_id, at + latency, user, question_id),
    ]


def make_change(change_id: int, at: float, op: str, row: dict) -> dict:
    return {**row, "change_id": change_id, "changed_at": timestamp_at(at), "op": op}


def record(row: dict) -> str:
    """Serialize a row as an XML dump line."""
    values = {
        name: value
        for name, value in row.items()
        if value is not None and name != "loaded_at"
    }
    attributes = (
        f"{attribute_name(name)}={quoteattr(str(value))}"
        for name, value in values.items()
    )
    return f"  <row {' '.join(attributes)} />"


def make_line_rows(files: dict[str, list[str]]) -> list[dict]:
    """Build one line-table row for each line in the given files."""
    lines = [(name, line) for name, content in files.items() for line in content]
    return [
        {"line_id": line_id, "file_name": name, "line": line}
        for line_id, (name, line) in enumerate(lines, 1)
    ]


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples; ``schema`` is DDL or a site table name."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(dicts, arrow_schema)


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_site(folder: Path, **tables: list[dict]) -> str:
    """Write all site tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_text(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def part_files(folder) -> list[list[str]]:
    """Read the lines of each part file in an output folder, ordered by file name."""
    return [
        part.read_bytes().decode().split("\n")[:-1]
        for part in sorted(Path(folder).glob("part-*"))
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in Spark's output order, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(
        collect_rows(df), key=lambda row: [(value is not None, value) for value in row]
    )
