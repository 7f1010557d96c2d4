"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from answerpace.plain_sql import with_common_relations
from answerpace.sources.tables import SCHEMAS


def run_sql(data_dir: str, statement: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run a statement in DuckDB with the site's tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement))


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a query that may reference the common relations, such as ``pairs``."""
    result = run_sql(data_dir, with_common_relations(query))
    return list(zip(*(column.to_pylist() for column in result.columns)))


def _strip_timezone(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort the rows, comparing float columns last so rounding errors do not affect the order."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(
    result: DataFrame, data_dir: str, statement: str, tables: Iterable[str] = SCHEMAS
) -> int:
    """Assert that the schema and rows (in any order) match the SQL result; return the row count."""
    actual, expected = map(
        _strip_timezone, (result.toArrow(), run_sql(data_dir, statement, tables))
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} of {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    return actual.num_rows
