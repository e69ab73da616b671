"""Helpers for comparing query results, as multisets of rows, with DuckDB output or literal rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.tables import COLUMNS
from wiretally.definitions import with_shared_relations

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in COLUMNS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def fetch_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query against the tables in ``data_dir`` and the shared relations; return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_relations(query)).fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small float tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            matches
        ), f"got {actual_row} for {expected_row} ({len(actual_rows)} rows for {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched rows: {(actual_rows[len(expected_rows):] + expected_rows[len(actual_rows):])[:5]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a result has the columns, types and rows that DuckDB gives for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
        assert actual.dtypes == list(zip(expected.columns, spark_types))
        assert_rows_equal(actual, expected.fetchall())


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
