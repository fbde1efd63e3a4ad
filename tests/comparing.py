"""Compare a DataFrame with expected rows, or with the result of a DuckDB query."""

import math
import os
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from skyledger.sources.tables import TABLES, table_path

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every table in the data directory."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLES:
        if os.path.exists(path := table_path(data_dir, name)):
            connection.sql(f"CREATE VIEW {name} AS FROM '{path}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        round(value, 6) if isinstance(value, float) else math.inf for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing doubles with a tolerance of 1e-9."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_dataframe_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert_rows_equal(collect_rows(df), expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of a DuckDB query on the tables in data_dir."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert [
            (name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes
        ] == expected_schema, f"{df.dtypes}, {expected_schema}"
        assert_dataframe_rows(df, expected.fetchall())
