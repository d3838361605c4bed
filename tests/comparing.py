"""Helpers for comparing tables row by row with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts, converting maps to dicts and timestamps to naive UTC datetimes."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = arrow_table.to_pylist(maps_as_pydicts="strict")
    return [{name: _to_naive_utc(value) for name, value in row.items()} for row in rows]


def _to_naive_utc(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo is not None
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def is_close(actual, expected) -> bool:
    """Compare two values recursively, allowing a small tolerance for floats."""
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            is_close(value, expected[key]) for key, value in actual.items()
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(v) for v in row if v is not None and not isinstance(v, float | dict | list)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the table contains exactly the expected rows, ignoring order."""
    actual_rows = sorted(
        (tuple(row.values()) for row in to_records(actual)), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert is_close(row, expected_row), f"found {row}, expected {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that the table's columns and rows match a DuckDB query run over ``data_dir``."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert actual_table.column_names == expected.column_names
    for field, expected_field in zip(actual_table.schema, expected.schema):
        if pa.types.is_integer(expected_field.type) or pa.types.is_floating(
            expected_field.type
        ):
            assert (
                field.type == expected_field.type
            ), f"{field.name} is {field.type}, not {expected_field.type}"
    assert_rows_equal(actual_table, (row.values() for row in to_records(expected)))
