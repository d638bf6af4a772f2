"""Helpers for comparing a job's output with its reference SQL query in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tonewire.sources.tables import SCHEMAS


def run_sql(query: str, table_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return pa.table(connection.sql(query))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        rounded = [
            (v is None, round(v or 0.0, 6))
            for v, is_float in zip(row, float_mask)
            if is_float
        ]
        return (*exact, *rounded)

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, table_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(query, table_dir))
