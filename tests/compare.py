"""Helpers for comparing a job's output with the result of its reference SQL query."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.sources.schemas import SCHEMAS


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, folder: Path | str) -> int:
    """Assert that schema and rows match the SQL result, ignoring row order; return the row count."""
    actual = result.toArrow()
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert_same_rows(_iter_rows(actual), _iter_rows(expected))
    return actual.num_rows


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing doubles with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {tuple(actual_row)}, wanted {tuple(expected_row)}"
    assert len(actual) == len(expected)


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _iter_rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*[column.to_pylist() for column in table.columns])


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-8)
    return got == wanted
