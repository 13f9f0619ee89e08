"""Helpers for comparing DataFrames and DuckDB SQL results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from schoolpulse import schemas


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in schemas.SOURCES:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def _normalize_result(
    result: DataFrame | pa.Table,
) -> tuple[list[tuple[str, str]], list[tuple]]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    schema, columns = [], []
    for name, column in zip(table.column_names, table.columns):
        is_timestamp = pa.types.is_timestamp(column.type)
        schema.append((name, "timestamp" if is_timestamp else str(column.type)))
        columns.append(
            (column.cast(pa.int64()) if is_timestamp else column).to_pylist()
        )

    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return schema, sorted(zip(*columns), key=sort_key)


def _approx_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, as do the rows, including duplicates."""
    (schema, rows), (expected_schema, expected_rows) = _normalize_result(
        actual
    ), _normalize_result(expected)
    assert schema == expected_schema, f"{schema} instead of {expected_schema}"
    for row, expected_row in zip(rows, expected_rows):
        assert row == expected_row or all(
            map(_approx_equal, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)}"
