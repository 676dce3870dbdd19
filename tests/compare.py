"""Helpers for comparing a job's output with its DuckDB reference query."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def to_row_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return the rows as a multiset, with doubles rounded to ten significant digits."""
    columns = [
        map(_normalize_value, column.to_pylist()) for column in _to_arrow(table).columns
    ]
    return Counter(zip(*columns))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    missing = expected_rows - actual_rows
    unexpected = actual_rows - expected_rows
    if missing or unexpected:
        raise AssertionError(
            f"{missing.total()} of {expected_rows.total()} rows missing, such as {list(missing)[:3]}; "
            f"{unexpected.total()} too many, such as {list(unexpected)[:3]}"
        )


def assert_matches_sql(result: pa.Table | DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, order, types and all rows (including duplicates) match ``sql``."""
    actual = _to_arrow(result)
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def _to_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _normalize_value(value):
    return float(f"{value:.10g}") if isinstance(value, float) else value
