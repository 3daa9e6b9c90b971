"""Compare Spark results with expected rows, ignoring row order."""

import json
from fractions import Fraction
from functools import cache

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from matchledger.plain_sql import statements
from tests.support.samples import INPUT_TABLES

_cached_statements = cache(statements)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, folder: str) -> list[dict]:
    """Run the named reference SQL query and return its rows."""
    return run_sql(_cached_statements()[name], folder).to_pylist()


def records(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def _normalize_and_sort(rows: list[dict]) -> list[dict]:
    """Canonicalize JSON payloads without losing precision and sort rows by non-float values."""

    def normalize_payload(row: dict) -> dict:
        try:
            value = json.loads(row["payload"], parse_float=Fraction)
            return row | {"payload": json.dumps(value, sort_keys=True, default=repr)}
        except (KeyError, ValueError):
            return row

    def sort_key(row: dict) -> str:
        return repr(
            [row[name] for name in sorted(row) if not isinstance(row[name], float)]
        )

    return sorted(map(normalize_payload, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    actual, expected = (
        _normalize_and_sort(rows if isinstance(rows, list) else records(rows))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            float_columns = [
                name for name, value in expected_row.items() if isinstance(value, float)
            ]
            approx_values = {
                name: pytest.approx(expected_row[name], rel=1e-9)
                for name in float_columns
            }
            assert actual_row == expected_row | approx_values
    assert len(actual) == len(expected)


def assert_matches_sql(actual: pa.Table, sql: str, folder: str) -> None:
    """Assert that the rows and the column names, order and types match the SQL result."""
    expected = run_sql(sql, folder)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
