"""Helpers for comparing Spark results with DuckDB reference results on the same tables."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# JSON string columns, compared ignoring whitespace and key order.
_JSON_COLUMNS = {
    "relationship",
    "parent_account_access",
    "child_account_access",
    "plan_ids",
    "addon_ids",
}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _canonical_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            [_canonical_json(value) for value in column.to_pylist()]
            if name in _JSON_COLUMNS
            else column.to_pylist()
        )
        for name, column in zip(table.column_names, table.columns)
    ]
    sort_indices = sorted(
        range(len(columns)),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    return sorted(
        zip(*columns), key=lambda row: [repr(row[index]) for index in sort_indices]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, order and types, and equal rows in any order within floating-point tolerance."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        differences = {
            name: pair
            for name, *pair in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not differences, f"{differences} in {actual_row}"
    assert actual.num_rows == expected.num_rows
