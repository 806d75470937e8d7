"""Helpers for using SQL fragments with the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Sql = str


def named_columns(**expressions: Sql) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: Sql) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input DataFrame's columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def cast_to_schema(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select only the columns in ``schema``, in order, and cast each to its declared type."""
    return rows.selectExpr(
        *(
            f"cast(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def total(value: Sql, condition: Sql | None = None) -> Sql:
    """Build an optionally filtered sum that ignores nulls and returns 0 instead of null for empty input."""
    filter_clause = f" FILTER (WHERE {condition})" if condition else ""
    return f"coalesce(sum({value}){filter_clause}, 0)"


def quote_columns(names: Iterable[str]) -> Sql:
    """Return the column names as a backtick-quoted, comma-separated list."""
    return ", ".join(f"`{name}`" for name in names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
