"""Compute as-of state for many period ends at once, without joining every period to the full history."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.periods import DayRange, MonthRange, midnight
from tallylake.functions.sql import Sql, with_columns, quote_columns
from tallylake.operators.history import latest_per_key
from tallylake.operators.skew import (
    SALT_COLUMN,
    partitioned_left_join,
    shuffle_partitions,
    with_salt,
)


def newer_rows_window(key: Sequence[str], order_by: Sequence[str]) -> Sql:
    """Return a window clause over the rows with the same key that are newer than the current row."""
    descending_order = ", ".join(f"{column} DESC" for column in order_by)
    return f"OVER (PARTITION BY {quote_columns(key)} ORDER BY {descending_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def validity_spans(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    periods: MonthRange | DayRange,
    valid_from: Sql = "updated_at",
) -> DataFrame:
    """Return the rows that are the latest for their key at any period end, with ``first_period`` and ``last_period``.

    A row is valid from the period containing ``valid_from`` until a row that is greater in ``order_by`` supersedes it.
    Only the latest row per key and period can be valid, so rows are deduplicated first. The window then processes at
    most one row per period, regardless of how many rows a key has.
    """
    with_period = with_columns(
        df.filter(f"{valid_from} < {midnight(periods.end)}"),
        first_period=f"greatest({periods.index_of(valid_from)}, 0)",
    )
    candidates = latest_per_key(with_period, [*key, "first_period"], order_by)
    if len(periods) == 1:
        return with_columns(candidates, last_period="0")
    superseded_period = f"min(first_period) {newer_rows_window(key, order_by)}"
    spans = with_columns(
        candidates, last_period=f"coalesce({superseded_period}, {len(periods)}) - 1"
    )
    return spans.filter("first_period <= last_period")


def explode_months(spans: DataFrame, months: MonthRange) -> DataFrame:
    """Explode each span into one row per month it covers, with the month's first day as ``month``."""
    exploded = with_columns(spans, month="explode(sequence(first_period, last_period))")
    return with_columns(exploded, month=months.start_of("month")).drop(
        "first_period", "last_period"
    )


def is_backfill(months: MonthRange) -> bool:
    """Return whether the range is long enough to partition by month, so that each task writes only a few files."""
    return len(months) > 2


def with_month_salt(
    df: DataFrame, spread_by: Sequence[str], months: MonthRange
) -> DataFrame:
    """Add a salt column. In a backfill, the number of salts is scaled to each month's share of shuffle partitions."""
    salts_per_month = ceil(2 * shuffle_partitions(df) / len(months))
    return with_salt(df, spread_by, salts_per_month if is_backfill(months) else None)


def join_within_months(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], months: MonthRange
) -> DataFrame:
    """Left join on the salt and a ``key`` that includes ``month``. Backfill output is partitioned by month and salt."""
    key = [*key, SALT_COLUMN]
    joined = (
        partitioned_left_join(df, lookup, key, ["month", SALT_COLUMN])
        if is_backfill(months)
        else df.join(lookup, key, "left")
    )
    return joined.drop(SALT_COLUMN)


def month_calendar(spark: SparkSession, months: MonthRange) -> DataFrame:
    """Return one row per ``month`` in the range."""
    return spark.range(0, len(months), numPartitions=1).selectExpr(
        f"{months.start_of('int(id)')} AS month"
    )


def fill_missing_months(totals: DataFrame, months: MonthRange) -> DataFrame:
    """Return totals for every ``month`` in the range, filling missing months with zeros."""
    return (
        month_calendar(totals.sparkSession, months)
        .join(totals, "month", "left")
        .fillna(0)
    )
