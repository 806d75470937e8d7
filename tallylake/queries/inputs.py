"""Default reporting periods and intermediate tables shared by multiple queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.periods import MonthRange
from tallylake.operators.history import current_state
from tallylake.operators.pricing import price_selection, price_versions, priced_history
from tallylake.operators.rates import (
    convert_to_eur,
    current_fx_rates,
    month_end_fx_rates,
)
from tallylake.operators.records import scan_landing_jsonl
from tallylake.operators.snapshot import live_versions, select_snapshot_candidates
from tallylake.plans.monthly import OPTIONAL_COLUMNS
from tallylake.plans.normalize import Lookups
from tallylake.schema import LAYOUTS
from tallylake.sources.folder import LINE_TABLES, History, read_history, read_table
from tallylake.sources.lake import Lake

REPORT_MONTH = MonthRange.single(2021, 6)
REPORT_RANGE = MonthRange(date(2020, 1, 1), date(2021, 9, 1))


def open_history(spark: SparkSession, data_dir: str) -> History:
    """Open the logs and exchange rates in ``data_dir``, which is either a lake root or a directory of input tables."""
    return (
        Lake(spark, data_dir).history
        if Lake.exists(spark, data_dir)
        else read_history(spark, data_dir)
    )


def read_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    return Lookups(
        read_table(spark, data_dir, "billing_sites"),
        read_table(spark, data_dir, "coupon_catalog"),
    )


def scan_lines(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    """Return an endpoint's landing records with validation results, parsing only key and child-table fields."""
    lines_df = read_table(spark, data_dir, LINE_TABLES[endpoint])
    sites_df = read_table(spark, data_dir, "billing_sites")
    return scan_landing_jsonl(
        lines_df, sites_df, LAYOUTS[endpoint].without_parent_columns()
    )


def load_priced_versions(
    history: History, months: MonthRange | None = None
) -> DataFrame:
    """Return the full priced history, or only the versions needed for the snapshots of ``months`` if given."""
    log_df = history["subscriptions"]
    child_dfs = (history["addons"], history["coupons"])
    if months is None:
        return priced_history(log_df, *child_dfs)
    # A multi-month range uses most versions, so pre-filtering the child rows would gain little.
    pricing_fn = price_selection if len(months) == 1 else price_versions
    return pricing_fn(
        select_snapshot_candidates(log_df, months).drop(*OPTIONAL_COLUMNS), *child_dfs
    )


def live_rows(history: History, months: MonthRange) -> DataFrame:
    """Return live snapshot rows for the given months, in EUR cents. The optimiser prunes unused columns and joins."""
    rates_df = month_end_fx_rates(history["fx_rates"], months)
    return convert_to_eur(
        live_versions(load_priced_versions(history, months), months), rates_df
    )


def load_current_prices(history: History) -> DataFrame:
    current_df = current_state(history["subscriptions"]).drop(*OPTIONAL_COLUMNS)
    return price_selection(current_df, history["addons"], history["coupons"])


def load_current_prices_eur(history: History) -> DataFrame:
    return convert_to_eur(
        load_current_prices(history), current_fx_rates(history["fx_rates"])
    )
