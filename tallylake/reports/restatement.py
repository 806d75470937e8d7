"""Restatement of closed months caused by late-arriving data.

Each monthly close read a different subset of the logs. Instead of replaying each close, a single plan computes the
range of months in which each revision of a version was current. At every step, the number of rows per key is bounded
in terms of the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.functions.periods import MonthRange
from tallylake.functions.revenue import IS_LIVE, arr, mrr, plan_value
from tallylake.functions.sql import with_columns, named_columns, quote_columns, total
from tallylake.operators.history import download_order, latest_per_key
from tallylake.operators.pricing import PRICE_INPUTS, key_by_version
from tallylake.operators.rates import join_fx_rate
from tallylake.operators.snapshot import filter_not_deleted, filter_term_overlap
from tallylake.operators.spans import (
    explode_months,
    fill_missing_months,
    newer_rows_window,
)
from tallylake.schema import ADDON_DEDUP_COLUMNS, ENTITY_KEY, VERSION_KEY, VERSION_ORDER

_STATE_COLUMNS = (
    "updated_at",
    "status",
    "deleted",
    "currency_code",
    "current_term_start",
    "current_term_end",
    *PRICE_INPUTS,
)


def _build_bitemporal_history(
    log: DataFrame, addons: DataFrame, months: MonthRange, close_after_hours: int
) -> DataFrame:
    """Each version's last download and ARR as known from the close ``known_from`` until the close ``revised_in``."""
    adjusted_loaded_at = (
        f"loaded_at - INTERVAL {close_after_hours} HOURS - INTERVAL 1 MICROSECOND"
    )
    known_from = f"least(greatest({months.index_of(adjusted_loaded_at)}, 0), {len(months)}) AS known_from"
    downloads = log.selectExpr(
        *VERSION_KEY,
        known_from,
        f"struct({quote_columns([*download_order(log), *_STATE_COLUMNS])}) AS state",
    )
    addon_lines = addons.groupBy(
        *VERSION_ORDER, "subscription_id", "entity", *ADDON_DEDUP_COLUMNS
    )
    addon_lines = key_by_version(
        addon_lines.agg(*named_columns(loaded_at="min(loaded_at)")), "addon_id"
    )
    updates = (
        downloads.unionByName(
            addon_lines.selectExpr(*VERSION_KEY, known_from, "amount"),
            allowMissingColumns=True,
        )
        .groupBy(*VERSION_KEY, "known_from")
        .agg(*named_columns(state="max(state)", amount=total("double(amount)")))
    )
    version_window = (
        f"OVER (PARTITION BY {quote_columns(VERSION_KEY)} ORDER BY known_from)"
    )
    revisions = with_columns(
        updates,
        state=f"last(state, true) {version_window}",
        amount=f"sum(amount) {version_window}",
        revised_in=f"lead(known_from) {version_window}",
    )
    versions = revisions.filter("state IS NOT NULL").select("*", "state.*")
    return with_columns(
        versions, total_arr=arr(mrr(plan_value("plan_amount", "amount")))
    )


def _build_closed_and_restated_snapshots(
    bitemporal_history: DataFrame, months: MonthRange
) -> DataFrame:
    """Return month-end snapshot rows both as known at each close (``at_close``) and as restated from current data."""
    update_month = months.index_of("updated_at")
    last_month = len(months) - 1
    views = with_columns(
        bitemporal_history,
        at_close="explode(if(revised_in IS NULL, array(true, false), array(true)))",
    )
    eligible = with_columns(
        views,
        first_period=f"greatest({update_month}, if(at_close, known_from, 0))",
        last_period=f"coalesce(revised_in - 1, {last_month})",
    ).filter("first_period <= last_period")

    view_key = [*ENTITY_KEY, "at_close"]
    latest_per_span = latest_per_key(
        eligible, [*view_key, "first_period", "last_period"], VERSION_ORDER
    )
    # A newer version that stays eligible through the last month supersedes this one as soon as it becomes eligible.
    # Truncating the span there leaves about one row per month for the final deduplication.
    superseded_in = f"min(if(last_period = {last_month}, first_period, NULL)) {newer_rows_window(view_key, VERSION_ORDER)}"
    spans = with_columns(
        latest_per_span.repartition(*ENTITY_KEY),
        last_period=f"least(last_period, {superseded_in} - 1)",
    )
    candidates = explode_months(spans.filter("first_period <= last_period"), months)
    return filter_not_deleted(
        filter_term_overlap(
            latest_per_key(candidates, [*view_key, "month"], VERSION_ORDER)
        )
    )


def late_data_restatement(
    log: DataFrame,
    addons: DataFrame,
    rates: DataFrame,
    months: MonthRange,
    close_after_hours: int = 6,
) -> DataFrame:
    """Compare each month's snapshot at close with the snapshot restated from all rows loaded to date.

    A close includes rows loaded up to ``close_after_hours`` into the next month. ARR is before discounts, so coupons
    are not needed.
    """
    snapshots = join_fx_rate(
        _build_closed_and_restated_snapshots(
            _build_bitemporal_history(log, addons, months, close_after_hours), months
        ),
        rates,
    )
    subscriptions = snapshots.groupBy(*ENTITY_KEY, "month").agg(
        *named_columns(
            was_there="bool_or(at_close)",
            is_there="bool_or(NOT at_close)",
            differs=" OR ".join(
                f"min({column}) != max({column})" for column in VERSION_ORDER
            ),
            arr_at_close=total("total_arr * rate", f"at_close AND {IS_LIVE}"),
            arr_restated=total("total_arr * rate", f"NOT at_close AND {IS_LIVE}"),
        )
    )
    totals = subscriptions.groupBy("month").agg(
        *named_columns(
            added="count_if(NOT was_there)",
            removed="count_if(NOT is_there)",
            changed="count_if(differs)",
            arr_at_close=total("arr_at_close"),
            arr_restated=total("arr_restated"),
        )
    )
    return fill_missing_months(totals, months)
