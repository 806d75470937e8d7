"""Recurring revenue reports: ARR and MRR totals, breakdowns and month-over-month movements."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.functions.periods import DayRange, MonthRange, month_of
from tallylake.functions.revenue import IS_LIVE, arr, mrr
from tallylake.functions.sql import with_columns, named_columns, total
from tallylake.operators.history import download_order, latest_per_key, state_before
from tallylake.operators.pricing import PRICE_INPUTS, dedupe_addon_lines, key_by_version
from tallylake.operators.skew import lookup_join
from tallylake.operators.snapshot import MONTH_END, filter_not_deleted
from tallylake.operators.spans import validity_spans
from tallylake.schema import CUSTOMER_KEY, ENTITY_KEY, VERSION_KEY, VERSION_ORDER
from tallylake.storage import stage

_BRIDGE_STEPS = (
    "opening",
    "added",
    "lost",
    "upsell",
    "downsell",
    "fx_effect",
    "currency_switch",
    "closing",
)
_DAYS_PER_BLOCK = 32


def arr_bridge(live_df: DataFrame, months: MonthRange) -> DataFrame:
    """Compute the movements from opening to closing ARR per site, for each month after the first.

    opening + added - lost + upsell - downsell + fx_effect + currency_switch = closing. Rows without an FX rate are
    excluded. A subscription has at most one row per month, so lag and lead find the adjacent months.
    """
    subscription_window = "OVER (PARTITION BY id, entity ORDER BY month)"
    windowed_df = with_columns(
        live_df.filter("arr_eur IS NOT NULL"),
        was_there=f"(add_months(lag(month) {subscription_window}, 1) = month) IS TRUE",
        stays=f"(lead(month) {subscription_window} = {MONTH_END}) IS TRUE",
        before=f"lag(struct(currency_code, rate, total_arr, arr_eur)) {subscription_window}",
    )
    same_currency = "was_there AND currency_code = before.currency_code"
    arr_delta = "((total_arr - before.total_arr) * rate)"
    monthly_df = windowed_df.groupBy("month", "entity").agg(
        *named_columns(
            added=total("arr_eur", "NOT was_there"),
            upsell=total(arr_delta, f"{same_currency} AND {arr_delta} > 0"),
            downsell=total(f"-{arr_delta}", f"{same_currency} AND {arr_delta} < 0"),
            fx_effect=total("(rate - before.rate) * before.total_arr", same_currency),
            currency_switch=total(
                "arr_eur - before.arr_eur",
                "was_there AND currency_code != before.currency_code",
            ),
            closing=total("arr_eur"),
            leaving=total("arr_eur", "NOT stays"),
        )
    )
    # Carry each month's totals forward to open the next month, which may have no rows of its own.
    exploded_df = with_columns(
        with_columns(monthly_df, ahead="explode(array(0, 1))"),
        month="add_months(month, ahead)",
    )
    step_aggs = {name: total(name, "ahead = 0") for name in _BRIDGE_STEPS}
    step_aggs.update(
        opening=total("closing", "ahead = 1"), lost=total("leaving", "ahead = 1")
    )
    in_range_df = exploded_df.filter(
        f"month > DATE '{months.first}' AND month <= DATE '{months.last}'"
    )
    return in_range_df.groupBy("month", "entity").agg(*named_columns(**step_aggs))


def constant_currency_arr(live_df: DataFrame, fixed_rates_df: DataFrame) -> DataFrame:
    """Compute ARR per month and site at both monthly and constant FX rates, summing only rows that have both."""
    df = lookup_join(
        live_df,
        fixed_rates_df.selectExpr("currency_code", "rate AS constant_rate"),
        ["currency_code"],
    )
    has_both_rates = "(rate IS NOT NULL AND constant_rate IS NOT NULL)"
    return df.groupBy("month", "entity").agg(
        *named_columns(
            subscriptions="count(*)",
            unrated=f"count_if(NOT {has_both_rates})",
            arr_eur=total("total_arr * rate", has_both_rates),
            arr_constant_eur=total("total_arr * constant_rate", has_both_rates),
        )
    )


def _get_billing_countries(
    customers_df: DataFrame, addresses_df: DataFrame, month: MonthRange
) -> DataFrame:
    keys = [*VERSION_ORDER, *CUSTOMER_KEY]
    month_end_df = (
        state_before(customers_df, month.end)
        .withColumnRenamed("id", "customer_id")
        .select(*keys)
    )
    matched_df = latest_per_key(addresses_df, keys, download_order(addresses_df)).join(
        month_end_df, keys, "left_semi"
    )
    return matched_df.select(
        *CUSTOMER_KEY, *named_columns(country="nullif(upper(trim(country)), '')")
    )


def arr_rollup(
    live_df: DataFrame,
    customers_df: DataFrame,
    addresses_df: DataFrame,
    month: MonthRange,
) -> DataFrame:
    """Roll up one month's ARR by site, billing country and plan, with subtotals per ``level`` and a grand total."""
    arr_aggs = {name: total(name) for name in ("arr_eur", "arr_discount_eur")}
    plans_df = live_df.groupBy(*CUSTOMER_KEY, "plan_id").agg(
        *named_columns(subscriptions="count(*)", **arr_aggs)
    )
    joined_df = plans_df.join(
        _get_billing_countries(customers_df, addresses_df, month),
        list(CUSTOMER_KEY),
        "left",
    )
    # A rollup of empty input has no grand total, so add a zero-count dummy row and filter out its subtotals.
    dummy_df = live_df.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "0L AS subscriptions"
    )
    rollup_df = (
        joined_df.unionByName(dummy_df, allowMissingColumns=True)
        .rollup("entity", "country", "plan_id")
        .agg(
            *named_columns(
                level="decode(grouping_id(), 0, 'plan', 1, 'country', 3, 'entity', 'total')",
                subscriptions="sum(subscriptions)",
                customers="count(DISTINCT customer_id, entity)",
                **arr_aggs,
            )
        )
    )
    return rollup_df.filter("level = 'total' OR subscriptions > 0").select(
        "level", "entity", "country", "plan_id", "subscriptions", "customers", *arr_aggs
    )


def daily_mrr(priced_df: DataFrame, days: DayRange) -> DataFrame:
    """Compute end-of-day live subscription counts and MRR per site and currency. Term dates are not checked.

    Each version's validity span is split at fixed block boundaries, and identical segments are pre-aggregated before
    being exploded into days. This keeps the exploded rows from growing with the input and avoids running-total drift.
    """
    spans_df = filter_not_deleted(
        validity_spans(priced_df, ENTITY_KEY, VERSION_ORDER, days)
    ).filter(IS_LIVE)
    first_block = f"first_period DIV {_DAYS_PER_BLOCK} * {_DAYS_PER_BLOCK}"
    blocks_df = with_columns(
        spans_df,
        block=f"explode(sequence(int({first_block}), last_period, {_DAYS_PER_BLOCK}))",
    )
    segments_df = with_columns(
        blocks_df,
        first_day="greatest(first_period, block)",
        last_day=f"least(last_period, block + {_DAYS_PER_BLOCK - 1})",
    )
    mrr_aggs = named_columns(
        total_mrr="sum(total_mrr)", total_mrr_discount="sum(total_mrr_discount)"
    )
    totals_df = segments_df.groupBy(
        "first_day", "last_day", "entity", "currency_code"
    ).agg(*named_columns(subscriptions="count(*)"), *mrr_aggs)
    daily_df = with_columns(
        with_columns(totals_df, day="explode(sequence(first_day, last_day))"),
        day=days.start_of("day"),
    )
    return daily_df.groupBy("day", "entity", "currency_code").agg(
        *named_columns(subscriptions="sum(subscriptions)"), *mrr_aggs
    )


def discount_cost_by_coupon(live_df: DataFrame, coupons_df: DataFrame) -> DataFrame:
    """Compute each coupon's ARR cost per month and site, and count the subscriptions on which it has expired."""
    join_keys = [*VERSION_KEY, "coupon_id"]
    expiry_df = (
        key_by_version(coupons_df, "coupon_id")
        .groupBy(*join_keys)
        .agg(*named_columns(apply_till="min(apply_till)"))
    )
    return (
        live_df.drop("apply_till")
        .join(expiry_df, join_keys)
        .groupBy("month", "entity", "coupon_id")
        .agg(
            *named_columns(
                subscriptions="count(*)",
                lapsed=f"count_if(apply_till < {MONTH_END})",
                arr_eur=total("arr_eur"),
                discount_cost_eur=total("arr_eur - arr_discount_eur"),
            )
        )
    )


def addon_revenue(live_df: DataFrame, addons_df: DataFrame) -> DataFrame:
    """Compute counts, attach rate and pre-discount ARR per site and addon for one month's live subscriptions."""
    addon_totals_df = (
        dedupe_addon_lines(addons_df)
        .groupBy(*VERSION_KEY, "addon_id")
        .agg(*named_columns(quantity="sum(quantity)", amount="sum(double(amount))"))
    )
    subscriptions_df = stage(live_df.select(*VERSION_KEY, *PRICE_INPUTS, "rate"))
    per_addon_df = (
        subscriptions_df.join(addon_totals_df, list(VERSION_KEY))
        .groupBy("entity", "addon_id")
        .agg(
            *named_columns(
                subscriptions="count(*)",
                quantity=total("quantity"),
                arr_eur=total(
                    f"{arr(mrr('amount'))} * rate", "plan_amount IS NOT NULL"
                ),
            )
        )
    )
    per_site_df = subscriptions_df.groupBy("entity").agg(
        *named_columns(of_site="count(*)")
    )
    return lookup_join(
        per_addon_df, per_site_df, ["entity"], spread_by=["addon_id"]
    ).selectExpr(
        "entity",
        "addon_id",
        "subscriptions",
        "quantity",
        "subscriptions / of_site AS attach_rate",
        "arr_eur",
    )


def renewal_schedule(live_df: DataFrame) -> DataFrame:
    """Aggregate one month's ARR by site and term end month, split into renewing and non-renewing subscriptions."""
    is_renewing = "status = 'active'"
    is_ending = "status = 'non_renewing'"
    return live_df.groupBy(
        "entity", *named_columns(renewal_month=month_of("current_term_end"))
    ).agg(
        *named_columns(
            renewing=f"count_if({is_renewing})",
            ending=f"count_if({is_ending})",
            renewing_arr_eur=total("arr_eur", is_renewing),
            ending_arr_eur=total("arr_eur", is_ending),
        )
    )
