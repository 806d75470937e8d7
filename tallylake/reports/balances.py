"""Accounting balances: accounts receivable aging and deferred revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallylake.functions.periods import month_of
from tallylake.functions.revenue import IS_LIVE
from tallylake.functions.sql import with_columns, named_columns, total
from tallylake.operators.history import deleted_ids, latest_downloads, latest_per_key
from tallylake.operators.pricing import price_versions
from tallylake.operators.rates import join_fx_rate
from tallylake.operators.skew import lookup_join
from tallylake.schema import ENTITY_KEY, VERSION_KEY, VERSION_ORDER

_AGING_BUCKET_SQL = """CASE WHEN age IS NULL THEN 'undated' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
    WHEN age <= 90 THEN '61-90' ELSE 'over 90' END"""


def receivables_aging(invoices: DataFrame, rates: DataFrame, as_of: date) -> DataFrame:
    """Sum the amount due on current invoices per customer, currency and aging bucket (age in days on ``as_of``).

    An invoice is open while its ``amount_due`` is above 0, regardless of status. Amounts are in minor units.
    """
    open_invoices = with_columns(
        invoices.filter("amount_due > 0"),
        age=f"datediff(DATE '{as_of}', cast(date AS date))",
    )
    receivables = (
        with_columns(open_invoices, age_band=_AGING_BUCKET_SQL)
        .groupBy("entity", "customer_id", "currency_code", "age_band")
        .agg(
            *named_columns(
                invoices="count(*)",
                oldest_days="max(age)",
                amount_due="sum(cast(amount_due AS decimal(20, 0)))",
            )
        )
    )
    amount_columns = named_columns(
        amount_due="try_cast(amount_due AS bigint)",
        amount_due_eur="double(amount_due) * rate",
    )
    return join_fx_rate(receivables, rates).select(
        *receivables.columns[:-1], *amount_columns
    )


def deferred_revenue(
    log: DataFrame, addons: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Return the booked, earned and deferred net value of billing terms per month, site and currency.

    Each term uses its latest live version, and revenue is recognised straight-line by day, excluding the end date.
    Subscriptions that were ever deleted are excluded. Terms with the same dates are pre-aggregated before they are
    exploded into months, so that step does not grow with the number of subscriptions.
    """
    live_versions = latest_downloads(log).filter(
        f"{IS_LIVE} AND current_term_start IS NOT NULL"
    )
    terms = latest_per_key(
        live_versions, ["current_term_start", *ENTITY_KEY], VERSION_ORDER
    )
    terms = with_columns(
        terms,
        start="cast(current_term_start AS date)",
        end="cast(current_term_end AS date)",
    )
    terms = lookup_join(
        terms.filter("start < end"),
        deleted_ids(log),
        ENTITY_KEY,
        "left_anti",
        spread_by=VERSION_KEY,
    )
    term_groups = price_versions(terms, addons, coupons).groupBy(
        "start", "end", "entity", "currency_code"
    )
    term_groups = term_groups.agg(
        *named_columns(terms="count(*)", value="sum(total_subscription_value)")
    )

    first_month = month_of("start")
    last_month = month_of("date_sub(end, 1)")
    term_months = with_columns(
        term_groups,
        month=f"explode(sequence(0, int(months_between({last_month}, {first_month}))))",
    )
    term_months = with_columns(term_months, month=f"add_months({first_month}, month)")
    revenue_schedule = with_columns(
        term_months,
        until="least(end, add_months(month, 1))",
        per_day="value / datediff(end, start)",
    )
    return revenue_schedule.groupBy("month", "entity", "currency_code").agg(
        *named_columns(
            terms="sum(terms)",
            booked=total("value", "start >= month"),
            earned=total("per_day * datediff(until, greatest(start, month))"),
            deferred=total("per_day * datediff(end, until)", "until < end"),
        )
    )
