"""Revenue, customer, lifecycle and account reports, computed directly from the logs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.periods import DayRange, MonthRange
from tallylake.operators.history import current_state, latest_downloads
from tallylake.operators.rates import current_fx_rates, month_end_fx_rates
from tallylake.operators.snapshot import live_versions
from tallylake.plans.invoices import load_invoices, rebuild_latest_invoices
from tallylake.plans.monthly import build_snapshots
from tallylake.queries.inputs import (
    REPORT_MONTH,
    REPORT_RANGE,
    load_current_prices_eur,
    live_rows,
    open_history,
    load_priced_versions,
)
from tallylake.reports import (
    accounts,
    balances,
    customers,
    estimates,
    lifecycle,
    revenue,
)
from tallylake.sources.folder import read_table
from tallylake.sources.lake import Lake
from tallylake.storage import create_scratch_folder, stage

CONSTANT_RATES_MONTH = MonthRange.single(2020, 12)
AGING_AS_OF_DATE = date(2022, 1, 1)


def arr_bridge(
    spark: SparkSession, data_dir: str, months: MonthRange = REPORT_RANGE
) -> DataFrame:
    """Break down each month's total ARR change into added, lost, upsell, downsell and currency effects."""
    return revenue.arr_bridge(live_rows(open_history(spark, data_dir), months), months)


def constant_currency_arr(
    spark: SparkSession,
    data_dir: str,
    months: MonthRange = REPORT_RANGE,
    rates_of: MonthRange = CONSTANT_RATES_MONTH,
) -> DataFrame:
    """Return monthly ARR alongside its constant-currency value at the closing rates of the ``rates_of`` month."""
    history = open_history(spark, data_dir)
    return revenue.constant_currency_arr(
        live_rows(history, months), month_end_fx_rates(history["fx_rates"], rates_of)
    )


def arr_rollup(
    spark: SparkSession, data_dir: str, month: MonthRange = REPORT_MONTH
) -> DataFrame:
    """Roll up a month's ARR by site, billing country and plan, with subtotals and a grand total."""
    history = open_history(spark, data_dir)
    return revenue.arr_rollup(
        live_rows(history, month),
        history["customers"],
        history["billing_address"],
        month,
    )


def daily_mrr(
    spark: SparkSession, data_dir: str, months: MonthRange = REPORT_RANGE
) -> DataFrame:
    """Compute end-of-day live subscription counts and MRR per site and currency."""
    days = DayRange(months.first, months.end - timedelta(days=1))
    return revenue.daily_mrr(load_priced_versions(open_history(spark, data_dir)), days)


def discount_cost_by_coupon(
    spark: SparkSession, data_dir: str, months: MonthRange = REPORT_RANGE
) -> DataFrame:
    """Compute each coupon's ARR cost per month and how often it is still applied after its end date."""
    history = open_history(spark, data_dir)
    return revenue.discount_cost_by_coupon(
        live_rows(history, months), history["coupons"]
    )


def addon_revenue(
    spark: SparkSession, data_dir: str, month: MonthRange = REPORT_MONTH
) -> DataFrame:
    """Compute the attach rate and ARR of each addon across a month's live subscriptions."""
    history = open_history(spark, data_dir)
    return revenue.addon_revenue(live_rows(history, month), history["addons"])


def renewal_schedule(
    spark: SparkSession, data_dir: str, month: MonthRange = REPORT_MONTH
) -> DataFrame:
    """Return the ARR due to renew or expire, grouped by term end month."""
    return revenue.renewal_schedule(live_rows(open_history(spark, data_dir), month))


def deferred_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each billing term's net value by day, and return booked, recognised and deferred revenue per month."""
    history = open_history(spark, data_dir)
    return balances.deferred_revenue(
        history["subscriptions"], history["addons"], history["coupons"]
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = AGING_AS_OF_DATE
) -> DataFrame:
    """Load the downloaded invoices and report each customer's outstanding balance by age, in EUR cents."""
    lake = Lake.temporary(spark)
    load_invoices(lake, read_table(spark, data_dir, "api_pages"))
    rates_df = current_fx_rates(open_history(spark, data_dir)["fx_rates"])
    return balances.receivables_aging(rebuild_latest_invoices(lake), rates_df, as_of)


def churning_customers(
    spark: SparkSession, data_dir: str, month: MonthRange = REPORT_MONTH
) -> DataFrame:
    """Return the customers counted in a month's churn metric."""
    return customers.churning_customers(
        build_snapshots(open_history(spark, data_dir), month)
    )


def new_business_detail(
    spark: SparkSession, data_dir: str, month: MonthRange = REPORT_MONTH
) -> DataFrame:
    """Return a month's new-customer and cross-sell subscriptions, alongside those customers' existing business."""
    return customers.new_business_detail(
        stage(build_snapshots(open_history(spark, data_dir), month))
    )


def first_subscriptions_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's earliest subscription, including ties."""
    return customers.first_subscriptions_per_customer(
        current_state(open_history(spark, data_dir)["subscriptions"])
    )


def top_customers(
    spark: SparkSession, data_dir: str, months: MonthRange = REPORT_RANGE
) -> DataFrame:
    """Return the ten largest customers per month and site, with their share of ARR."""
    history = open_history(spark, data_dir)
    return customers.top_customers(
        live_rows(history, months), history["customers"], months
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, months: MonthRange = REPORT_RANGE
) -> DataFrame:
    """Compute customer retention and ARR by cohort, defined by the first observed paying month."""
    return customers.cohort_retention(
        live_rows(open_history(spark, data_dir), months), months
    )


def net_revenue_retention(
    spark: SparkSession, data_dir: str, months: MonthRange = REPORT_RANGE
) -> DataFrame:
    """Compute twelve-month net and gross revenue retention per site."""
    return customers.net_revenue_retention(
        live_rows(open_history(spark, data_dir), months), months
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly status transitions per site: conversions, pauses, cancellations, reactivations and deletions."""
    return lifecycle.status_transitions(open_history(spark, data_dir)["subscriptions"])


def plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscription transitions between plans, with the MRR before and after."""
    history = open_history(spark, data_dir)
    return lifecycle.plan_changes(
        history["subscriptions"], history["addons"], history["coupons"]
    )


def subscription_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validity interval of a subscription's state (SCD Type 2)."""
    return lifecycle.subscription_validity(
        open_history(spark, data_dir)["subscriptions"]
    )


def customer_at_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each subscription version to the customer version in effect at that time (as-of join)."""
    history = open_history(spark, data_dir)
    return lifecycle.customer_at_version(history["subscriptions"], history["customers"])


def sort_versions(
    spark: SparkSession,
    data_dir: str,
    month: MonthRange = REPORT_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the history as of month end to Parquet, globally sorted by company, then newest change first."""
    history = open_history(spark, data_dir)
    out_dir = out_dir or f"{create_scratch_folder(spark, 'export')}/versions"
    sorted_df = lifecycle.sort_versions(
        history["subscriptions"], history["customers"], month.end
    )
    sorted_df.write.parquet(out_dir)
    return spark.read.schema(sorted_df.schema).parquet(out_dir)


def subscription_survival(
    spark: SparkSession, data_dir: str, months: MonthRange = REPORT_RANGE
) -> DataFrame:
    """Compute each plan's subscription survival curve by age in days, as of the end of the range."""
    return lifecycle.subscription_survival(
        current_state(open_history(spark, data_dir)["subscriptions"]), months.end
    )


def customer_hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current customer with the root account of its hierarchy."""
    return accounts.customer_hierarchy_roots(
        current_state(open_history(spark, data_dir)["customers"])
    )


def hierarchy_arr_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current ARR through the account hierarchy."""
    history = open_history(spark, data_dir)
    return accounts.hierarchy_arr_rollup(
        current_state(history["customers"]), load_current_prices_eur(history)
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts of the same business across sites by shared VAT numbers and holding ids."""
    return accounts.linked_customer_groups(
        current_state(open_history(spark, data_dir)["customers"])
    )


def approx_paying_customers(
    spark: SparkSession, data_dir: str, months: MonthRange = REPORT_RANGE
) -> DataFrame:
    """Estimate distinct paying customers per site, for each month and its trailing twelve months."""
    versions_df = latest_downloads(open_history(spark, data_dir)["subscriptions"])
    return estimates.approx_paying_customers(live_versions(versions_df, months), months)


def approx_arr_quantiles(
    spark: SparkSession, data_dir: str, months: MonthRange = REPORT_RANGE
) -> DataFrame:
    """Estimate the median and upper percentiles of subscription ARR per month and site."""
    return estimates.approx_arr_quantiles(
        live_rows(open_history(spark, data_dir), months)
    )


def approx_busiest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers generate the most change events, such as resellers and runaway integrations."""
    return estimates.approx_busiest_customers(
        open_history(spark, data_dir)["subscriptions"]
    )
