"""Customer revenue reports: churn, new business, top accounts and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.functions.periods import MonthRange
from tallylake.functions.sql import with_columns, named_columns, total
from tallylake.operators.history import keep_group_minimum
from tallylake.operators.skew import lookup_join
from tallylake.operators.snapshot import CUSTOMER_MONTH_KEY, join_customer_asof
from tallylake.schema import CUSTOMER_KEY
from tallylake.storage import stage


def churning_customers(snapshot: DataFrame) -> DataFrame:
    """Return one month's churning customers with their cancelled and non-renewing ARR."""
    is_cancelled = "status = 'cancelled'"
    is_non_renewing = "status = 'non_renewing'"
    return (
        snapshot.filter("customer_churn")
        .groupBy("entity", "customer_id", "company")
        .agg(
            *named_columns(
                cancelled=f"count_if({is_cancelled})",
                non_renewing=f"count_if({is_non_renewing})",
                churned_arr_eur=total("arr_eur", is_cancelled),
                ending_arr_eur=total("arr_eur", is_non_renewing),
            )
        )
    )


def new_business_detail(snapshot: DataFrame) -> DataFrame:
    """Return one month's new-customer and cross-sell subscriptions, plus those customers' existing subscriptions."""
    classified = with_columns(
        snapshot,
        kind="CASE WHEN customer_new THEN 'new_customer' WHEN subscription_new THEN 'cross_sell' ELSE 'existing' END",
    )
    buyers = with_columns(
        classified.filter("kind != 'existing'").select(*CUSTOMER_KEY).distinct(),
        bought="true",
    )
    return (
        lookup_join(classified, buyers, CUSTOMER_KEY, spread_by=["id"])
        .filter("bought OR kind != 'existing'")
        .select(
            "entity",
            "id",
            "customer_id",
            "company",
            "kind",
            "status",
            "plan_id",
            "started_at",
            "arr_eur",
        )
    )


def first_subscriptions_per_customer(subscriptions: DataFrame) -> DataFrame:
    """Return each customer's earliest current subscriptions, with a count of those that started later."""
    columns = ["entity", "id", "customer_id", "plan_id", "status", "started_at"]
    staged = stage(subscriptions.select(*columns))
    first_subscriptions = keep_group_minimum(
        staged, CUSTOMER_KEY, "started_at", "later_subscriptions"
    )
    return first_subscriptions.select(*columns, "later_subscriptions")


def _aggregate_customer_arr(live_snapshots: DataFrame) -> DataFrame:
    return (
        live_snapshots.filter("customer_id IS NOT NULL")
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(*named_columns(arr_eur=total("arr_eur")))
    )


def top_customers(
    live_snapshots: DataFrame, customers: DataFrame, months: MonthRange, top_n: int = 10
) -> DataFrame:
    """Return the top customers by ARR per month and site, with their share of the site's total customer ARR.

    ARR is rounded to whole cents for ranking, so that floating-point error cannot break ties.
    """
    customer_arr = _aggregate_customer_arr(live_snapshots.filter("arr_eur IS NOT NULL"))
    rank_expr = "row_number() OVER (PARTITION BY month, entity ORDER BY round(arr_eur) DESC, customer_id)"
    top_ranked = with_columns(customer_arr, rank=rank_expr).filter(f"rank <= {top_n}")
    site_totals = customer_arr.groupBy("month", "entity").agg(
        *named_columns(site_arr_eur="sum(arr_eur)")
    )
    return join_customer_asof(
        top_ranked.join(site_totals, ["month", "entity"]), customers, months
    ).selectExpr(
        "month",
        "entity",
        "rank",
        "customer_id",
        "company",
        "arr_eur",
        "try_divide(arr_eur, site_arr_eur) AS share",
    )


def cohort_retention(live_snapshots: DataFrame, months: MonthRange) -> DataFrame:
    """Return retained customers and ARR by cohort (first observed paying month) and age in months."""
    customer_arr = with_columns(
        _aggregate_customer_arr(live_snapshots), period=months.index_of("month")
    )
    customer_cohorts = with_columns(
        customer_arr, cohort="min(period) OVER (PARTITION BY customer_id, entity)"
    )
    cohort_metrics = customer_cohorts.groupBy(
        "cohort", *named_columns(age="period - cohort")
    ).agg(*named_columns(cell="struct(count(*) AS retained, sum(arr_eur) AS arr_eur)"))
    cohorts = cohort_metrics.groupBy("cohort").agg(
        *named_columns(by_age="map_from_entries(collect_list(struct(age, cell)))")
    )
    cohort_ages = with_columns(
        cohorts, age=f"explode(sequence(0, {len(months) - 1} - cohort))"
    )
    return with_columns(
        cohort_ages,
        cohort_size="by_age[0].retained",
        retained="coalesce(by_age[age].retained, 0)",
    ).selectExpr(
        f"{months.start_of('cohort')} AS cohort",
        "age",
        "cohort_size",
        "retained",
        "retained / cohort_size AS retention",
        "coalesce(by_age[age].arr_eur, 0) AS arr_eur",
    )


def net_revenue_retention(
    live_snapshots: DataFrame, months: MonthRange, lookback_months: int = 12
) -> DataFrame:
    """Return ARR retention per month and site for the customers who were paying ``lookback_months`` months earlier.

    Net retention includes expansion; gross retention caps each customer at its baseline ARR.
    """
    stack_expr = f"stack(2, month, 0D, arr_eur, add_months(month, {lookback_months}), arr_eur, 0D) AS (month, base, current)"
    arr_comparison = (
        _aggregate_customer_arr(live_snapshots)
        .selectExpr(*CUSTOMER_KEY, stack_expr)
        .filter(
            f"{months.index_of('month')} BETWEEN {lookback_months} AND {len(months) - 1}"
        )
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(*named_columns(base="sum(base)", current="sum(current)"))
    )
    return (
        arr_comparison.filter("base > 0")
        .groupBy("month", "entity")
        .agg(
            *named_columns(
                customers="count(*)",
                lost_customers="count_if(current <= 0)",
                base_arr_eur="sum(base)",
                current_arr_eur="sum(current)",
                net_retention="sum(current) / sum(base)",
                gross_retention="sum(least(current, base)) / sum(base)",
            )
        )
    )
