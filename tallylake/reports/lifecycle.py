"""Subscription lifecycle reports. ``log`` is the raw subscription log, including duplicates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, asc_nulls_last, desc, expr, product

from tallylake.functions.periods import midnight, month_of
from tallylake.functions.revenue import LIFECYCLE_STATE
from tallylake.functions.sql import with_columns, named_columns, quote_columns
from tallylake.operators.history import (
    filter_known_before,
    latest_downloads,
    state_before,
)
from tallylake.operators.ordering import with_row_number
from tallylake.operators.pricing import priced_history
from tallylake.operators.skew import salted_join
from tallylake.operators.timelines import Timelines
from tallylake.schema import CUSTOMER_KEY, ENTITY_KEY, VERSION_KEY, VERSION_ORDER
from tallylake.storage import stage

# A new validity period starts whenever one of these columns changes.
TRACKED_COLUMNS = (
    "customer_id",
    "status",
    "plan_id",
    "plan_amount",
    "currency_code",
    "deleted",
)


def status_transitions(log: DataFrame) -> DataFrame:
    """Count subscription state transitions per month and site. ``from_state`` is null for a first version."""
    states = with_columns(
        latest_downloads(log), to_state=LIFECYCLE_STATE, month=month_of("updated_at")
    )
    lagged = Timelines(log, ENTITY_KEY, VERSION_ORDER).with_previous(
        states, "from_state", "to_state"
    )
    return (
        lagged.filter("from_state IS DISTINCT FROM to_state")
        .groupBy("month", "entity", "from_state", "to_state")
        .agg(*named_columns(transitions="count(*)", subscriptions="count(DISTINCT id)"))
    )


def plan_changes(log: DataFrame, addons: DataFrame, coupons: DataFrame) -> DataFrame:
    """Aggregate same-currency plan changes, with the MRR before and after in that currency's minor units."""
    lagged = Timelines(log, ENTITY_KEY, VERSION_ORDER).with_previous(
        priced_history(log, addons, coupons),
        "before",
        "struct(plan_id, currency_code, total_mrr)",
    )
    return (
        lagged.filter(
            "before.plan_id != plan_id AND before.currency_code <=> currency_code"
        )
        .groupBy(
            "entity",
            "currency_code",
            *named_columns(from_plan="before.plan_id", to_plan="plan_id"),
        )
        .agg(
            *named_columns(
                changes="count(*)",
                subscriptions="count(DISTINCT id)",
                mrr_before="sum(before.total_mrr)",
                mrr_after="sum(total_mrr)",
            )
        )
    )


def subscription_validity(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table for as-of lookups, collapsing consecutive versions with equal tracked columns."""
    states = stage(
        latest_downloads(log).select(
            *VERSION_KEY,
            *named_columns(state=f"struct({quote_columns(TRACKED_COLUMNS)})"),
        )
    )
    timelines = Timelines(states, ENTITY_KEY, VERSION_ORDER)
    flagged = with_columns(
        timelines.with_previous(states, "before", "state"),
        opens="before IS DISTINCT FROM state",
    )
    numbered = timelines.with_earlier_count(
        flagged.drop("before"), "earlier_periods", "opens"
    )
    # A version that starts a period is also assigned to the previous period, to supply its valid_to_utc.
    version_period = "earlier_periods + int(opens)"
    exploded = with_columns(
        numbered,
        period_no=f"explode(sequence(greatest(earlier_periods, 1), {version_period}))",
    )
    is_in_period = f"period_no = {version_period}"
    periods = exploded.groupBy(*ENTITY_KEY, "period_no").agg(
        *named_columns(
            valid_from_utc="min(updated_at_utc)",
            valid_to_utc=f"max(updated_at_utc) FILTER (WHERE NOT {is_in_period})",
            versions=f"count_if({is_in_period})",
            state=f"first(state) FILTER (WHERE {is_in_period})",
        )
    )
    return periods.selectExpr(
        "entity",
        "id",
        "int(period_no) AS period_no",
        "valid_from_utc",
        "valid_to_utc",
        "versions",
        "state.*",
    )


def customer_at_version(log: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each subscription version to its customer's state as of the version's timestamp.

    Both logs are unioned into one timeline per customer, and each version takes the latest preceding customer row.
    This costs one sort, whereas a range join would pair every version with every row of its customer.
    """
    customer_struct = "struct(company, vat_number, deleted AS customer_deleted, updated_at_utc AS customer_updated_at_utc)"
    versions = latest_downloads(log).selectExpr(
        *VERSION_KEY, "customer_id", "true AS is_subscription"
    )
    customer_states = latest_downloads(customers).select(
        *VERSION_KEY,
        *named_columns(
            customer_id="id", is_subscription="false", customer=customer_struct
        ),
    )
    events = stage(versions.unionByName(customer_states, allowMissingColumns=True))
    timelines = Timelines(
        events, CUSTOMER_KEY, ["updated_at_utc", "is_subscription", "version_seq", "id"]
    )
    matched = timelines.with_previous(events, "standing", "customer").filter(
        "is_subscription"
    )
    return matched.select("entity", "id", *VERSION_ORDER, "customer_id", "standing.*")


def versions_with_company(
    log: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Return the versions known before ``cutoff``, each with its customer's company name as of that cutoff."""
    columns = ["entity", "id", "updated_at", *VERSION_ORDER, "status"]
    versions = filter_known_before(latest_downloads(log), cutoff).select(
        *columns, "customer_id"
    )
    companies = state_before(customers, cutoff).selectExpr(
        "id AS customer_id", "entity", "company"
    )
    return salted_join(versions, companies, CUSTOMER_KEY, spread_by=VERSION_KEY).select(
        "company", *columns
    )


def sort_versions(log: DataFrame, customers: DataFrame, cutoff: date) -> DataFrame:
    """Assign global row numbers to the versions known before ``cutoff``, ordered by company, then newest first."""
    order = [asc_nulls_last("company"), desc("updated_at"), asc("entity"), asc("id")]
    return with_row_number(
        versions_with_company(log, customers, cutoff),
        [*order, *map(desc, VERSION_ORDER)],
    )


def subscription_survival(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier curves per plan. Current subscriptions not cancelled before ``as_of`` are censored."""
    cutoff = midnight(as_of)
    started = with_columns(
        subscriptions.filter(f"started_at < {cutoff}"),
        is_over=f"(status = 'cancelled' AND cancelled_at < {cutoff}) IS TRUE",
    )
    durations = with_columns(
        started, days=f"datediff(if(is_over, cancelled_at, {cutoff}), started_at)"
    ).filter("days >= 0")
    event_counts = durations.groupBy("plan_id", "days").agg(
        *named_columns(ended="count_if(is_over)", censored="count_if(NOT is_over)")
    )
    event_counts = with_columns(
        event_counts,
        at_risk="sum(ended + censored) OVER (PARTITION BY plan_id ORDER BY days DESC)",
    )
    survival = product(expr("1 - ended / at_risk")).over(
        Window.partitionBy("plan_id").orderBy("days")
    )
    return event_counts.select(
        "plan_id", "days", "at_risk", "ended", "censored", survival.alias("survival")
    )
