"""Month-end snapshots: the state of each subscription as of the end of each month.

The order of the steps affects the results. The latest version is selected before the term filter, so an older
version cannot replace it. Customer flags are computed from the rows that pass that filter. Deleted rows are dropped
last, so they can still cause or prevent churn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.periods import MonthRange, midnight, month_of, shift_month
from tallylake.functions.revenue import IS_CONTINUING, IS_ENDING, IS_LIVE
from tallylake.functions.sql import Sql, with_columns, named_columns, quote_columns
from tallylake.operators.history import (
    download_order,
    latest_downloads,
    latest_per_key,
    row_order,
)
from tallylake.operators.rates import convert_to_eur
from tallylake.operators.skew import SALT_COLUMN
from tallylake.operators.spans import (
    explode_months,
    join_within_months,
    validity_spans,
    with_month_salt,
)
from tallylake.schema import (
    CUSTOMER_KEY,
    ENTITY_KEY,
    LOAD_FIELDS,
    VERSION_KEY,
    VERSION_ORDER,
)

CUSTOMER_MONTH_KEY = (*CUSTOMER_KEY, "month")
MONTH_END = "add_months(month, 1)"
IS_SUBSCRIPTION_NEW = "(started_at >= month) IS TRUE"
IS_REPORTED = "NOT deleted"
# The non-key columns that determine which months a version appears in and how its customer is flagged.
NARROW_SPAN_COLUMNS = (
    "updated_at",
    "customer_id",
    "status",
    "started_at",
    "current_term_start",
    "current_term_end",
)

# Per customer and month aggregates that feed the customer flags. Each can be merged from partial aggregates.
CUSTOMER_SIGNALS = {
    "any_ending": ("bool_or", f"({IS_ENDING}) IS TRUE"),
    "any_continuing": ("bool_or", f"({IS_CONTINUING}) IS TRUE"),
    "first_started_at": ("min", "started_at"),
}
CUSTOMER_FLAGS = {
    "customer_churn": "customer_id IS NOT NULL AND any_ending AND NOT any_continuing",
    "customer_new": f"customer_id IS NOT NULL AND {month_of('first_started_at')} <=> month",
}


def customer_signals() -> dict[str, Sql]:
    return {
        name: f"{agg_func}({expr})"
        for name, (agg_func, expr) in CUSTOMER_SIGNALS.items()
    }


def select_snapshot_candidates(
    log: DataFrame, months: MonthRange, keep_repeats: bool = False
) -> DataFrame:
    """The versions that can appear in these months' snapshots, as last downloaded, so that no others are priced.

    Months end by wall time but versions are ordered in UTC, so one narrow scan finds the two instants that separate
    the log safely. Nothing after the second is known by the last month's end. Everything before the first is known
    by the first month's end, and of that only each id's newest row can stand.

    ``keep_repeats`` saves the shuffle for a caller that next takes each id's last row of each month. Only versions so
    near the turn of a month that their downloads might disagree on it are then reduced here.
    """
    before_first_month_end = f"updated_at < {midnight(shift_month(months.first, 1))}"
    before_last_month_end = f"updated_at < {midnight(months.end)}"
    offset_hours = "abs(timestampdiff(HOUR, updated_at_utc, updated_at)) + 1"
    lower_cutoff, upper_cutoff, max_offset = log.selectExpr(
        f"string(min(updated_at_utc) FILTER (WHERE NOT {before_first_month_end}))",
        f"string(max(updated_at_utc) FILTER (WHERE {before_last_month_end}))",
        f"if(every(updated_at IS NOT NULL), max({offset_hours}), NULL)",
    ).first()
    if upper_cutoff is None:
        return log.filter("false")
    candidates = log.filter(f"updated_at_utc <= TIMESTAMP_NTZ '{upper_cutoff}'")
    if keep_repeats and max_offset is not None:
        min_month, max_month = (
            month_of(f"timestampadd(HOUR, {hours}, updated_at_utc)")
            for hours in (-max_offset, max_offset)
        )
        boundary_versions = latest_downloads(
            candidates.filter(f"{min_month} != {max_month}"), NARROW_SPAN_COLUMNS
        )
        return candidates.filter(f"{min_month} = {max_month}").unionByName(
            boundary_versions
        )
    before_lower_cutoff = (
        "true"
        if lower_cutoff is None
        else f"updated_at_utc < TIMESTAMP_NTZ '{lower_cutoff}'"
    )
    dedup_keys = {
        f"_{column}": f"if({before_lower_cutoff}, NULL, {column})"
        for column in VERSION_ORDER
    }
    latest = latest_per_key(
        with_columns(candidates, **dedup_keys),
        [*ENTITY_KEY, *dedup_keys],
        row_order(log),
    )
    return latest.drop(*dedup_keys)


def filter_term_overlap(df: DataFrame) -> DataFrame:
    """Keep future subscriptions and those whose term overlaps the month, including terms starting at month end."""
    return df.filter(
        f"status = 'future' OR (current_term_start <= {MONTH_END} AND current_term_end >= month)"
    )


def filter_not_deleted(df: DataFrame) -> DataFrame:
    """Drop rows where ``deleted`` is true or null in that month's version."""
    return df.filter(IS_REPORTED)


def month_end_spans(
    versions: DataFrame, months: MonthRange, order_by: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the versions current at any month end that have future status or a term overlapping the range."""
    term_overlaps = f"current_term_start <= {midnight(months.end)} AND current_term_end >= {midnight(months.first)}"
    return validity_spans(versions, ENTITY_KEY, order_by, months).filter(
        f"status = 'future' OR ({term_overlaps})"
    )


def narrow_month_end_spans(log: DataFrame, months: MonthRange) -> DataFrame:
    """Compute ``month_end_spans`` from a raw log, reading and returning only the required columns."""
    projected = log.select(*VERSION_KEY, *download_order(log), *NARROW_SPAN_COLUMNS)
    candidates = select_snapshot_candidates(projected, months, keep_repeats=True)
    return month_end_spans(
        candidates, months, [*row_order(log), *NARROW_SPAN_COLUMNS]
    ).drop("updated_at", *LOAD_FIELDS)


def month_end_versions(versions: DataFrame, months: MonthRange) -> DataFrame:
    """Return each subscription's latest version as of each month end, filtered by term. Tombstones are kept."""
    return filter_term_overlap(
        explode_months(month_end_spans(versions, months), months)
    )


def live_versions(versions: DataFrame, months: MonthRange) -> DataFrame:
    """Return revenue-generating snapshot rows, without the flags and company names that most reports do not need."""
    return filter_not_deleted(month_end_versions(versions, months)).filter(IS_LIVE)


def join_customer_asof(
    df: DataFrame, customers: DataFrame, months: MonthRange
) -> DataFrame:
    """Join ``company`` and ``customer_deleted`` as of the end of each row's month.

    Intended for input that is already aggregated to a few rows per customer and month.
    """
    spans = validity_spans(
        customers, ENTITY_KEY, row_order(customers), months
    ).selectExpr(
        "id AS _id",
        "entity AS _entity",
        "first_period",
        "last_period",
        "company",
        "deleted AS customer_deleted",
    )
    period_index = months.index_of("month")
    join_condition = f"customer_id = _id AND entity = _entity AND {period_index} BETWEEN first_period AND last_period"
    return df.join(spans, F.expr(join_condition), "left").select(
        *df.columns, "company", "customer_deleted"
    )


def flag_customers(
    df: DataFrame,
    customers: DataFrame,
    months: MonthRange,
    narrow_df: DataFrame | None = None,
) -> DataFrame:
    """Add each customer's monthly flags and company to all of its rows for that month.

    A reseller may own much of a site, so a salted two-stage aggregation is used to avoid skew. Partial aggregates are
    computed per salt, merged per customer and month, and joined back on the salted key. ``narrow_df`` is an optional
    projection of the same rows that is cheaper to aggregate.
    """

    def add_salt(df: DataFrame) -> DataFrame:
        return with_month_salt(df.filter("entity IS NOT NULL"), ENTITY_KEY, months)

    salted_key = [*CUSTOMER_MONTH_KEY, SALT_COLUMN]
    partial_aggs = (
        add_salt(df if narrow_df is None else narrow_df)
        .groupBy(*salted_key)
        .agg(*named_columns(**customer_signals()))
    )
    customer_window = f"OVER (PARTITION BY {quote_columns(CUSTOMER_MONTH_KEY)})"
    merge_exprs = {
        name: f"{agg_func}({name}) {customer_window}"
        for name, (agg_func, _) in CUSTOMER_SIGNALS.items()
    }
    merged = join_customer_asof(
        with_columns(partial_aggs.repartition(*CUSTOMER_KEY), **merge_exprs),
        customers,
        months,
    )
    customer_attrs = merged.select(
        *salted_key, "company", "customer_deleted", *named_columns(**CUSTOMER_FLAGS)
    )
    return join_within_months(
        add_salt(df), customer_attrs, CUSTOMER_MONTH_KEY, months
    ).fillna(False, list(CUSTOMER_FLAGS))


def monthly_snapshot(
    priced: DataFrame,
    customers: DataFrame,
    rates: DataFrame,
    months: MonthRange,
    narrow_df: DataFrame | None = None,
) -> DataFrame:
    """Build snapshot rows from priced month-end versions, with EUR cent amounts and churn and new business flags."""
    flagged = flag_customers(priced, customers, months, narrow_df)
    return convert_to_eur(
        with_columns(filter_not_deleted(flagged), subscription_new=IS_SUBSCRIPTION_NEW),
        rates,
    )
