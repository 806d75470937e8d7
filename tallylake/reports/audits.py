"""Data quality audits for missing pages, schema drift, orphaned rows, MRR mismatches and late-arriving data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallylake.functions.json_values import json_type, with_parsed_json
from tallylake.functions.periods import month_of
from tallylake.functions.revenue import HAS_INVALID_PERIOD, IS_LIVE
from tallylake.functions.sql import with_columns, named_columns, total, union_all
from tallylake.operators.ordering import exact_percentile
from tallylake.operators.pages import DOWNLOAD_KEY, IS_COMPLETE, follow_offsets
from tallylake.schema import CUSTOMER_KEY, ENTITY_KEY, VERSION_KEY, VERSION_ORDER
from tallylake.sources.folder import History
from tallylake.storage import stage

LATE_AFTER_SECONDS = 86400
MRR_TOLERANCE = 1

_PRICING_CHECKS = {
    "missing_amount": "plan_amount IS NULL",
    "odd_period": HAS_INVALID_PERIOD,
    "bad_term": f"{IS_LIVE} AND (current_term_end >= current_term_start) IS NOT TRUE",
}


def audit_page_chains(pages: DataFrame) -> DataFrame:
    """For each paginated download, count the pages reachable from the first and check that a last page is reached."""
    return (
        follow_offsets(pages)
        .groupBy(*DOWNLOAD_KEY)
        .agg(
            *named_columns(
                pages="sum(pages)",
                unusable="sum(unusable)",
                pages_reached="count_if(reached)",
                entries_reached=total("answer.entries", "reached"),
                complete=IS_COMPLETE,
            )
        )
    )


def landing_schema_drift(lines: DataFrame) -> DataFrame:
    """Return the line count and the first and last landing times per endpoint, top-level field and JSON type."""
    records = with_parsed_json(lines, "record", "line", "variant")
    fields = records.selectExpr(
        "endpoint", "landed_at", "explode(try_cast(record AS map<string, variant>))"
    )
    return fields.groupBy(
        "endpoint", *named_columns(field="key", json_type=json_type("value"))
    ).agg(
        *named_columns(
            lines="count(*)",
            first_landed_at="min(landed_at)",
            last_landed_at="max(landed_at)",
        )
    )


def _count_orphan_rows(
    check_name: str,
    child_rows: DataFrame,
    join_key: Sequence[str],
    parent_keys: DataFrame,
) -> DataFrame:
    """Count child rows with no matching parent key. Both sides are reduced to one row per key before the join."""
    distinct_keys = with_columns(parent_keys.toDF(*join_key).distinct(), found="true")
    joined = (
        child_rows.groupBy(*join_key)
        .count()
        .join(distinct_keys, list(join_key), "left")
    )
    return joined.select(
        *named_columns(
            check_name=f"'{check_name}'",
            rows_checked=total("count"),
            rows_failed=total("count", "found IS NULL"),
        )
    )


def audit_lake_integrity(history: History, coupon_catalog: DataFrame) -> DataFrame:
    """Return one row per referential integrity or pricing check, with counts of checked and failed log rows."""
    subscriptions = history["subscriptions"]
    coupons = history["coupons"]
    customers = history["customers"]
    subscription_fk = [*VERSION_ORDER, "subscription_id", "entity"]
    customer_fk = [*VERSION_ORDER, *CUSTOMER_KEY]
    orphan_results = [
        _count_orphan_rows(
            "orphan_addon",
            history["addons"],
            subscription_fk,
            subscriptions.select(*VERSION_KEY),
        ),
        _count_orphan_rows(
            "orphan_coupon",
            coupons,
            subscription_fk,
            subscriptions.select(*VERSION_KEY),
        ),
        _count_orphan_rows(
            "orphan_address",
            history["billing_address"],
            customer_fk,
            customers.select(*VERSION_KEY),
        ),
        _count_orphan_rows(
            "unknown_coupon", coupons, ENTITY_KEY, coupon_catalog.select(*ENTITY_KEY)
        ),
        _count_orphan_rows(
            "unknown_customer",
            subscriptions,
            CUSTOMER_KEY,
            customers.select(*ENTITY_KEY),
        ),
    ]
    pricing_aggs = named_columns(
        rows_checked="count(*)",
        **{
            check: f"count_if({condition})"
            for check, condition in _PRICING_CHECKS.items()
        },
    )
    pricing_results = subscriptions.select(*pricing_aggs).unpivot(
        "rows_checked", list(_PRICING_CHECKS), "check_name", "rows_failed"
    )
    return union_all([*orphan_results, pricing_results])


def reconcile_source_mrr(priced: DataFrame) -> DataFrame:
    """Return live subscriptions whose computed MRR differs from the source MRR, with the most likely reason."""
    reason = f"""CASE
        WHEN mrr IS NULL THEN 'no_source_figure'
        WHEN plan_amount IS NULL THEN 'no_plan_amount'
        WHEN {HAS_INVALID_PERIOD} THEN 'odd_period'
        WHEN total_addon_value != 0 THEN 'has_addons'
        ELSE 'unexplained' END"""
    return priced.filter(
        f"{IS_LIVE} AND (mrr IS NULL OR abs(mrr - total_mrr) > {MRR_TOLERANCE})"
    ).selectExpr(
        "entity",
        "id",
        "currency_code",
        "mrr AS source_mrr",
        "total_addon_value",
        "total_mrr",
        f"{reason} AS reason",
    )


def load_lag_profile(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return late and duplicated version counts and the exact p99 load lag per log, site and month."""
    downloads = union_all(
        logs[name].selectExpr(*VERSION_KEY, "loaded_at", f"'{name}' AS table_name")
        for name in logs
    )
    versions = downloads.groupBy(*VERSION_KEY, "table_name").agg(
        *named_columns(
            downloads="count(*)",
            micros="timestampdiff(MICROSECOND, updated_at_utc, min(loaded_at))",
        )
    )
    lags = with_columns(
        versions,
        month=month_of("updated_at_utc"),
        lag="(micros - pmod(micros, 1000000)) DIV 1000000",
    )
    group_key = ["table_name", "entity", "month"]
    histogram = stage(
        lags.groupBy(*group_key, "lag").agg(
            *named_columns(versions="count(*)", repeated="count_if(downloads > 1)")
        )
    )
    summary = histogram.groupBy(*group_key).agg(
        *named_columns(
            versions="sum(versions)",
            repeated="sum(repeated)",
            late=total("versions", f"lag > {LATE_AFTER_SECONDS}"),
            max_lag_seconds="max(lag)",
        )
    )
    return summary.join(
        exact_percentile(histogram, group_key, "lag", "versions", 99), group_key
    ).selectExpr(
        *group_key,
        "versions",
        "repeated",
        "late",
        "lag AS p99_lag_seconds",
        "max_lag_seconds",
    )
