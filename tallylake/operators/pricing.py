"""Price subscription versions in their original currency.

Addons and coupons are aggregated to one row per version before joining, so both joins are one-to-one and reuse
the partitioning produced by the aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallylake.functions.revenue import mrr, percentage_of, plan_value
from tallylake.functions.sql import Sql, with_columns, named_columns, quote_columns
from tallylake.operators.history import latest_downloads
from tallylake.operators.skew import apply_bloom_filter, salted_join
from tallylake.schema import ADDON_DEDUP_COLUMNS, LOAD_FIELDS, VERSION_KEY, fields
from tallylake.storage import stage_with_metrics

PRICE_INPUTS = ("plan_amount", "billing_period", "billing_period_unit")
PRICE_FIELDS = fields("""
    coupon_id string, total_addon_value bigint, total_plan_value bigint, total_discount_value double,
    total_subscription_value double, total_mrr double, total_mrr_discount double
""")


def _lowest_coupon_value(column: str, order_by: Sql) -> Sql:
    return f"min_by({column}, struct(coupon_id, {column} IS NULL, {order_by}))"


# Only the active coupon with the lowest id applies to a version. If its downloads conflict, the terms with the
# largest discount are used. That depends on the price, so keep the extreme values of each discount type.
_COUPON_TERMS = {
    "most_off_flat": _lowest_coupon_value("flat_amount", "~flat_amount"),
    "most_off_invoice": _lowest_coupon_value(
        "invoice_percentage", "-invoice_percentage"
    ),
    "least_off_invoice": _lowest_coupon_value(
        "invoice_percentage", "invoice_percentage"
    ),
    "most_off_plan": _lowest_coupon_value("plan_percentage", "-plan_percentage"),
    "least_off_plan": _lowest_coupon_value("plan_percentage", "plan_percentage"),
}
_PERCENTAGE_BASES = {
    "most_off_invoice": "double(total_plan_value)",
    "least_off_invoice": "double(total_plan_value)",
    "most_off_plan": "plan_amount",
    "least_off_plan": "plan_amount",
}
# Maps each coupon attribute of a priced version to its coupon log column. Values come from the latest download.
COUPON_DESCRIPTION_COLUMNS = {
    "discount_apply_on": "apply_on",
    **{
        name: name
        for name in (
            "coupon_name",
            "invoice_name",
            "discount_type",
            "discount_percentage",
            "discount_amount",
            "duration_type",
            "apply_till",
            "apply_discount_on",
            "plan_constraint",
            "addon_constraint",
            "plan_ids",
            "addon_ids",
            "coupon_updated_at",
            "valid_till",
            "archived_at",
        )
    },
}


def key_by_version(children: DataFrame, child_id_column: str) -> DataFrame:
    """Rename ``id`` to ``child_id_column`` and ``subscription_id`` to ``id`` so child rows join on the version key."""
    return children.withColumnRenamed("id", child_id_column).withColumnRenamed(
        "subscription_id", "id"
    )


def dedupe_addon_lines(addons: DataFrame) -> DataFrame:
    """Deduplicate each version's addon lines, removing both repeated downloads and identical lines."""
    dedup_columns = [
        "addon_id" if column == "id" else column for column in ADDON_DEDUP_COLUMNS
    ]
    return (
        key_by_version(addons, "addon_id")
        .select(*VERSION_KEY, *dedup_columns)
        .distinct()
    )


def _widen_amount(amount: Sql) -> Sql:
    """Cast an amount to a decimal wide enough to sum without overflow."""
    return f"cast({amount} AS decimal(20, 0))"


def sum_addons_per_version(addons: DataFrame) -> DataFrame:
    return (
        dedupe_addon_lines(addons)
        .groupBy(*VERSION_KEY)
        .agg(*named_columns(total_addon_value=f"sum({_widen_amount('amount')})"))
    )


def filter_active_coupons(coupons: DataFrame) -> DataFrame:
    """Return active coupons, normalized to an invoice percentage, a plan percentage or a flat amount.

    Any other terms default to a flat amount of 0. Expiry, duration and the coupon's currency are ignored.
    """
    is_percentage = "discount_type = 'percentage' AND NOT isnan(discount_percentage)"
    active_coupons = with_columns(
        key_by_version(coupons.filter("status = 'active'"), "coupon_id"),
        invoice_percentage=f"if({is_percentage} AND apply_on = 'invoice_amount', discount_percentage, NULL)",
        plan_percentage=f"if({is_percentage} AND apply_on = 'each_specified_item', discount_percentage, NULL)",
    )
    flat_amount = """CASE WHEN discount_type = 'fixed_amount' THEN coalesce(discount_amount, 0)
        WHEN invoice_percentage IS NULL AND plan_percentage IS NULL THEN 0 END AS flat_amount"""
    return active_coupons.selectExpr("*", flat_amount)


def coupon_per_version(coupons: DataFrame) -> DataFrame:
    active_coupons = filter_active_coupons(coupons)
    description_fields = "".join(
        f", {source} AS {alias}"
        for alias, source in COUPON_DESCRIPTION_COLUMNS.items()
        if source in coupons.columns
    )
    age = (
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' - loaded_at"
        if "loaded_at" in coupons.columns
        else "0"
    )
    applied_coupon = f"min(struct(coupon_id, {age} AS _age{description_fields}))"
    aggregated = active_coupons.groupBy(*VERSION_KEY).agg(
        *named_columns(lowest=applied_coupon, **_COUPON_TERMS)
    )
    return aggregated.select(*VERSION_KEY, "lowest.*", *_COUPON_TERMS).drop("_age")


def discount_value() -> Sql:
    """Return SQL for the largest discount under a version's coupon terms, or 0 if none. It may exceed the price."""
    percentage_discounts = ", ".join(
        percentage_of(base, percentage)
        for percentage, base in _PERCENTAGE_BASES.items()
    )
    return f"coalesce(greatest(double(most_off_flat), {percentage_discounts}), 0D)"


def apply_prices(versions: DataFrame) -> DataFrame:
    """Compute the price columns for versions already joined to their addon totals and coupon terms.

    An addon or plan total that overflows bigint is output as null, but the discount and revenue use its full value.
    """
    priced = with_columns(versions, total_addon_value="coalesce(total_addon_value, 0)")
    priced = with_columns(
        priced, total_plan_value=plan_value("plan_amount", "total_addon_value")
    )
    priced = with_columns(priced, total_discount_value=discount_value())
    priced = with_columns(
        priced,
        total_subscription_value="double(total_plan_value) - total_discount_value",
    )
    priced = with_columns(
        priced,
        **{
            name: f"try_cast({name} AS bigint)"
            for name in ("total_addon_value", "total_plan_value")
        },
        total_mrr=mrr("double(total_plan_value)"),
        total_mrr_discount=mrr("total_subscription_value"),
    )
    return priced.drop(*_COUPON_TERMS)


def price_versions(
    versions: DataFrame, addons: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Add the price columns to distinct subscription versions, using all downloads of their addons and coupons."""
    join_key = list(VERSION_KEY)
    with_addons = versions.join(sum_addons_per_version(addons), join_key, "left")
    return apply_prices(with_addons.join(coupon_per_version(coupons), join_key, "left"))


class VersionSelection:
    """A subset of distinct versions, used to look up the matching rows in the raw logs.

    The versions are staged, and log scans are pruned by their time range and a Bloom filter on their keys.
    """

    def __init__(self, versions: DataFrame) -> None:
        self.versions, self._found = stage_with_metrics(
            versions,
            count="count(*)",
            with_whole_key=f"count({quote_columns(VERSION_KEY)})",
            oldest="string(min(updated_at_utc))",
            newest="string(max(updated_at_utc))",
        )

    def _at_least(self, log: DataFrame, id_column: str) -> DataFrame:
        keys = self.versions.select(*VERSION_KEY).withColumnRenamed("id", id_column)
        min_ts, max_ts = (
            lit(self._found[bound]).cast("timestamp_ntz")
            for bound in ("oldest", "newest")
        )
        return apply_bloom_filter(
            log.filter(col("updated_at_utc").between(min_ts, max_ts)),
            keys,
            self._found["count"],
        )

    def whole_rows(
        self,
        log: DataFrame,
        extra_columns: Sequence[str],
        tiebreakers: Sequence[str] = (),
    ) -> DataFrame:
        """Each version's last download in the subscription log, with the selection's own columns ``carry``."""
        selected = self.versions.selectExpr(
            *(f"{column} AS _{column}" for column in VERSION_KEY), *extra_columns
        )
        # Only plain equality (not null-safe) can share a shuffle with the upstream deduplication and downstream pricing.
        equality_op = (
            "=" if self._found["with_whole_key"] == self._found["count"] else "<=>"
        )
        join_condition = " AND ".join(
            f"{column} {equality_op} _{column}" for column in VERSION_KEY
        )
        downloads = latest_downloads(self._at_least(log, "id"), tiebreakers)
        return downloads.join(selected, expr(join_condition)).select(
            *log.columns, *extra_columns
        )

    def price(self, df: DataFrame, addons: DataFrame, coupons: DataFrame) -> DataFrame:
        """Price one row per selected version, prefiltering addons and coupons to reduce the shuffle."""
        return price_versions(
            df, *(self._at_least(log, "subscription_id") for log in (addons, coupons))
        )


def price_selection(
    versions: DataFrame, addons: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Run ``price_versions`` on a small subset of the history, prefiltering child rows to reduce the shuffle."""
    selection = VersionSelection(versions)
    return selection.price(selection.versions, addons, coupons)


def priced_history(
    subscriptions: DataFrame, addons: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Return one row per subscription version, including deleted ones, with the price columns added."""
    return price_versions(
        latest_downloads(subscriptions).drop(*LOAD_FIELDS), addons, coupons
    )


def join_version_coupons(
    subscriptions: DataFrame, addons: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Return one row per version and active coupon, priced as if that coupon were applied.

    ``is_applied`` flags the coupon actually applied; the other rows show the discounts excluded from reports.
    """
    join_key = list(VERSION_KEY)
    terms = (
        filter_active_coupons(coupons)
        .groupBy(*join_key, "coupon_id")
        .agg(*named_columns(**_COUPON_TERMS))
    )
    applied = terms.groupBy(*join_key).agg(*named_columns(applied_id="min(coupon_id)"))
    versions = (
        latest_downloads(subscriptions)
        .join(applied, join_key)
        .join(sum_addons_per_version(addons), join_key, "left")
    )
    priced = apply_prices(
        salted_join(terms, versions, join_key, "inner", spread_by=["coupon_id"])
    )
    return with_columns(priced, is_applied="coupon_id = applied_id").drop("applied_id")
