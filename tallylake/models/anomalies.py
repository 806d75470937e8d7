"""Rank a month's price changes by anomaly score, using a histogram-based outlier score (HBOS).

Each change has three features: the change in plan price, in addons relative to that price, and in the discount
ratio. Bin frequencies are estimated from earlier changes, separately for changes with and without a plan switch.
The score is the sum of the surprisal (negative log frequency) of each feature's bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr

from tallylake.functions.periods import MonthRange, midnight
from tallylake.functions.revenue import arr, mrr
from tallylake.functions.sql import Sql, with_columns, named_columns, quote_columns
from tallylake.operators.history import filter_known_before
from tallylake.operators.ordering import with_row_number
from tallylake.operators.pricing import priced_history
from tallylake.operators.rates import join_fx_rate, month_end_fx_rates
from tallylake.operators.skew import lookup_join
from tallylake.operators.timelines import Timelines
from tallylake.schema import ENTITY_KEY, VERSION_KEY, VERSION_ORDER
from tallylake.sources.folder import History
from tallylake.storage import stage

CHANGE_FEATURES = ("price", "addons", "discount")
_BINS_PER_LOG_UNIT = 4
_BINS_PER_FULL_DISCOUNT = 10


def _change_bin(delta: Sql) -> Sql:
    """Return the signed bin index for ``delta``. Bin 0 is reserved for no change."""
    return f"(if({delta} < 0, -1, 1) * ceil(abs(coalesce({delta}, 0D)) - 1E-9D))"


def _discount_change() -> Sql:
    """Scale the discount change linearly up to 100% and logarithmically beyond, so few bins cover any value."""
    delta = "(now.discount - before.discount)"
    return f"if(abs({delta}) <= 1, {delta}, sign({delta}) * (1 + ln(abs({delta})))) * {_BINS_PER_FULL_DISCOUNT}"


def _comparable_amount(side: str, amount: str) -> Sql:
    """Convert to EUR when both versions have an FX rate, so a currency change without repricing is detected."""
    return f"{side}.{amount} * if(now.rate IS NOT NULL AND before.rate IS NOT NULL, {side}.rate, 1D)"


def _log_change(amount: str, on_top_of: Sql = "0D") -> Sql:
    current, previous = (
        f"log1p(greatest({on_top_of} + {_comparable_amount(side, amount)}, 0D))"
        for side in ("now", "before")
    )
    return f"(({current} - {previous}) * {_BINS_PER_LOG_UNIT})"


def price_changes(history: History, month: MonthRange) -> DataFrame:
    """Return versions through ``month`` whose pricing differs from the previous version, with binned features.

    All versions are converted at that month's FX rates, so exchange-rate drift is not mistaken for a price change.
    """
    log = history["subscriptions"]
    priced = filter_known_before(
        priced_history(log, history["addons"], history["coupons"]), month.end
    )
    rates = month_end_fx_rates(
        history["fx_rates"], MonthRange(month.last, month.last)
    ).drop("month")
    pricing_struct = f"""struct(plan_id, rate, {mrr("plan_amount")} AS price, {mrr("total_addon_value")} AS addons,
        coalesce(try_divide(total_discount_value, total_plan_value), 0D) AS discount,
        {arr("total_mrr_discount")} * rate AS arr_eur)"""
    versions = with_columns(join_fx_rate(priced, rates), now=pricing_struct).select(
        *VERSION_KEY, "updated_at", "customer_id", "now"
    )
    version_pairs = Timelines(log, ENTITY_KEY, VERSION_ORDER).with_previous(
        versions, "before", "now"
    )
    deltas = with_columns(
        version_pairs.filter("before IS NOT NULL"),
        price=_log_change("price"),
        addons=_log_change("addons", on_top_of=_comparable_amount("now", "price")),
        discount=_discount_change(),
    )
    changes = with_columns(
        deltas,
        **{feature: _change_bin(feature) for feature in CHANGE_FEATURES},
        plan_switched="now.plan_id IS DISTINCT FROM before.plan_id",
        arr_before_eur="before.arr_eur",
        arr_after_eur="now.arr_eur",
    )
    return changes.filter(
        " OR ".join(f"{feature} != 0" for feature in CHANGE_FEATURES)
    ).drop("now", "before")


def fit_bin_frequencies(changes: DataFrame) -> DataFrame:
    """Return one row per ``plan_switched`` value, with the number of ``examples`` and counts per feature and bin."""
    combination_counts = changes.groupBy("plan_switched", *CHANGE_FEATURES).count()
    unpivoted = combination_counts.unpivot(
        ["plan_switched", "count"], list(CHANGE_FEATURES), "move", "bin"
    )
    bin_counts = unpivoted.groupBy("plan_switched", "move", "bin").agg(
        *named_columns(count="sum(count)")
    )
    return bin_counts.groupBy("plan_switched").agg(
        *named_columns(
            examples=f"sum(count) DIV {len(CHANGE_FEATURES)}",
            counts="map_from_entries(collect_list(struct(concat(move, ':', bin), count)))",
        )
    )


def _surprisal(feature: str) -> Sql:
    """Return the feature's surprisal, or 0 if it is unchanged. A pseudocount of 0.5 handles unseen bins."""
    bin_count = f"coalesce(counts[concat('{feature}:', {feature})], 0)"
    return (
        f"if({feature} = 0, 0D, ln((coalesce(examples, 0) + 1) / ({bin_count} + 0.5D)))"
    )


def revenue_anomaly_scores(history: History, month: MonthRange) -> DataFrame:
    """Rank the month's price changes by descending anomaly score, using only earlier months as the baseline.

    ``reason`` is the feature with the highest surprisal. ARR is net of discounts, in EUR cents.
    """
    changes = stage(price_changes(history, month))
    frequencies = fit_bin_frequencies(filter_known_before(changes, month.first))
    month_changes = lookup_join(
        changes.filter(f"updated_at >= {midnight(month.first)}"),
        frequencies,
        ["plan_switched"],
    )
    surprisals = {feature: _surprisal(feature) for feature in CHANGE_FEATURES}
    reason_cases = " ".join(
        f"WHEN {feature} THEN '{feature}'" for feature in CHANGE_FEATURES
    )
    scored = with_columns(month_changes, **surprisals).select(
        "entity",
        "id",
        *VERSION_ORDER,
        "customer_id",
        "plan_switched",
        "arr_before_eur",
        "arr_after_eur",
        *named_columns(
            score=" + ".join(CHANGE_FEATURES),
            reason=f"CASE greatest({quote_columns(CHANGE_FEATURES)}) {reason_cases} END",
        ),
    )
    order_by = [
        desc("score"),
        expr("abs(arr_after_eur - arr_before_eur)").desc(),
        *map(asc, VERSION_KEY),
    ]
    return with_row_number(scored, order_by, "rank")
