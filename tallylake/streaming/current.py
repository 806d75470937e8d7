"""Streaming tables derived from each subscription's latest version: latest state, live ARR and the churn watchlist."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.revenue import IS_CONTINUING, IS_ENDING, IS_LIVE, IS_TOMBSTONE
from tallylake.functions.sql import (
    with_columns,
    named_columns,
    quote_columns,
    total,
    union_all,
)
from tallylake.operators.history import latest_per_key, row_order
from tallylake.operators.pricing import PRICE_INPUTS, price_versions
from tallylake.operators.rates import convert_to_eur, current_fx_rates
from tallylake.operators.skew import KeyFilter, shuffle_partitions
from tallylake.plans.running import computed_once
from tallylake.schema import (
    CUSTOMER_KEY,
    ENTITY_KEY,
    SUBSCRIPTION_FIELDS,
    VERSION_FIELDS,
    VERSION_KEY,
    fields,
)
from tallylake.sources.folder import History
from tallylake.sources.lake import Lake
from tallylake.sources.upserts import UpsertTable
from tallylake.storage import stage
from tallylake.streaming.running import start

_KEY_FIELDS = fields("entity string, id string")
# Use decimals so that retracting contributions does not accumulate floating-point error in long-running totals.
_ARR_MEASURES = {
    "subscriptions": "bigint",
    "unrated": "bigint",
    "arr_eur": "decimal(38, 12)",
    "arr_discount_eur": "decimal(38, 12)",
}
# Values that are non-finite or too large for these decimals are counted under their own key and added at read time.
_OUTLIER_COLUMNS = {
    "arr_eur": "extreme_arr_eur",
    "arr_discount_eur": "extreme_arr_discount_eur",
}
_OUTLIER_THRESHOLD = "1E15D"
_WATCHLIST_AGGREGATES = {
    "cancelled": "count_if(status = 'cancelled')",
    "non_renewing": "count_if(status = 'non_renewing')",
    "continuing": f"count_if({IS_CONTINUING})",
    "last_change_utc": f"max(updated_at_utc) FILTER (WHERE {IS_ENDING})",
}


def _start_subscription_state_stream(
    log: DataFrame,
    columns: Sequence[str],
    checkpoint: str,
    batch_handler: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Track the latest row per id in the state store and pass it to ``batch_handler`` for each id in a micro-batch.

    Tombstones take precedence over all other rows, so ``ever_deleted`` is permanent. A late-arriving older version
    never overwrites a newer one.
    """
    state_columns = quote_columns(
        dict.fromkeys(
            [
                *row_order(log),
                *(column for column in columns if column not in ENTITY_KEY),
            ]
        )
    )
    state_df = log.groupBy(*ENTITY_KEY).agg(
        *named_columns(
            top=f"max(struct({IS_TOMBSTONE} AS ever_deleted, {state_columns}))"
        )
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Spark 4.1 cannot cache a micro-batch that retains the aggregation's sort order; coalesce drops the ordering.
        with computed_once(batch_df.coalesce(shuffle_partitions(batch_df))) as (
            cached_df,
            _,
        ):
            batch_handler(cached_df, batch_number)

    return start(
        state_df.select(*ENTITY_KEY, "top.*"),
        checkpoint,
        process_batch,
        every,
        "update",
    )


def latest_state_table(lake: Lake) -> UpsertTable:
    return lake.live_table(
        "subscriptions", _KEY_FIELDS | VERSION_FIELDS | SUBSCRIPTION_FIELDS, ENTITY_KEY
    )


def stream_latest_state(
    lake: Lake, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the current state of a streaming subscription log in ``latest_state_table``."""
    table = latest_state_table(lake)

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        table.upsert(batch_df, batch_number, remove_where="ever_deleted")

    return _start_subscription_state_stream(
        log, list(table.columns), lake.checkpoint("latest_state"), upsert_batch, every
    )


def live_arr_table(lake: Lake) -> UpsertTable:
    key_fields = fields("plan_id string, entity string") | dict.fromkeys(
        _OUTLIER_COLUMNS.values(), "double"
    )
    return lake.live_table("arr", key_fields | _ARR_MEASURES, list(key_fields))


def read_live_arr(lake: Lake) -> DataFrame:
    """Return the running totals per site and plan, with amounts in EUR cents."""
    sums = {name: f"sum({name})" for name in _ARR_MEASURES}
    sums |= {
        name: f"double(sum({name})) + {total(f'{outlier_column} * subscriptions')}"
        for name, outlier_column in _OUTLIER_COLUMNS.items()
    }
    return (
        live_arr_table(lake)
        .read()
        .groupBy("entity", "plan_id")
        .agg(*named_columns(**sums))
    )


def stream_live_arr(
    lake: Lake, log: DataFrame, lookups: History, every: str | None = None
) -> StreamingQuery:
    """Maintain the count and ARR of live subscriptions per site and plan in ``live_arr_table``.

    Each id's contribution is stored so that an update can retract the old value and add the new one. Addons, coupons
    and exchange rates come from ``lookups``. A subscription is priced when one of its rows arrives and is not
    repriced when the lookups change.
    """
    totals = live_arr_table(lake)
    contributions = lake.live_table(
        "arr_contributions", _KEY_FIELDS | totals.columns, ENTITY_KEY, bucket_by=["id"]
    )
    rates_df = stage(current_fx_rates(lookups["fx_rates"]))

    def update_totals(batch_df: DataFrame, batch_number: int) -> None:
        prefilter = KeyFilter(
            batch_df.select(*VERSION_KEY).withColumnRenamed("id", "subscription_id")
        ).at_least
        priced_df = price_versions(
            batch_df, prefilter(lookups["addons"]), prefilter(lookups["coupons"])
        )
        arr_df = with_columns(
            convert_to_eur(priced_df, rates_df),
            subscriptions="1",
            unrated="if(rate IS NULL, 1, 0)",
        )
        for name, outlier_column in _OUTLIER_COLUMNS.items():
            is_in_range = f"abs({name}) < {_OUTLIER_THRESHOLD}"
            arr_df = with_columns(
                arr_df,
                **{
                    name: f"if({is_in_range}, {name}, NULL)",
                    outlier_column: f"if({is_in_range}, NULL, {name})",
                },
            )
        contributions.upsert(
            arr_df,
            batch_number,
            remove_where=f"ever_deleted OR ({IS_LIVE}) IS NOT TRUE",
        )

        previous_df = contributions.read(
            batch_number - 1, matching=batch_df.select(*ENTITY_KEY)
        )
        retractions_df = with_columns(
            previous_df, **{name: f"-{name}" for name in _ARR_MEASURES}
        )
        input_dfs = [
            totals.read(batch_number - 1),
            retractions_df,
            contributions.written_in(batch_number),
        ]
        grouped = union_all(df.select(*totals.columns) for df in input_dfs).groupBy(
            *totals.key
        )
        sums = named_columns(**{name: total(name) for name in _ARR_MEASURES})
        totals.upsert(
            grouped.agg(*sums), batch_number, remove_where="subscriptions = 0"
        )

    columns = ["status", "plan_id", "currency_code", *PRICE_INPUTS]
    return _start_subscription_state_stream(
        log, columns, lake.checkpoint("live_arr"), update_totals, every
    )


def churn_watchlist_table(lake: Lake) -> UpsertTable:
    columns = "entity string, customer_id string, cancelled bigint, non_renewing bigint, last_change_utc timestamp_ntz"
    return lake.live_table("churn_watchlist", fields(columns), CUSTOMER_KEY)


def stream_churn_watchlist(
    lake: Lake, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``churn_watchlist_table``, which lists customers with an ending subscription and no continuing one.

    Each micro-batch re-evaluates both the current and the previous owners of its subscriptions. To support these
    lookups, subscription ownership is bucketed by id and subscription state is bucketed by customer.
    """
    watchlist = churn_watchlist_table(lake)
    owner_fields = _KEY_FIELDS | fields("customer_id string")
    columns = owner_fields | fields("status string, updated_at_utc timestamp_ntz")
    owners = lake.live_table(
        "subscription_owners", owner_fields, ENTITY_KEY, bucket_by=["id"]
    )
    holdings = lake.live_table(
        "customer_holdings",
        columns,
        [*ENTITY_KEY, "customer_id"],
        bucket_by=["customer_id"],
    )

    def update_watchlist(batch_df: DataFrame, batch_number: int) -> None:
        previous_df = owners.read(
            batch_number - 1, matching=batch_df.select(*ENTITY_KEY)
        )
        current_df = with_columns(batch_df, is_gone="ever_deleted")
        combined_df = current_df.unionByName(
            with_columns(previous_df, is_gone="true"), allowMissingColumns=True
        ).dropna(subset="customer_id")
        with computed_once(
            latest_per_key(combined_df, holdings.key, ["NOT is_gone"])
        ) as (changes_df, _):
            owners.upsert(batch_df, batch_number, remove_where="ever_deleted")
            holdings.upsert(changes_df, batch_number, remove_where="is_gone")
            affected_customers_df = changes_df.select(*CUSTOMER_KEY).distinct()
            customer_stats_df = (
                holdings.read_at_least(batch_number, affected_customers_df)
                .groupBy(*CUSTOMER_KEY)
                .agg(*named_columns(**_WATCHLIST_AGGREGATES))
            )
            not_at_risk = (
                "(cancelled + non_renewing > 0 AND continuing = 0) IS NOT TRUE"
            )
            watchlist.upsert(
                affected_customers_df.join(
                    customer_stats_df, list(CUSTOMER_KEY), "left"
                ),
                batch_number,
                remove_where=not_at_risk,
            )

    return _start_subscription_state_stream(
        log, list(columns), lake.checkpoint("churn_watchlist"), update_watchlist, every
    )
