"""Streaming tables derived from all subscription versions: the priced history and the daily change counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallylake.functions.sql import with_columns, named_columns, total
from tallylake.operators.history import latest_per_key
from tallylake.operators.pricing import PRICE_FIELDS, price_versions
from tallylake.operators.skew import KeyFilter
from tallylake.plans.running import computed_once
from tallylake.schema import VERSION_KEY, VERSION_ORDER, fields
from tallylake.sources.batches import CompactingLog, ProcessedKeyStore
from tallylake.sources.lake import Lake
from tallylake.sources.upserts import UpsertTable
from tallylake.streaming.running import start

_VERSION_KEY_FIELDS = fields(
    "updated_at_utc timestamp_ntz, version_seq bigint, subscription_id string, entity string"
)
# Columns that pricing requires from each log, in addition to the version key.
_PRICE_INPUT_SCHEMAS = {
    "subscriptions": fields("""
        loaded_at timestamp_ntz, currency_code string, plan_amount bigint, billing_period int,
        billing_period_unit string
    """),
    "addons": fields("id string, quantity bigint, unit_price bigint, amount bigint"),
    "coupons": fields("""
        id string, status string, discount_type string, apply_on string, discount_percentage double,
        discount_amount bigint
    """),
}
_EPOCH_DAY_SQL = "unix_date(cast(updated_at_utc AS date))"
_DAYS_PER_PARTITION = 32
_COUNT_COLUMNS = ("versions", "subscriptions", "deletions")


def priced_history_table(lake: Lake) -> UpsertTable:
    columns = fields(
        "entity string, id string, updated_at_utc timestamp_ntz, version_seq bigint, currency_code string"
    )
    return lake.live_table("priced_history", columns | PRICE_FIELDS, VERSION_KEY)


def _price_affected_versions(
    affected_keys_df: DataFrame, inputs_df: DataFrame
) -> DataFrame:
    logs = {
        log: inputs_df.filter(f"log = '{log}'").select(*_VERSION_KEY_FIELDS, *schema)
        for log, schema in _PRICE_INPUT_SCHEMAS.items()
    }
    deduplicated_df = latest_per_key(
        logs["subscriptions"], list(_VERSION_KEY_FIELDS), ["loaded_at"]
    )
    versions_df = deduplicated_df.join(
        affected_keys_df, list(_VERSION_KEY_FIELDS)
    ).withColumnRenamed("subscription_id", "id")
    return price_versions(versions_df, logs["addons"], logs["coupons"])


def stream_priced_history(
    lake: Lake,
    subscriptions: DataFrame,
    addons: DataFrame,
    coupons: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``priced_history_table`` from separate streams of subscription versions, addons and coupons.

    All input rows are stored, and every version affected by a micro-batch is repriced from all of its stored inputs.
    An addon or coupon row is therefore included whether it arrives before its version or long after.

    Inputs are partitioned by period and sorted by their version's day. A batch reads only the partitions for its
    affected days and skips other days within those files. Daily partitions would create too many files in a backfill.
    """
    table = priced_history_table(lake)
    columns = _VERSION_KEY_FIELDS | {
        name: data_type
        for schema in _PRICE_INPUT_SCHEMAS.values()
        for name, data_type in schema.items()
    }
    columns |= fields("log string, day int, period int")
    input_log = CompactingLog(
        lake.spark, f"{lake.root}/state/price_inputs", columns, partition_by=["period"]
    )

    def reprice_batch(batch_df: DataFrame, batch_number: int) -> None:
        if table.is_replay(batch_number):
            return
        dated_df = with_columns(
            batch_df,
            day=_EPOCH_DAY_SQL,
            period=f"floor({_EPOCH_DAY_SQL} / {_DAYS_PER_PARTITION})",
        )
        input_log.append(dated_df, range(1, batch_number), batch_number)
        with computed_once(batch_df.select(*_VERSION_KEY_FIELDS).distinct()) as (
            affected_keys_df,
            _,
        ):
            days = [
                row[0]
                for row in affected_keys_df.selectExpr(_EPOCH_DAY_SQL)
                .distinct()
                .collect()
            ]
            stored_df = input_log.read_all(
                range(1, batch_number + 1), {day // _DAYS_PER_PARTITION for day in days}
            )
            with computed_once(
                KeyFilter(affected_keys_df).at_least(
                    stored_df.filter(stored_df.day.isin(days))
                )
            ) as (inputs_df, _):
                table.upsert(
                    _price_affected_versions(affected_keys_df, inputs_df), batch_number
                )

    def tag_source(stream_df: DataFrame, log: str) -> DataFrame:
        return with_columns(
            stream_df.select(*_VERSION_KEY_FIELDS, *_PRICE_INPUT_SCHEMAS[log]),
            log=f"'{log}'",
        )

    combined_df = (
        tag_source(
            subscriptions.withColumnRenamed("id", "subscription_id"), "subscriptions"
        )
        .unionByName(tag_source(addons, "addons"), allowMissingColumns=True)
        .unionByName(tag_source(coupons, "coupons"), allowMissingColumns=True)
    )
    return start(combined_df, lake.checkpoint("priced_history"), reprice_batch, every)


def daily_changes_table(lake: Lake) -> UpsertTable:
    columns = fields("entity string, day date") | dict.fromkeys(
        _COUNT_COLUMNS, "bigint"
    )
    return lake.live_table("daily_changes", columns, ["day", "entity"])


def stream_daily_changes(
    lake: Lake, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain exact counts of versions, changed subscriptions and deletions per site and UTC day.

    Each row produces up to three deduplication keys, one per count. Only new keys increment their day's counts.
    """
    table = daily_changes_table(lake)
    commit_log = lake.ledger("daily_changes")
    processed_keys = ProcessedKeyStore(
        commit_log, "marks", fields("day date, counts_as string") | _VERSION_KEY_FIELDS
    )
    version_columns = ", ".join(VERSION_ORDER)
    dedup_keys_sql = f"""stack(3,
        'versions', {version_columns},
        'subscriptions', cast(day AS timestamp_ntz), 0L,
        if(deleted, 'deletions', NULL), {version_columns}) AS (counts_as, {version_columns})"""

    def update_counts(batch_df: DataFrame, batch_number: int) -> None:
        if commit_log.is_replay(batch_number):
            return
        dated_df = with_columns(batch_df, day="cast(updated_at_utc AS date)")
        keys_df = dated_df.selectExpr(
            "day", "entity", "id AS subscription_id", dedup_keys_sql
        ).filter("counts_as IS NOT NULL")
        with computed_once(keys_df.distinct()) as (distinct_keys_df, _):
            new_keys_df = processed_keys.remember(
                processed_keys.unseen(distinct_keys_df), batch_number
            )
        increments_df = new_keys_df.groupBy(*table.key).agg(
            *named_columns(
                **{name: f"count_if(counts_as = '{name}')" for name in _COUNT_COLUMNS}
            )
        )
        combined_df = increments_df.unionByName(
            table.read(batch_number - 1, matching=increments_df.select(*table.key))
        )
        table.upsert(
            combined_df.groupBy(*table.key).agg(
                *named_columns(**{name: total(name) for name in _COUNT_COLUMNS})
            ),
            batch_number,
        )
        commit_log.commit(batch_number)

    return start(
        log.select(*VERSION_KEY, "deleted"),
        lake.checkpoint("daily_changes"),
        update_counts,
        every,
    )
