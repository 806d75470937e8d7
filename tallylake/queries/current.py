"""Current-state tables and maintenance of their source logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.json_values import normalize_boolean
from tallylake.functions.sql import with_columns, named_columns, union_all
from tallylake.operators import history as logs
from tallylake.operators.nested import project_subscriptions, build_raw_table
from tallylake.operators.records import IS_ACCEPTED, scan_landing_jsonl
from tallylake.plans import maintenance
from tallylake.plans.latest import (
    merge_subscriptions,
    merged_subscriptions,
    overwrite_latest,
    rebuild_latest_tables,
)
from tallylake.plans.running import computed_once, run_concurrently
from tallylake.queries.inputs import load_current_prices_eur, open_history, scan_lines
from tallylake.schema import (
    ENTITY_KEY,
    LAYOUTS,
    RAW_TABLES,
    SUBSCRIPTION_LAYOUT,
    VERSION_KEY,
    VERSION_ORDER,
)
from tallylake.sources.folder import LOG_TABLES, read_history, read_table
from tallylake.sources.lake import Lake


def _build_latest_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return overwrite_latest(Lake.temporary(spark), open_history(spark, data_dir), name)


def latest_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every subscription that was never deleted."""
    return _build_latest_table(spark, data_dir, "subscriptions")


def latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every customer that was never deleted."""
    return _build_latest_table(spark, data_dir, "customers")


def latest_addons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addon line items of each subscription's current version."""
    return _build_latest_table(spark, data_dir, "addons")


def latest_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coupons on each subscription's current version, with the most recently downloaded terms."""
    return _build_latest_table(spark, data_dir, "coupons")


def latest_billing_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing address of each customer's current version."""
    return _build_latest_table(spark, data_dir, "billing_address")


def _build_latest_from_landing(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Build the latest table from landing records, for a child table that has no log in ``data_dir``.

    The current version is determined from the union of the parent log and the landing records.
    """
    lake = Lake.temporary(spark)
    endpoint = RAW_TABLES[name].parent
    log_df = read_history(spark, data_dir)[endpoint].select(*VERSION_KEY, "deleted")
    with computed_once(scan_lines(spark, data_dir, endpoint).filter(IS_ACCEPTED)) as (
        accepted_df,
        _,
    ):
        landing_df = accepted_df.select(
            *VERSION_KEY, *named_columns(deleted=normalize_boolean("record.deleted"))
        )
        history = {
            endpoint: log_df.unionByName(landing_df),
            name: build_raw_table(name, accepted_df, LAYOUTS[endpoint]),
        }
        return overwrite_latest(lake, history, name)


def latest_contract_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract term of each current subscription version present in the landing data."""
    return _build_latest_from_landing(spark, data_dir, "contract_term")


def latest_one_off_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending and charged fees of each current subscription version present in the landing data."""
    return _build_latest_from_landing(spark, data_dir, "one_off_fees")


def latest_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts of each current customer version present in the landing data."""
    return _build_latest_from_landing(spark, data_dir, "contacts")


def latest_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency balances of each current customer version present in the landing data."""
    return _build_latest_from_landing(spark, data_dir, "balances")


def latest_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rates for the most recent date."""
    return _build_latest_table(spark, data_dir, "fx_rates")


def latest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish every latest table, and return each one's row count, key count and last update time."""
    lake = Lake.temporary(spark)
    history = read_history(spark, data_dir)
    rebuild_latest_tables(lake, history)

    def summarize_table(name: str) -> DataFrame:
        if name in RAW_TABLES:
            key_expr = f"{RAW_TABLES[name].id_column}, entity"
            timestamp_expr = "updated_at_utc"
        else:
            key_expr = "currency_code"
            timestamp_expr = "cast(date AS timestamp_ntz)"
        agg_exprs = named_columns(
            row_count="count(*)",
            key_count=f"count(DISTINCT {key_expr})",
            newest=f"max({timestamp_expr})",
        )
        return lake.published(f"latest_{name}").select(
            *named_columns(table_name=f"'latest_{name}'"), *agg_exprs
        )

    return union_all(map(summarize_table, history))


def latest_subscriptions_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current subscriptions priced in EUR cents at the latest rates, for dashboards between monthly closes."""
    return load_current_prices_eur(open_history(spark, data_dir)).select(
        "entity",
        "id",
        "customer_id",
        "status",
        "plan_id",
        "currency_code",
        "total_mrr",
        "total_mrr_discount",
        "rate",
        "arr_eur",
        "arr_discount_eur",
    )


def merge_latest_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge subscription landing records into the log's current state, and return the change type for each id."""
    lake = Lake.temporary(spark)
    lines_df = read_table(spark, data_dir, "subscription_lines")
    sites_df = read_table(spark, data_dir, "billing_sites")
    accepted_df = scan_landing_jsonl(lines_df, sites_df, SUBSCRIPTION_LAYOUT).filter(
        IS_ACCEPTED
    )
    merge_subscriptions(lake, read_table(spark, data_dir, "subscription_log"))
    before_df = logs.drop_tombstones(merged_subscriptions(lake).read())
    merge_subscriptions(lake, project_subscriptions(accepted_df, SUBSCRIPTION_LAYOUT))
    after_df = logs.drop_tombstones(merged_subscriptions(lake).read())

    change_type_expr = """CASE WHEN was_there IS NULL THEN 'inserted' WHEN updated_at_utc IS NULL THEN 'deleted'
        WHEN line_id IS NULL THEN 'unchanged' ELSE 'updated' END"""
    joined_df = after_df.join(
        with_columns(before_df.select(*ENTITY_KEY), was_there="true"),
        list(ENTITY_KEY),
        "full",
    )
    return joined_df.select(
        "entity",
        "id",
        *named_columns(change=change_type_expr),
        *VERSION_ORDER,
        "customer_id",
        "status",
        "plan_id",
        "plan_amount",
    )


def dedupe_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the subscription, customer and address logs by id and update time, then store and return the rows."""
    lake = Lake.temporary(spark)
    history = read_history(spark, data_dir)

    def dedupe_log(name: str) -> DataFrame:
        deduped_df = logs.dedupe_versions(history[name])
        table = lake.raw_log(f"deduplicated_{name}", dict(deduped_df.dtypes))
        table.rewrite(deduped_df)
        key_columns = named_columns(
            table_name=f"'{LOG_TABLES[name]}'",
            entity="entity",
            id=RAW_TABLES[name].id_column,
        )
        return table.read().select(*key_columns, *VERSION_ORDER, "loaded_at", "copies")

    table_names = ("subscriptions", "customers", "billing_address")
    return union_all(
        run_concurrently(spark, [partial(dedupe_log, name) for name in table_names])
    )


def _map_to_input_table_names(counts: DataFrame) -> DataFrame:
    decode_args = ", ".join(
        f"'{name}', '{input_name}'" for name, input_name in LOG_TABLES.items()
    )
    return with_columns(counts, table_name=f"decode(table_name, {decode_args})")


def compact_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate downloads from the five logs, and return row counts before and after."""
    return _map_to_input_table_names(
        maintenance.compact_raw_logs(
            Lake.temporary(spark), read_history(spark, data_dir)
        )
    )


def purge_deleted_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge subscriptions and customers that were ever deleted from the five logs, and return removal counts."""
    return _map_to_input_table_names(
        maintenance.purge_raw_logs(Lake.temporary(spark), read_history(spark, data_dir))
    )
