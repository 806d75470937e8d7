"""Ingest saved API pages and landing records into the raw tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.json_values import (
    cast_integer,
    epoch_to_local_time,
    with_parsed_json,
)
from tallylake.functions.sql import with_columns, union_all
from tallylake.operators import nested, records
from tallylake.operators.coupons import current_catalog
from tallylake.operators.pages import ALL, YESTERDAY, Since, unwrap_api_pages
from tallylake.plans import daily, landing, rates
from tallylake.plans.coupons import load_coupon_pages
from tallylake.plans.migration import import_folder
from tallylake.plans.normalize import Lookups, normalize_lines
from tallylake.plans.running import computed_once, run_concurrently
from tallylake.queries.inputs import read_lookups, scan_lines
from tallylake.schema import (
    ADDRESS_FIELDS,
    CUSTOM_FIELD_TABLES,
    RAW_TABLES,
    VERSION_FIELDS,
    VERSION_ORDER,
    fields,
)
from tallylake.sources.folder import LINE_TABLES, read_optional_table, read_table
from tallylake.sources.lake import Lake
from tallylake.sources.landing_files import landed_lines
from tallylake.storage import stage

RELOAD_FROM = MappingProxyType(
    {"subscriptions": ALL, "customers": 1639526400, "invoices": YESTERDAY}
)


def _build_incremental_landing(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    landing.set_cursors(lake, read_table(spark, data_dir, "download_cursors"))
    landing.land_changes(lake, read_table(spark, data_dir, "api_pages"))
    return lake


def _read_landed_records(lake: Lake) -> DataFrame:
    return records.parse_record_headers(
        landed_lines(lake), keep=["entity", "endpoint", "load_date"]
    )


def land_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records changed after each stored cursor to the landing zone, and return the landing records."""
    return _read_landed_records(_build_incremental_landing(spark, data_dir))


def land_with_cursor_overrides(
    spark: SparkSession, data_dir: str, since: Mapping[str, Since] = RELOAD_FROM
) -> DataFrame:
    """Reload each endpoint from its cursor override in ``since``, and return the landing records."""
    lake = Lake.temporary(spark)
    landing.land_changes(lake, read_table(spark, data_dir, "api_pages"), since)
    return _read_landed_records(lake)


def advance_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write changed records to the landing zone, and return each cursor's previous and new value."""
    cursors_df = _build_incremental_landing(spark, data_dir).cursors()
    return cursors_df.select(
        "entity", "endpoint", "previous", "last_updated", "records"
    )


def scan_landing_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landing record, quarantine the rejected ones and return the validation results."""
    lake = Lake.temporary(spark)
    columns = ["line_id", "entity", "verdict", "id", *VERSION_FIELDS]

    def validate_endpoint(endpoint: str) -> DataFrame:
        validation_df = stage(
            scan_lines(spark, data_dir, endpoint).select(*columns, "landed_at", "line")
        )
        lake.quarantine[endpoint].write(
            validation_df.filter(f"NOT {records.IS_ACCEPTED}"), 1
        )
        return validation_df.selectExpr(f"'{endpoint}' AS endpoint", *columns)

    return union_all(
        run_concurrently(
            spark, [partial(validate_endpoint, endpoint) for endpoint in LINE_TABLES]
        )
    )


def _read_raw_table(lake: Lake, name: str) -> DataFrame:
    table = RAW_TABLES[name]
    return lake.history[name].select(
        "line_id", "entity", table.id_column, *VERSION_FIELDS, *table.own_fields
    )


def normalize_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise subscription landing records into parent and child tables, and return the subscriptions table."""
    lake = Lake.temporary(spark)
    lines_df = read_table(spark, data_dir, "subscription_lines")
    normalize_lines(lake, "subscriptions", lines_df, read_lookups(spark, data_dir))
    return _read_raw_table(lake, "subscriptions")


def normalize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise customer landing records into parent and child tables, and return the customers table."""
    lake = Lake.temporary(spark)
    lines_df = read_table(spark, data_dir, "customer_lines")
    normalize_lines(
        lake,
        "customers",
        lines_df,
        Lookups(read_table(spark, data_dir, "billing_sites")),
    )
    return _read_raw_table(lake, "customers")


def extract_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise all landing records, and return the fields not declared in the schema, as stored in the raw layer."""
    lake = Lake.temporary(spark)
    lookups = read_lookups(spark, data_dir)

    def normalize_endpoint(endpoint: str) -> DataFrame:
        normalize_lines(
            lake, endpoint, read_table(spark, data_dir, LINE_TABLES[endpoint]), lookups
        )
        table = RAW_TABLES[CUSTOM_FIELD_TABLES[endpoint]]
        key_exprs = (
            f"'{endpoint}' AS endpoint",
            "line_id",
            "entity",
            f"{table.id_column} AS id",
            *VERSION_ORDER,
        )
        return lake.history[table.name].selectExpr(*key_exprs, *table.own_fields)

    return union_all(
        run_concurrently(
            spark, [partial(normalize_endpoint, endpoint) for endpoint in LINE_TABLES]
        )
    )


def coupon_catalog_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's coupon catalog as of its last complete download."""
    lake = Lake.temporary(spark)
    load_coupon_pages(lake, read_table(spark, data_dir, "coupon_pages"))
    return current_catalog(lake.coupon_editions.read())


def _build_child_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    build: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    accepted_df = scan_lines(spark, data_dir, RAW_TABLES[name].parent).filter(
        records.IS_ACCEPTED
    )
    return _append_and_read(Lake.temporary(spark), name, build(accepted_df))


def _append_and_read(lake: Lake, name: str, rows: DataFrame) -> DataFrame:
    lake.raw[name].append(rows, 1)
    return _read_raw_table(lake, name)


def explode_addons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the addons table: one row per addon line item of a subscription version."""
    return _build_child_table(spark, data_dir, "addons", nested.explode_addons)


def flatten_contract_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contract_term table: one row per subscription version that is under contract."""
    return _build_child_table(
        spark, data_dir, "contract_term", nested.flatten_contract_term
    )


def union_one_off_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one_off_fees table: the union of pending and charged fees for each subscription version."""
    return _build_child_table(
        spark, data_dir, "one_off_fees", nested.union_one_off_fees
    )


def join_coupon_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coupons table: each applied coupon joined to its terms in the site's catalog."""
    catalog_df = read_table(spark, data_dir, "coupon_catalog")
    return _build_child_table(
        spark,
        data_dir,
        "coupons",
        partial(nested.join_coupon_catalog, catalog=catalog_df),
    )


def flatten_billing_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the billing_address table: one row per customer version that has an address."""
    return _build_child_table(
        spark, data_dir, "billing_address", nested.flatten_billing_address
    )


def explode_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contacts table: one row per contact of a customer version."""
    return _build_child_table(spark, data_dir, "contacts", nested.explode_contacts)


def explode_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the balances table: one row per currency balance of a customer version."""
    return _build_child_table(spark, data_dir, "balances", nested.explode_balances)


def flatten_shipping_and_dues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shipping addresses and outstanding dues as two optional child tables, and return their full outer join."""
    lake = Lake.temporary(spark, shipping_and_dues=True)
    builders = {
        "shipping_address": nested.flatten_shipping_address,
        "dues": nested.flatten_dues,
    }
    with computed_once(
        scan_lines(spark, data_dir, "subscriptions").filter(records.IS_ACCEPTED)
    ) as (accepted_df, _):
        write_actions = [
            partial(_append_and_read, lake, name, build(accepted_df))
            for name, build in builders.items()
        ]
        addresses_df, dues_df = run_concurrently(spark, write_actions)
    join_keys = ["line_id", "entity", "subscription_id", *VERSION_FIELDS]
    joined_df = with_columns(addresses_df, has_shipping_address="true").join(
        dues_df, join_keys, "full"
    )
    return joined_df.selectExpr(
        *join_keys,
        "has_shipping_address IS TRUE AS has_shipping_address",
        *ADDRESS_FIELDS,
        "total_dues",
    )


def extract_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the line items of all saved invoices into a child table, with the invoice id and UTC timestamps."""
    invoices_df = unwrap_api_pages(
        read_table(spark, data_dir, "api_pages").filter("endpoint = 'invoices'")
    )
    line_items_df = nested.extract_nested(
        with_parsed_json(
            invoices_df, "invoice", "line", "struct<date string, line_items variant>"
        ),
        nested="invoice.line_items",
        columns=fields(
            "entity_type string, entity_id string, quantity bigint, amount bigint"
        ),
        parent_keys={
            "page_id": "page_id",
            "entity": "entity",
            "invoice_id": "id",
            "updated_at": epoch_to_local_time("updated_at"),
            "invoice_date": epoch_to_local_time(cast_integer("invoice.date")),
        },
    ).drop("position")
    table = Lake.temporary(spark).raw_log(
        "invoice_line_items", dict(line_items_df.dtypes)
    )
    table.append(line_items_df, 1)
    return table.read()


def load_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved exchange-rate payloads through the landing zone into the raw rate table."""
    lake = Lake.temporary(spark)
    rates.load_fx_rates(lake, read_table(spark, data_dir, "fx_payloads"))
    return lake.history["fx_rates"]


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the logs, landing data and cursors, run a daily refresh, and return current subscriptions and customers."""
    lake = Lake.temporary(spark)
    import_folder(lake, data_dir)
    api_pages_df = read_table(spark, data_dir, "api_pages")
    fx_payloads_df = read_table(spark, data_dir, "fx_payloads")
    coupon_pages_df = read_optional_table(spark, data_dir, "coupon_pages")
    daily.daily_refresh(
        lake,
        api_pages_df,
        fx_payloads_df,
        read_lookups(spark, data_dir),
        coupon_pages=coupon_pages_df,
    )
    return union_all(
        lake.published(f"latest_{record_type}s").selectExpr(
            f"'{record_type}' AS kind", "entity", "id", *VERSION_ORDER
        )
        for record_type in ("subscription", "customer")
    )
