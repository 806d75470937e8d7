"""Normalise accepted records into a flat parent table and one child table per nested field.

Keys and nested values are selected from the same row, so a child can never get another record's key and no
shuffle is required.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from tallylake.functions.json_values import (
    UTC,
    cast_integer,
    epoch_to_local_time,
    untyped_struct,
)
from tallylake.functions.sql import Sql, with_columns, named_columns
from tallylake.operators.coupons import with_edition
from tallylake.operators.records import conform_to_schema
from tallylake.operators.skew import lookup_join
from tallylake.schema import (
    ADDON_FIELDS,
    ADDRESS_FIELDS,
    BALANCE_FIELDS,
    CONTACT_FIELDS,
    COUPON_FIELDS,
    DUES_FIELDS,
    FEE_FIELDS,
    TERM_FIELDS,
    VERSION_FIELDS,
    RecordLayout,
    fields,
)

Shape = Literal["list", "object", "list_or_object"]

_FEE_FIELDS = {"pending": "event_based_addons", "charged": "charged_event_based_addons"}
_CATALOG_RENAMES = {
    "name": "coupon_name",
    "created_at": "coupon_created_at",
    "updated_at": "coupon_updated_at",
}


def extract_nested(
    df: DataFrame,
    nested: Sql,
    columns: Mapping[str, str],
    parent_keys: Mapping[str, Sql],
    shape: Shape = "list_or_object",
    timezone: Sql = UTC,
) -> DataFrame:
    """Build a child table with one row per JSON object in the variant ``nested``.

    ``parent_keys`` maps the child's key columns to the parent's. ``columns`` lists the fields to read; timestamps
    are converted from epochs to local time in ``timezone``. Values that do not match ``shape`` produce no rows. List
    elements get their original index as ``position``; non-object elements are skipped without renumbering the rest.
    """
    element_type = untyped_struct(columns)
    as_object = f"try_cast({nested} AS {element_type})"
    as_list = f"try_cast({nested} AS array<{element_type}>)"
    elements = {
        "list": as_list,
        "object": f"array({as_object})",
        "list_or_object": f"coalesce({as_list}, array({as_object}))",
    }[shape]
    keys = [f"{source} AS `{name}`" for name, source in parent_keys.items()]
    exploded = df.selectExpr(
        *keys, f"{timezone} AS zone", f"posexplode({elements}) AS (position, element)"
    )
    passthrough = [*parent_keys] if shape == "object" else [*parent_keys, "position"]
    return conform_to_schema(
        exploded.filter("element IS NOT NULL"),
        "element",
        columns,
        passthrough,
        UTC if timezone == UTC else "zone",
    )


def _version_keys(id_column: str) -> dict[str, Sql]:
    version_columns = {name: name for name in VERSION_FIELDS}
    return {
        "line_id": "line_id",
        "entity": "entity",
        id_column: "id",
        **version_columns,
        "loaded_at": "landed_at",
    }


def _extract_child_table(
    records: DataFrame,
    field: str,
    columns: Mapping[str, str],
    id_column: str,
    shape: Shape,
    **extra_keys: Sql,
) -> DataFrame:
    keys = _version_keys(id_column) | extra_keys
    return extract_nested(records, f"record.{field}", columns, keys, shape, "timezone")


def explode_addons(records: DataFrame) -> DataFrame:
    return _extract_child_table(
        records, "addons", ADDON_FIELDS, "subscription_id", "list"
    )


def flatten_contract_term(records: DataFrame) -> DataFrame:
    return _extract_child_table(
        records, "contract_term", TERM_FIELDS, "subscription_id", "object"
    )


def union_one_off_fees(records: DataFrame) -> DataFrame:
    """Combine pending and charged event-based addons into one table, with ``fee_kind`` as the discriminator."""
    stack_args = ", ".join(
        f"'{kind}', record.{field}" for kind, field in _FEE_FIELDS.items()
    )
    stacked = records.selectExpr(
        "*", f"stack({len(_FEE_FIELDS)}, {stack_args}) AS (fee_kind, fees)"
    )
    keys = _version_keys("subscription_id") | {"fee_kind": "fee_kind"}
    return extract_nested(stacked, "fees", FEE_FIELDS, keys, "list", "timezone")


def join_coupon_catalog(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join applied coupons to their terms in the site's catalog. Unmatched coupons get null terms.

    If ``catalog`` is versioned, each coupon uses the edition in effect when its record was loaded. Catalog rows
    without a ``run_id`` are the fallback for sites that have no edition.
    """
    applied_fields = fields("coupon_id string, apply_till timestamp_ntz")
    applied = _extract_child_table(
        records,
        "coupons",
        applied_fields,
        "subscription_id",
        "list",
        timezone="timezone",
    )
    terms = with_columns(
        catalog.distinct(), plan_ids="to_json(plan_ids)", addon_ids="to_json(addon_ids)"
    )
    join_key = ["id", "entity"]
    if "run_id" in catalog.columns:
        applied = with_edition(applied, catalog.filter("run_id IS NOT NULL"))
        applied, terms = (
            with_columns(df, run_id="coalesce(string(run_id), '')")
            for df in (applied, terms)
        )
        join_key.append("run_id")
    coupons = lookup_join(
        applied.withColumnRenamed("coupon_id", "id"),
        terms.withColumnsRenamed(_CATALOG_RENAMES),
        join_key,
    )
    epoch_columns = (
        "coupon_created_at",
        "coupon_updated_at",
        "valid_till",
        "archived_at",
    )
    coupons = with_columns(
        coupons,
        **{name: epoch_to_local_time(name, "timezone") for name in epoch_columns},
    )
    return coupons.select(*_version_keys("subscription_id"), "position", *COUPON_FIELDS)


def flatten_shipping_address(records: DataFrame) -> DataFrame:
    return _extract_child_table(
        records, "shipping_address", ADDRESS_FIELDS, "subscription_id", "object"
    )


def flatten_dues(records: DataFrame) -> DataFrame:
    """Return the outstanding amount for each version with a non-null ``total_dues``."""
    return _project_flat_table(records, DUES_FIELDS, "subscription_id").filter(
        "total_dues IS NOT NULL"
    )


def flatten_billing_address(records: DataFrame) -> DataFrame:
    return _extract_child_table(
        records, "billing_address", ADDRESS_FIELDS, "customer_id", "object"
    )


def explode_contacts(records: DataFrame) -> DataFrame:
    return _extract_child_table(
        records, "contacts", CONTACT_FIELDS, "customer_id", "list"
    )


def explode_balances(records: DataFrame) -> DataFrame:
    return _extract_child_table(
        records, "balances", BALANCE_FIELDS, "customer_id", "list"
    )


def explode_custom_fields(records: DataFrame, id_column: str) -> DataFrame:
    """Return one row per field not declared in the layout. Values remain strings to tolerate type changes."""
    return records.select(
        *named_columns(**_version_keys(id_column)), inline("undeclared")
    )


def _project_flat_table(
    records: DataFrame,
    columns: Mapping[str, str],
    id_column: str,
    passthrough: Sequence[Sql] = (),
) -> DataFrame:
    keys = [f"{source} AS {name}" for name, source in _version_keys(id_column).items()]
    return conform_to_schema(
        records, "record", columns, [*keys, *passthrough], "timezone"
    )


def project_subscriptions(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Build flat subscription rows, aggregating addon totals from each record's array to avoid a join."""
    addons_expr = "array_compact(try_cast(record.addons AS array<struct<quantity string, amount string>>)) AS _addons"
    addon_totals = {
        f"addons_{field}": "if(size(_addons) > 0, aggregate(_addons, 0L, "
        f"(sum, addon) -> try_add(sum, coalesce({cast_integer(f'addon.{field}')}, 0))), NULL)"
        for field in ("quantity", "amount")
    }
    return with_columns(
        _project_flat_table(records, layout.stored, "id", [addons_expr]), **addon_totals
    ).drop("_addons")


def project_customers(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Build flat customer rows. ``company`` falls back to ``name``, which some records use instead."""
    customers = _project_flat_table(
        records, layout.stored, "id", ["record.name AS _name"]
    )
    return with_columns(customers, company="coalesce(company, _name)").drop("_name")


_PARENT_BUILDERS = {
    "subscriptions": project_subscriptions,
    "customers": project_customers,
}
_CHILD_BUILDERS = {
    "addons": explode_addons,
    "contract_term": flatten_contract_term,
    "one_off_fees": union_one_off_fees,
    "shipping_address": flatten_shipping_address,
    "dues": flatten_dues,
    "billing_address": flatten_billing_address,
    "contacts": explode_contacts,
    "balances": explode_balances,
    "subscription_custom_fields": partial(
        explode_custom_fields, id_column="subscription_id"
    ),
    "customer_custom_fields": partial(explode_custom_fields, id_column="customer_id"),
}


def build_raw_table(
    table: str,
    records: DataFrame,
    layout: RecordLayout,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Build the rows of one raw table from accepted records. Only ``coupons`` requires the catalog."""
    if table in _PARENT_BUILDERS:
        return _PARENT_BUILDERS[table](records, layout)
    if table != "coupons":
        return _CHILD_BUILDERS[table](records)
    if catalog is None:
        raise ValueError(
            "subscriptions cannot be normalised without the coupon catalog"
        )
    return join_coupon_catalog(records, catalog)
