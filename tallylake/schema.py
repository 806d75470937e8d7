"""The billing data model: keys, record layouts and the raw tables that records are normalized into."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

Fields = dict[str, str]


def fields(ddl: str) -> Fields:
    """Parse a DDL string such as ``"id string, amount bigint"`` into a mapping of column name to Spark SQL type."""
    return dict(column.split() for column in ddl.split(","))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string for Spark readers and casts."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


# An id is unique only within its billing site (entity). Keys list their most selective column first, because
# Spark's sorts compare a prefix of the first column before comparing the rest of the row.
ENTITY_KEY = ("id", "entity")
CUSTOMER_KEY = ("customer_id", "entity")
VERSION_ORDER = ("updated_at_utc", "version_seq")
VERSION_KEY = (*VERSION_ORDER, *ENTITY_KEY)

LANDED_ENDPOINTS = ("subscriptions", "customers", "invoices")

VERSION_FIELDS = fields(
    "updated_at timestamp_ntz, updated_at_utc timestamp_ntz, version_seq bigint"
)
LOAD_FIELDS = fields("loaded_at timestamp_ntz, line_id bigint")

SUBSCRIPTION_FIELDS = fields("""
    customer_id string, status string, plan_id string, plan_quantity bigint, plan_unit_price bigint,
    plan_amount bigint, setup_fee bigint, mrr bigint, currency_code string, billing_period int,
    billing_period_unit string, created_at timestamp_ntz, started_at timestamp_ntz, activated_at timestamp_ntz,
    current_term_start timestamp_ntz, current_term_end timestamp_ntz, next_billing_at timestamp_ntz,
    cancelled_at timestamp_ntz, due_since timestamp_ntz, start_date timestamp_ntz, pause_date timestamp_ntz,
    resume_date timestamp_ntz, auto_collection string, cf_account_id string, po_number string,
    invoice_notes string, deleted boolean
""")
CUSTOMER_FIELDS = fields("""
    company string, vat_number string, cf_holding_id string, relationship string, consolidated_invoicing string,
    created_at timestamp_ntz, vat_number_validated_time timestamp_ntz, promotional_credits bigint,
    refundable_credits bigint, excess_payments bigint, unbilled_charges bigint,
    business_customer_without_vat_number boolean, deleted boolean
""")
ADDRESS_FIELDS = fields("""
    first_name string, last_name string, email string, company string, phone string, line1 string, line2 string,
    line3 string, city string, state string, state_code string, zip string, country string,
    validation_status string, object string
""")
ADDON_FIELDS = fields(
    "id string, object string, quantity bigint, unit_price bigint, amount bigint"
)
ADDON_DEDUP_COLUMNS = ("id", "quantity", "unit_price", "amount")
TERM_FIELDS = fields("""
    id string, status string, billing_cycle string, action_at_term_end string, object string,
    contract_start timestamp_ntz, contract_end timestamp_ntz, created_at timestamp_ntz
""")
FEE_FIELDS = fields(
    "id string, on_event string, quantity bigint, unit_price bigint, last_charged_at timestamp_ntz"
)
DUES_FIELDS = fields("total_dues bigint")
COUPON_FIELDS = fields("""
    id string, apply_till timestamp_ntz, coupon_name string, invoice_name string, status string,
    discount_type string, discount_percentage double, discount_amount bigint, currency_code string,
    duration_type string, apply_on string, apply_discount_on string, plan_constraint string,
    addon_constraint string, plan_ids string, addon_ids string, coupon_created_at timestamp_ntz,
    coupon_updated_at timestamp_ntz, valid_till timestamp_ntz, archived_at timestamp_ntz
""")
COUPON_DEDUP_COLUMNS = (
    "id",
    "apply_till",
    "coupon_name",
    "status",
    "discount_type",
    "apply_on",
    "discount_percentage",
    "discount_amount",
    "currency_code",
    "duration_type",
)
CONTACT_FIELDS = fields(
    "id string, first_name string, last_name string, email string, phone string, object string"
)
BALANCE_FIELDS = fields("""
    currency_code string, balance_currency_code string, object string, promotional_credits bigint,
    refundable_credits bigint, excess_payments bigint, unbilled_charges bigint
""")
CATALOG_FIELDS = fields("""
    entity string, id string, name string, invoice_name string, discount_type string, discount_percentage double,
    discount_amount bigint, currency_code string, duration_type string, status string, apply_on string,
    apply_discount_on string, plan_constraint string, addon_constraint string, plan_ids array<string>,
    addon_ids array<string>, created_at bigint, updated_at bigint, valid_till bigint, archived_at bigint
""")
CATALOG_SNAPSHOT_FIELDS = (
    fields("entity string, id string, run_id bigint, catalog_at timestamp_ntz")
    | CATALOG_FIELDS
)
CUSTOM_FIELD_SCHEMA = fields("field string, json_type string, value string")
INVOICE_FIELDS = fields("""
    subscription_id string, customer_id string, status string, date timestamp_ntz, currency_code string, total bigint,
    amount_due bigint, deleted boolean
""")
RATE_FIELDS = fields(
    "payload_id bigint, currency_code string, date date, base string, rate double"
)
CURSOR_FIELDS = fields("entity string, endpoint string, last_updated bigint")


@dataclass(frozen=True)
class RecordLayout:
    """The fields parsed from one endpoint's JSON records, in addition to id, update time and version number.

    ``stored`` fields become columns of the parent table. ``split_off`` fields feed child tables or derived
    columns; those of type ``variant`` are nested arrays and objects. ``ignored`` fields are known but dropped.
    Any other field is stored, untyped, in a child table of custom fields.
    """

    endpoint: str
    stored: Fields
    split_off: Fields
    ignored: tuple[str, ...] = ()

    def with_fields(self, custom_fields: Mapping[str, str]) -> RecordLayout:
        return replace(self, stored={**self.stored, **custom_fields})

    def without_parent_columns(self) -> RecordLayout:
        """Return a layout for reading only validation results or child tables, so the parser skips parent columns."""
        return replace(self, stored={}, ignored=(*self.ignored, *self.stored))


SUBSCRIPTION_LAYOUT = RecordLayout(
    "subscriptions",
    stored=SUBSCRIPTION_FIELDS
    | fields(
        "base_currency_code string, created_from_ip string, cf_account_name string, coupon string, object string"
    ),
    split_off=fields("""
        addons variant, contract_term variant, event_based_addons variant, charged_event_based_addons variant,
        coupons variant, shipping_address variant, total_dues bigint
    """),
    ignored=("override_relationship",),
)
CUSTOMER_LAYOUT = RecordLayout(
    "customers",
    stored=CUSTOMER_FIELDS
    | fields(
        "use_default_hierarchy_settings string, parent_account_access string, child_account_access string"
    ),
    split_off=fields(
        "billing_address variant, contacts variant, balances variant, name string"
    ),
)
LAYOUTS = {layout.endpoint: layout for layout in (SUBSCRIPTION_LAYOUT, CUSTOMER_LAYOUT)}


@dataclass(frozen=True)
class RawTable:
    """An append-only log with one row per download of a version, or of a line item within a version.

    ``id_column`` identifies the row's subscription or customer. In a child table, the version and ``identity``
    columns form the deduplication key. If ``superseded_per`` is set, a later download replaces earlier line items
    that match on those columns. An ``optional`` table is stored only in lakes that enable it.
    """

    name: str
    own_fields: Fields
    id_column: str = "id"
    parent: str | None = None
    identity: tuple[str, ...] = ()
    superseded_per: tuple[str, ...] = ()
    optional: bool = False

    @property
    def columns(self) -> Fields:
        return {
            "entity": "string",
            self.id_column: "string",
            **VERSION_FIELDS,
            **LOAD_FIELDS,
            **self.own_fields,
        }


_POSITION_FIELDS = fields("position int")
_FEE_LINE_FIELDS = fields("fee_kind string, position int") | FEE_FIELDS
_SUBSCRIPTION_CHILD_KWARGS = {"id_column": "subscription_id", "parent": "subscriptions"}
_CUSTOMER_CHILD_KWARGS = {"id_column": "customer_id", "parent": "customers"}

RAW_TABLES = {
    table.name: table
    for table in (
        RawTable(
            "subscriptions",
            SUBSCRIPTION_LAYOUT.stored
            | fields("addons_quantity bigint, addons_amount bigint"),
        ),
        RawTable(
            "addons",
            _POSITION_FIELDS | ADDON_FIELDS,
            identity=ADDON_DEDUP_COLUMNS,
            **_SUBSCRIPTION_CHILD_KWARGS,
        ),
        RawTable("contract_term", TERM_FIELDS, **_SUBSCRIPTION_CHILD_KWARGS),
        RawTable(
            "one_off_fees",
            _FEE_LINE_FIELDS,
            identity=("fee_kind", *FEE_FIELDS),
            **_SUBSCRIPTION_CHILD_KWARGS,
        ),
        RawTable(
            "coupons",
            _POSITION_FIELDS | COUPON_FIELDS,
            identity=COUPON_DEDUP_COLUMNS,
            superseded_per=("id",),
            **_SUBSCRIPTION_CHILD_KWARGS,
        ),
        RawTable(
            "subscription_custom_fields",
            CUSTOM_FIELD_SCHEMA,
            identity=("field",),
            **_SUBSCRIPTION_CHILD_KWARGS,
        ),
        RawTable(
            "shipping_address",
            ADDRESS_FIELDS,
            optional=True,
            **_SUBSCRIPTION_CHILD_KWARGS,
        ),
        RawTable("dues", DUES_FIELDS, optional=True, **_SUBSCRIPTION_CHILD_KWARGS),
        RawTable("customers", CUSTOMER_LAYOUT.stored),
        RawTable("billing_address", ADDRESS_FIELDS, **_CUSTOMER_CHILD_KWARGS),
        RawTable(
            "contacts",
            _POSITION_FIELDS | CONTACT_FIELDS,
            identity=tuple(CONTACT_FIELDS),
            **_CUSTOMER_CHILD_KWARGS,
        ),
        RawTable(
            "balances",
            _POSITION_FIELDS | BALANCE_FIELDS,
            identity=tuple(BALANCE_FIELDS),
            **_CUSTOMER_CHILD_KWARGS,
        ),
        RawTable(
            "customer_custom_fields",
            CUSTOM_FIELD_SCHEMA,
            identity=("field",),
            **_CUSTOMER_CHILD_KWARGS,
        ),
    )
}
CUSTOM_FIELD_TABLES = {
    table.parent: name
    for name, table in RAW_TABLES.items()
    if table.own_fields is CUSTOM_FIELD_SCHEMA
}
