"""Randomly generated input tables that are heavily weighted towards edge cases.

All data is synthetic, including the deliberately malformed JSON. Values are drawn from small pools so that
ties, duplicates, shared keys, cycles and dangling references occur frequently.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tallylake.schema import ADDRESS_FIELDS, CUSTOMER_LAYOUT, SUBSCRIPTION_LAYOUT
from tests.tables import SITES

_ENTITIES = ["eu", "eu", "eu", "us", "us", "lost", "a/b=c %", "007"]
_SUBSCRIPTIONS = [f"s{i}" for i in range(40)] + ["S1", " s1", "é"] + ["busy"] * 15
_CUSTOMERS = (
    [f"c{i}" for i in range(25)] + ["C1", "\U0001f600", "Ａ"] + ["reseller"] * 10
)
_STATUSES = ["active"] * 4 + [
    "non_renewing",
    "cancelled",
    "cancelled",
    "future",
    "paused",
    "Active",
    "deleted",
    None,
]
_CURRENCIES = ["EUR", "EUR", "USD", "USD", "GBP", "usd", "XXX", None]
_COUPONS = ["A", "B", "a", "é", "unlisted"]
_TEXTS = [
    "plain",
    " padded ",
    "",
    "NA",
    "007",
    "Ünï\ncode",
    '"quoted"',
    "\U0001f600",
    "Ａ",
    None,
]
_MALFORMED_JSON = [
    None,
    "",
    "  ",
    "null",
    "12",
    '"text"',
    '[{"id": "s1", "updated_at": 1}]',
    '{"id": "s1", "updated_at": 16',
    '{"id": "s1", "updated_at": 1} and more',
    '{"id": "s1", "updated_at": 1}}',
    "{'id': 's1', 'updated_at': 1}",
    '{"id": "s1", "updated_at": NaN}',
    '{"id": "s1", "updated_at": 1,}',
    "{}",
]
_EPOCHS = [
    1635640200,
    1635643800,
    1614555000,
    1639526400,
    1639526401,
    1639958400,
    1640000000,
]
_MIXED_TYPE_VALUES = {
    "string": [*_TEXTS, 123, True],
    "bigint": [
        0,
        7,
        -7,
        12.0,
        12.9,
        -12.9,
        "12",
        "12.5",
        "1e3",
        "n/a",
        "",
        True,
        [1],
        10**30,
        None,
    ],
    "int": [1, 12, 3.0, "6", 2**40, None],
    "boolean": [True, False, False, False, 0, 1.0, "FALSE", "0.0", "no", 2, None],
    "timestamp_ntz": [
        *_EPOCHS,
        1614555000.0,
        "1614555000",
        1614555000123,
        -1,
        0,
        "soon",
        {"at": 1},
        None,
    ],
}


class EdgeCaseTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def all(self) -> dict[str, list[dict]]:
        subscriptions = self._log(500, _SUBSCRIPTIONS, self._subscription)
        customers = self._log(220, _CUSTOMERS, self._customer)
        addresses = self._children(350, customers, "customer_id", self._address)
        return {
            "subscription_log": subscriptions,
            "addon_log": self._children(
                500, subscriptions, "subscription_id", self._addon
            ),
            "coupon_log": self._children(
                700, subscriptions, "subscription_id", self._coupon
            ),
            "customer_log": customers,
            "address_log": self._once_per_download(addresses, "customer_id"),
            "subscription_lines": self._lines(260, self._subscription_record),
            "customer_lines": self._lines(160, self._customer_record),
            "api_pages": [self._page(page_id) for page_id in range(260)],
            "fx_payloads": [self._payload(payload_id) for payload_id in range(90)],
            "coupon_catalog": self._catalog(),
            "billing_sites": [*SITES, {"entity": "a/b=c %", "timezone": "UTC"}],
            "download_cursors": [
                {
                    "entity": "eu",
                    "endpoint": "subscriptions",
                    "last_updated": 1635640200,
                },
                {"entity": "eu", "endpoint": "customers", "last_updated": None},
                {"entity": "us", "endpoint": "invoices", "last_updated": -5},
                {"entity": "idle", "endpoint": "refunds", "last_updated": 3},
            ],
            "coupon_pages": [self._coupon_page(page_id) for page_id in range(120)],
        }

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _time(self) -> datetime:
        """Return a random timestamp, often at or near a month boundary or the previous month's close cutoff."""
        year, month = self.pick(
            [(2019, 12), (2021, 6), (2021, 7), (2021, 10), *[None] * 8]
        ) or (
            self.pick([2020, 2021]),
            self.random.randint(1, 12),
        )
        hours = self.pick([0, 0, -1, 6, 240, 241, self.random.randint(0, 700)])
        return datetime(year, month, 1) + timedelta(
            hours=hours, microseconds=self.pick([0, 0, 0, -1, 1])
        )

    def _loaded_after(self, ts: datetime) -> datetime:
        return ts + timedelta(
            hours=self.pick([0, 6, 6, 24, 25, 900, 2000, -3]),
            microseconds=self.pick([0, 0, 1]),
        )

    def _log(self, num_versions: int, ids: list[str], make_fields) -> list[dict]:
        """Generate a change log. Downloads of the same version may differ in any value, even the local-time month."""
        rows = []
        for _ in range(num_versions):
            ts = self._time()
            key = {
                "entity": self.pick(_ENTITIES),
                "id": self.pick(ids),
                "updated_at_utc": ts,
            }
            for _ in range(self.pick([1, 1, 2, 3])):
                local_ts = ts + timedelta(
                    hours=self.pick([0, 0, 1, 2, -5, -5, 1, 0, 1500, -1500])
                )
                metadata = {
                    "version_seq": self.pick([0, 0, 1, -1]),
                    "loaded_at": self._loaded_after(ts),
                }
                rows.append(
                    {**key, **metadata, "updated_at": local_ts, **make_fields(ts)}
                )
        return self._once_per_download(rows, "id")

    def _once_per_download(self, rows: list[dict], id_column: str) -> list[dict]:
        """Replace rows that share a version key and load time with exact duplicates of the first such row."""
        first_by_key: dict[tuple, dict] = {}
        key_columns = (
            "entity",
            id_column,
            "updated_at_utc",
            "version_seq",
            "loaded_at",
        )
        return [
            first_by_key.setdefault(tuple(row[column] for column in key_columns), row)
            for row in rows
        ]

    def _subscription(self, ts: datetime) -> dict:
        return {
            "customer_id": self.pick([*_CUSTOMERS, None, None, "", "unknown"]),
            "status": self.pick(_STATUSES),
            "plan_id": self.pick(["basic", "basic", "Basic", "pro", None]),
            "plan_amount": self.pick([1000, 1000, 2399, 12000, 0, -700, None]),
            "mrr": self.pick([1000, 1001, 1002, None]),
            "currency_code": self.pick(_CURRENCIES),
            "billing_period": self.pick([1, 1, 1, 3, 0, -2, 2**31 - 1, None]),
            "billing_period_unit": self.pick(["month", "month", "year", "week", None]),
            "started_at": self.pick(
                [ts, self._time(), datetime(2021, 6, 1), datetime(2021, 7, 1), None]
            ),
            "current_term_start": self.pick([ts, ts, ts, self._time(), None]),
            "current_term_end": self.pick(
                [datetime(2023, 1, 1), ts + timedelta(days=365), self._time(), None]
            ),
            "cancelled_at": self.pick([ts, self._time(), None]),
            "due_since": self.pick([ts, None, None]),
            "auto_collection": self.pick(["on", "off", None]),
            "invoice_notes": self.pick(_TEXTS),
            "deleted": self.pick([False] * 30 + [True, None, None]),
        }

    def _customer(self, ts: datetime) -> dict:
        parent = json.dumps({"parent_id": self.pick([*_CUSTOMERS, "unknown"])})
        return {
            "company": self.pick(_TEXTS),
            "vat_number": self.pick(
                [
                    None,
                    None,
                    "",
                    " ",
                    f"v{self.random.randrange(25)}",
                    f" V{self.random.randrange(25)} ",
                ]
            ),
            "cf_holding_id": self.pick(
                [
                    None,
                    "",
                    f"v{self.random.randrange(12)}",
                    f"V{self.random.randrange(12)}",
                ]
            ),
            "relationship": self.pick(
                [parent] * 16
                + [None, parent[:-1], f"[{parent}]", '{"parent_id": 7}', "{}"]
            ),
            "created_at": ts,
            "promotional_credits": self.pick([0, 2**53, 2**53 + 1, -(2**63), None]),
            "deleted": self.pick([False] * 40 + [True, None]),
        }

    def _children(
        self, approx_rows: int, parents: list[dict], id_column: str, make_fields
    ) -> list[dict]:
        rows = []
        for parent in self.random.choices(parents, k=approx_rows // 2):
            key = {
                column: parent[column]
                for column in ("entity", "updated_at_utc", "version_seq")
            }
            key[id_column] = "orphan" if self._chance(0.05) else parent["id"]
            shared_fields = make_fields()
            for _ in range(self.pick([1, 2, 3])):
                loaded_at = self._loaded_after(parent["updated_at_utc"])
                rows.append(
                    {
                        **key,
                        "loaded_at": loaded_at,
                        **(shared_fields if self._chance(0.4) else make_fields()),
                    }
                )
        return rows

    def _addon(self) -> dict:
        return {
            "id": self.pick(["seats", "Seats", None]),
            "quantity": self.pick([1, 2, None]),
            "unit_price": self.pick([500, None]),
            "amount": self.pick([500, 500, -4000, None]),
        }

    def _coupon(self) -> dict:
        return {
            "id": self.pick([*_COUPONS, "A", "A", "A"]),
            "apply_till": self.pick([self._time(), None]),
            "status": self.pick(["active"] * 4 + ["archived", None]),
            "discount_type": self.pick(
                ["percentage"] * 4 + ["fixed_amount", "fixed_amount", "other", None]
            ),
            "apply_on": self.pick(
                ["invoice_amount", "invoice_amount", "each_specified_item", None]
            ),
            "discount_percentage": self.pick(
                [10.0, 12.5, 100.0, 250.0, -20.0, float("nan"), None]
            ),
            "discount_amount": self.pick([300, 70000, -300, None]),
        }

    def _address(self) -> dict:
        return {
            "country": self.pick(["NL", " nl ", "NA", "", " ", None]),
            "zip": self.pick(_TEXTS),
        }

    def _catalog(self) -> list[dict]:
        rows = [
            {
                **self._coupon(),
                "entity": entity,
                "id": coupon_id,
                "name": self.pick(_TEXTS),
                "plan_ids": self.pick([None, [], ["pro", "basic"], ['"', None]]),
                "created_at": self.pick([*_EPOCHS, None]),
                "valid_till": self.pick([*_EPOCHS, 2**63 - 1, -(2**63)]),
            }
            for entity in ("eu", "us", "lost")
            for coupon_id in _COUPONS[:-1]
        ]
        return rows + rows[:3]

    def _object(self, columns: dict[str, str]) -> dict:
        return {
            name: self.pick(_MIXED_TYPE_VALUES[dtype])
            for name, dtype in columns.items()
            if self._chance(0.7)
        }

    def _nested(self, factory) -> object:
        """Generate a nested value: often a list of objects mixed with invalid elements, otherwise another shape."""
        repeated = factory()
        elements = [
            self.pick([repeated, factory(), factory(), {}, None, 7, "text", [repeated]])
            for _ in range(3)
        ]
        return self.pick(
            [
                elements,
                elements,
                elements[:1],
                repeated,
                repeated,
                {},
                [],
                None,
                7,
                json.dumps(elements),
            ]
        )

    def _head(self, ids: list[str]) -> dict:
        common_fields = {
            "id": self.pick([*ids, *ids, 123, "", None]),
            "updated_at": self.pick(_EPOCHS * 3 + _MIXED_TYPE_VALUES["timestamp_ntz"]),
            "resource_version": self.pick([0, 1, 1.0, "2", "junk", None]),
            "deleted": self.pick([False] * 20 + _MIXED_TYPE_VALUES["boolean"]),
            self.pick(["cf_custom", "ID", "odd.key"]): self.pick(
                [1, "1", None, [], {}, False]
            ),
        }
        return {
            name: value for name, value in common_fields.items() if self._chance(0.97)
        }

    def _subscription_record(self) -> dict:
        fee_schema = {
            "id": "string",
            "on_event": "string",
            "quantity": "bigint",
            "last_charged_at": "timestamp_ntz",
        }
        factories = {
            "addons": lambda: self._object(
                {"id": "string", "quantity": "bigint", "amount": "bigint"}
            ),
            "coupons": lambda: {
                "coupon_id": self.pick([*_COUPONS, None]),
                **self._object({"apply_till": "timestamp_ntz"}),
            },
            "contract_term": lambda: self._object(
                {"billing_cycle": "string", "contract_end": "timestamp_ntz"}
            ),
            "event_based_addons": lambda: self._object(fee_schema),
            "charged_event_based_addons": lambda: self._object(fee_schema),
            "shipping_address": lambda: self._object(ADDRESS_FIELDS),
        }
        nested = {
            name: self._nested(factory)
            for name, factory in factories.items()
            if self._chance(0.8)
        }
        scalars = self._object(SUBSCRIPTION_LAYOUT.stored | {"total_dues": "bigint"})
        return {**scalars, **nested, **self._head(_SUBSCRIPTIONS)}

    def _customer_record(self) -> dict:
        factories = {
            "billing_address": lambda: self._object(ADDRESS_FIELDS),
            "contacts": lambda: self._object({"id": "string", "email": "string"}),
            "balances": lambda: self._object(
                {"currency_code": "string", "unbilled_charges": "bigint"}
            ),
            "relationship": lambda: {"parent_id": self.pick(_CUSTOMERS)},
        }
        nested = {
            name: self._nested(factory)
            for name, factory in factories.items()
            if self._chance(0.8)
        }
        return {
            **self._object(CUSTOMER_LAYOUT.stored | {"name": "string"}),
            **nested,
            **self._head(_CUSTOMERS),
        }

    def _invoice_record(self) -> dict:
        items = self._nested(
            lambda: self._object(
                {"entity_id": "string", "quantity": "bigint", "amount": "bigint"}
            )
        )
        scalars = self._object(
            {"date": "timestamp_ntz", "amount_due": "bigint", "customer_id": "string"}
        )
        return {
            **scalars,
            "currency_code": self.pick(_CURRENCIES),
            "line_items": items,
            **self._head(_SUBSCRIPTIONS),
        }

    def _text(self, value: object) -> str | None:
        return (
            self.pick(_MALFORMED_JSON)
            if self._chance(0.12)
            else json.dumps(value, ensure_ascii=self._chance(0.5))
        )

    def _lines(self, num_lines: int, make_record) -> list[dict]:
        return [
            {
                "line_id": line_id,
                "entity": self.pick(_ENTITIES),
                "file_name": "batch.json",
                "landed_at": datetime(2021, 12, self.pick([1, 2]), 6),
                "line": self._text(make_record()),
            }
            for line_id in range(num_lines)
        ]

    def _page(self, page_id: int) -> dict:
        factories = {
            "subscription": self._subscription_record,
            "customer": self._customer_record,
            "invoice": self._invoice_record,
        }
        resource = self.pick(list(factories))
        record = factories[resource]()
        double_encoded = [
            {resource: json.dumps(record)},
            json.dumps({resource: record}),
        ]
        malformed = [
            {"customer": record},
            {resource: [record]},
            *double_encoded,
            7,
            None,
        ]
        size = self.pick([0, 2, 3])
        entries = [
            (
                self.pick(malformed)
                if self._chance(0.15)
                else {resource: factories[resource]()}
            )
            for _ in range(size)
        ]
        non_list_values = [None, {resource: record}, json.dumps(entries)]
        offset = self.random.randrange(5)
        body = {
            "list": (
                entries + entries[:1]
                if self._chance(0.93)
                else self.pick(non_list_values)
            ),
            "next_offset": self.pick([str(offset + 1)] * 6 + [None, None, "", "1"]),
        }
        return {
            "page_id": page_id,
            "run_id": self.pick([1, 1, 1, 2]),
            "entity": self.pick(_ENTITIES),
            "endpoint": (
                f"{resource}s"
                if self._chance(0.95)
                else self.pick(["coupons", "Invoices", "("])
            ),
            "fetched_at": datetime(2021, 12, self.pick([16, 21]), self.pick([0, 23])),
            "request_offset": str(offset or ""),
            "body": self._text(body),
        }

    def _coupon_page(self, page_id: int) -> dict:
        def make_coupon() -> dict:
            return {
                **self._object(
                    {
                        "name": "string",
                        "discount_amount": "bigint",
                        "valid_till": "timestamp_ntz",
                    }
                ),
                "discount_percentage": self.pick(
                    [10, 12.5, "7.5", "NaN", "half", True, None]
                ),
                "plan_ids": self.pick(
                    [["pro", None, 7, "pro"], [], "pro", '["pro"]', None]
                ),
                **self._head(_COUPONS),
            }

        entries = [
            self.pick([{"coupon": make_coupon()}] * 6 + [{"plan": make_coupon()}, 7])
            for _ in range(self.pick([0, 4, 4]))
        ]
        offset = self.random.randrange(3)
        body = {
            "list": entries,
            "next_offset": self.pick([str(offset + 1)] * 3 + [None, None, "1"]),
        }
        overrides = {
            "endpoint": self.pick(["coupons"] * 20 + ["plans"]),
            "run_id": self.random.randrange(4),
        }
        return (
            self._page(page_id)
            | overrides
            | {"request_offset": str(offset or ""), "body": self._text(body)}
        )

    def _payload(self, payload_id: int) -> dict:
        day = self._time().date().isoformat()
        quotes = [0.8, 1.25, 1.1234567, 2, 0, -1.5, "1.3", None, True]
        rates = {
            code: self.pick(quotes)
            for code in ("USD", "GBP", "EUR", "usd")
            if self._chance(0.8)
        }
        body = {
            "base": self.pick(["EUR"] * 8 + ["USD", 978, None]),
            "date": self.pick(
                [day] * 12
                + ["2021-12-31"] * 2
                + ["2021-02-30", "2021-6-1", f"{day} ", 20210601, None]
            ),
            "rates": self.pick([rates] * 12 + [[rates], json.dumps(rates), None]),
        }
        return {
            "payload_id": payload_id,
            "fetched_at": self._time(),
            "body": self._text(body),
        }
