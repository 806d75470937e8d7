"""Test parsing loosely typed JSON into typed rows. All records, including the malformed ones, are synthetic."""

from __future__ import annotations

import pytest
from tallylake.operators import nested
from tallylake.operators.rates import unpivot_fx_rates
from tallylake.operators.records import IS_ACCEPTED, scan_landing_jsonl
from tallylake.schema import SUBSCRIPTION_LAYOUT
from tests.tables import SITES, parse_timestamp, make_landing_lines, table, values


def _scan_subscription_lines(spark, rows):
    sites_df = table(spark, "billing_sites", SITES)
    return scan_landing_jsonl(
        table(spark, "subscription_lines", rows), sites_df, SUBSCRIPTION_LAYOUT
    )


def _scan_accepted_records(spark, *records):
    return _scan_subscription_lines(
        spark,
        make_landing_lines(
            *({"id": "s", "updated_at": 0} | record for record in records)
        ),
    ).filter(IS_ACCEPTED)


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            "plan_amount",
            [
                (12, 12),
                (12.0, 12),
                ("12.9", 12),
                (-12.9, -12),
                (1612137600.0, 1612137600),
                ("n/a", None),
            ],
        ),
        (
            "mrr",
            [
                (2**63 - 1, 2**63 - 1),
                (2**63, None),
                ("1e-999999999", None),
                (True, None),
                ([1], None),
            ],
        ),
        ("billing_period", [("3", 3), (2**31, None)]),
        (
            "deleted",
            [
                (1.0, True),
                ("TRUE", True),
                (0, False),
                ("0.0", False),
                ("yes", None),
                (2, None),
            ],
        ),
        (
            "po_number",
            [
                (123, "123"),
                (" é ", " é "),
                ("", ""),
                (False, "false"),
                ({"a": [1]}, '{"a":[1]}'),
            ],
        ),
        (
            "started_at",
            [
                (1612137600.0, parse_timestamp("2021-02-01 01:00")),
                (1612137600000, None),
                ("unknown", None),
            ],
        ),
    ],
)
def test_values_are_cast_leniently(spark, field, cases):
    records_df = _scan_accepted_records(
        spark, *({field: raw_value, "status": "kept"} for raw_value, _ in cases)
    )
    rows = (
        nested.project_subscriptions(records_df, SUBSCRIPTION_LAYOUT)
        .orderBy("line_id")
        .collect()
    )
    assert [(row[field], row.status) for row in rows] == [
        (expected, "kept") for _, expected in cases
    ]


def test_each_line_gets_first_matching_validation_verdict(spark):
    valid_line = '{"id": "s", "updated_at": 1}'
    cases = {
        valid_line: "accepted",
        None: "malformed",
        " ": "malformed",
        valid_line[:-1]: "malformed",
        valid_line + valid_line: "malformed",
        f"[{valid_line}]": "malformed",
        valid_line + '],"x":[1': "malformed",
        valid_line + '],"items":[' + valid_line: "malformed",
        valid_line + "]}} and more": "malformed",
        '{"id": "s", "updated_at": 01.5}': "malformed",
        '{"id": "s", "updated_at": 1, 2.5: 1}': "malformed",
        '{"id": "", "updated_at": "never"}': "missing_id",
        '{"ID": "s", "updated_at": 1}': "missing_id",
        '{"id": "s", "updated_at": 1612137600000}': "bad_updated_at",
    }
    scanned_df = _scan_subscription_lines(
        spark,
        make_landing_lines(*cases)
        + make_landing_lines("{}", "{", entity="lost", first_id=len(cases)),
    ).orderBy("line_id")
    verdicts = [row.verdict for row in scanned_df.select("verdict").collect()]
    assert verdicts == [*cases.values(), "unknown_site", "malformed"]
    assert values(scanned_df.filter("id IS NOT NULL"), "line_id") == [0]


def test_duplicate_json_keys_use_last_value_in_any_session(spark):
    default_session = spark.newSession()
    assert default_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    line = '{"id": "old", "id": "s", "updated_at": 1, "shipping_address": {"zip": "1", "zip": "2"}}'
    assert values(
        nested.flatten_shipping_address(
            _scan_subscription_lines(default_session, make_landing_lines(line))
        ),
        "subscription_id",
        "zip",
    ) == [("s", "2")]
    body = '{"base": "EUR", "date": "2021-01-01", "rates": {"USD": 1, "GBP": 0.5, "USD": 1.25}}'
    rates_df = unpivot_fx_rates(
        table(spark.newSession(), "fx_payloads", [{"payload_id": 1, "body": body}])
    )
    assert values(rates_df, "currency_code", "rate") == [("GBP", 0.5), ("USD", 1.25)]


def test_same_instant_can_fall_in_different_months_across_time_zones(spark):
    record = {"id": "s", "updated_at": 1614555000}
    scanned_df = _scan_subscription_lines(
        spark, make_landing_lines(record) + make_landing_lines(record, entity="us")
    )
    assert values(scanned_df, "entity", "updated_at") == [
        ("eu", parse_timestamp("2021-03-01 00:30")),
        ("us", parse_timestamp("2021-02-28 18:30")),
    ]


def test_utc_timestamps_preserve_order_across_dst_fall_back(spark):
    records_df = _scan_accepted_records(
        spark, {"updated_at": 1635640200}, {"updated_at": 1635643800}
    )
    assert values(records_df, "updated_at", "updated_at_utc") == [
        (parse_timestamp("2021-10-31 02:30"), parse_timestamp("2021-10-31 00:30")),
        (parse_timestamp("2021-10-31 02:30"), parse_timestamp("2021-10-31 01:30")),
    ]


def test_child_rows_include_parent_key(spark):
    second_record = {
        "id": "second",
        "contract_term": {},
        "charged_event_based_addons": [{"id": "setup"}],
    }
    records_df = _scan_accepted_records(
        spark, {"id": "first", "contract_term": [{}]}, second_record
    )
    assert values(nested.flatten_contract_term(records_df), "subscription_id") == [
        "second"
    ]
    assert values(
        nested.union_one_off_fees(records_df), "subscription_id", "fee_kind"
    ) == [("second", "charged")]


def test_addons_skip_non_objects_and_preserve_positions_and_duplicates(spark):
    addon = {"id": "seats", "amount": 500}
    records_df = _scan_accepted_records(
        spark,
        {"addons": [7, addon, None, addon]},
        {"addons": []},
        {"addons": '[{"id": "text"}]'},
    )
    assert values(nested.explode_addons(records_df), "line_id", "position") == [
        (0, 1),
        (0, 3),
    ]
    totals_df = nested.project_subscriptions(records_df, SUBSCRIPTION_LAYOUT)
    assert values(totals_df, "addons_quantity", "addons_amount") == [
        (0, 1000),
        (None, None),
        (None, None),
    ]


def test_custom_fields_are_preserved_verbatim(spark):
    line = '{"id": "s", "updated_at": 1, "a": 1, "a": 1.50, "A": "", "b.c": [1.0], "d": 1, "d": null, "mrr": 5}'
    custom_fields_df = nested.explode_custom_fields(
        _scan_subscription_lines(spark, make_landing_lines(line)), "subscription_id"
    )
    assert values(custom_fields_df, "field", "json_type", "value") == [
        ("A", "string", ""),
        ("a", "number", "1.50"),
        ("b.c", "array", "[1.0]"),
    ]
