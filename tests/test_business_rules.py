"""Edge case tests for the business rules behind the reported metrics."""

from __future__ import annotations

from datetime import date

import pytest

from tallylake.functions.periods import MonthRange
from tallylake.operators.history import dedupe_versions
from tallylake.operators.pricing import priced_history
from tallylake.operators.rates import (
    current_fx_rates,
    month_end_fx_rates,
    unpivot_fx_rates,
)
from tallylake.plans.latest import get_latest_records
from tallylake.plans.monthly import REPORT_TABLE, build_snapshots, close_months
from tallylake.sources.folder import LOG_TABLES
from tests.tables import make_fx_payload, make_subscription, table, values, version

JUNE = MonthRange.single(2021, 6)
DAY = "2021-06-10"


@pytest.fixture
def history(spark):
    def build_history(*subscriptions, payloads=(), **logs):
        logs["subscriptions"] = subscriptions
        tables = {
            name: table(spark, table_name, logs.get(name, ()))
            for name, table_name in LOG_TABLES.items()
        }
        return tables | {
            "fx_rates": unpivot_fx_rates(table(spark, "fx_payloads", payloads))
        }

    return build_history


def _build_priced_history(logs):
    return priced_history(logs["subscriptions"], logs["addons"], logs["coupons"])


def _coupon(subscription_id, coupon_id, percentage=None, amount=None, **columns):
    discount_type = "fixed_amount" if percentage is None else "percentage"
    terms = {
        "status": "active",
        "discount_type": discount_type,
        "apply_on": "invoice_amount",
    } | columns
    return version(
        DAY,
        subscription_id=subscription_id,
        id=coupon_id,
        discount_percentage=percentage,
        discount_amount=amount,
        **terms,
    )


def test_only_active_coupon_with_lowest_id_applies_and_is_uncapped(history):
    coupons = [
        _coupon("s", "A", 99.0, status="archived"),
        _coupon("s", "B", amount=7000),
        _coupon("s", "a", 10.0),
    ]
    priced = _build_priced_history(
        history(make_subscription("s", DAY, plan_amount=5000), coupons=coupons)
    )
    assert values(priced, "coupon_id", "total_subscription_value") == [("B", -2000)]


def test_conflicting_coupon_terms_use_max_discount_regardless_of_price_sign(history):
    plan_amounts = {"credit": -1000, "debit": 1000}
    logs = history(
        *(
            make_subscription(name, DAY, plan_amount=amount)
            for name, amount in plan_amounts.items()
        ),
        coupons=[
            _coupon(name, "A", percentage)
            for name in plan_amounts
            for percentage in (10.0, 50.0)
        ],
    )
    assert values(_build_priced_history(logs), "id", "total_discount_value") == [
        ("credit", -100),
        ("debit", 500),
    ]


def test_mrr_handles_billing_period_and_amount_edge_cases(history):
    logs = history(
        make_subscription("no plan amount", DAY, plan_amount=None),
        make_subscription("twin addons", DAY),
        make_subscription("weekly", DAY, plan_amount=1200, billing_period_unit="week"),
        make_subscription("zero period", DAY, billing_period=0),
        addons=[
            version(DAY, subscription_id=name, amount=500)
            for name in ("no plan amount", *["twin addons"] * 2)
        ],
    )
    assert dict(values(_build_priced_history(logs), "id", "total_mrr")) == {
        "no plan amount": 0,
        "twin addons": 1500,
        "weekly": 100,
        "zero period": 0,
    }


def test_bigint_overflow_nulls_totals_but_preserves_mrr(history):
    addons = [
        version(DAY, subscription_id="s", id=name, amount=2**62) for name in "abc"
    ]
    priced = _build_priced_history(
        history(make_subscription("s", DAY, plan_amount=2**62), addons=addons)
    )
    assert values(priced, "total_addon_value", "total_plan_value", "total_mrr") == [
        (None, None, 2.0**64)
    ]


def test_published_report_includes_plan_and_coupon_details(history, lake):
    coupons = [
        _coupon("s", "A", amount=250, coupon_name=day, loaded_at=day)
        for day in ("2021-06-11", "2021-06-12")
    ]
    logs = history(
        make_subscription("s", DAY, plan_quantity=2, plan_unit_price=500, mrr=1000),
        coupons=coupons,
    )
    close_months(lake, logs, JUNE)
    report = lake.published(REPORT_TABLE)
    assert values(
        report, "plan_quantity", "plan_unit_price", "mrr", "cancelled_at"
    ) == [(2, 5, 10, None)]
    assert values(
        report, "coupon_name", "discount_type", "discount_amount", "discount_apply_on"
    ) == [("2021-06-12", "fixed_amount", 2.5, "invoice_amount")]
    assert not [
        name
        for name in report.columns
        if name.startswith(("_", "most_off", "least_off"))
    ]


def test_latest_tables_use_latest_version_and_exclude_ever_deleted_records(history):
    logs = history(
        make_subscription("s", DAY, version_seq=2, plan_id="pro"),
        make_subscription("s", DAY, version_seq=1, loaded_at="2021-09-01"),
        make_subscription("s", DAY, entity="us"),
        make_subscription("restored", "2021-01-01", deleted=True),
        make_subscription("restored", DAY),
        addons=[
            version(DAY, subscription_id="s", version_seq=seq, id=name)
            for seq, name in [(1, "old"), (2, "new")]
        ],
    )
    assert values(get_latest_records(logs, "subscriptions"), "entity", "plan_id") == [
        ("eu", "pro"),
        ("us", "basic"),
    ]
    assert values(get_latest_records(logs, "addons"), "id") == ["new"]
    assert "restored" in values(build_snapshots(logs, JUNE), "id")


def test_rejects_tables_without_known_key(history):
    missing_key_df = history()["billing_address"].drop("customer_id")
    with pytest.raises(ValueError, match="customer_id"):
        dedupe_versions(missing_key_df)
    for name in ("billing_address", "notes"):
        with pytest.raises(ValueError, match="neither a key"):
            get_latest_records({name: missing_key_df}, name)


def test_monthly_snapshot_selects_version_as_of_month_end(history):
    logs = history(
        make_subscription("changed at midnight", DAY),
        make_subscription("changed at midnight", "2021-07-01", plan_id="too late"),
        make_subscription("lapsed", "2021-01-01"),
        make_subscription("lapsed", DAY, current_term_end="2021-05-31 23:59"),
        make_subscription("moved to July", "2021-02-01"),
        make_subscription("moved to July", "2021-03-01", plan_id="corrected away"),
        make_subscription(
            "moved to July",
            "2021-03-01",
            updated_at="2021-07-02",
            loaded_at="2021-08-01",
        ),
        make_subscription("unknown if deleted", DAY, deleted=None),
    )
    assert values(build_snapshots(logs, JUNE), "id", "plan_id") == [
        ("changed at midnight", "basic"),
        ("moved to July", "basic"),
    ]


def test_customer_flags(history):
    logs = history(
        make_subscription(
            "gone for a while",
            DAY,
            customer_id="returner",
            current_term_end="2021-01-01",
        ),
        make_subscription("came back", DAY, customer_id="returner", started_at=DAY),
        make_subscription(
            "deleted but active", DAY, customer_id="stayer", deleted=True
        ),
        make_subscription(
            "held by a tombstone", DAY, customer_id="stayer", status="cancelled"
        ),
        make_subscription("leaves", DAY, customer_id="leaver", status="non_renewing"),
        make_subscription(
            "leaves while paused", DAY, customer_id="leaver", status="paused"
        ),
        make_subscription(
            "nobody's", DAY, customer_id=None, status="cancelled", started_at=DAY
        ),
        make_subscription(
            "starts in July",
            DAY,
            started_at="2021-07-01",
            current_term_start="2021-07-01",
        ),
    )
    rows = values(
        build_snapshots(logs, JUNE),
        "id",
        "customer_churn",
        "subscription_new",
        "customer_new",
    )
    assert {name: tuple(flags) for name, *flags in rows} == {
        "came back": (False, True, True),
        "held by a tombstone": (False, False, False),
        "leaves": (True, False, False),
        "leaves while paused": (True, False, False),
        "nobody's": (False, True, False),
        "starts in July": (False, True, False),
    }


def test_stale_fx_rates_carry_forward_to_month_end_but_not_to_current_rates(history):
    payloads = [
        make_fx_payload(1, "2021-03-01", USD=4.0, GBP=0.8),
        make_fx_payload(2, "2021-07-01", USD=1.0, GBP=0, EUR=3.0),
        make_fx_payload(3, "2021-07-01", USD=2.0),
        make_fx_payload(4, "2021-07-01", base="GBP", USD=9.0),
        make_fx_payload(5, "2021-07-02", USD=5.0),
    ]
    quotes = history(payloads=payloads)["fx_rates"]
    month_end_rates = month_end_fx_rates(quotes, JUNE)
    assert values(month_end_rates, "currency_code", "rate") == [
        ("EUR", 1),
        ("GBP", 1.25),
        ("USD", 0.5),
    ]
    assert values(current_fx_rates(quotes), "currency_code", "rate") == [
        ("EUR", 1),
        ("USD", 0.2),
    ]


def test_manual_rates_replace_all_stored_rates(history):
    logs = history(
        make_subscription("euros", DAY),
        make_subscription("dollars", DAY, currency_code="USD", setup_fee=70),
    )
    snapshot = build_snapshots(
        logs, JUNE, manual_rates={"USD": 0.5}, extra_columns=["setup_fee"]
    )
    assert values(snapshot, "id", "arr_eur", "setup_fee") == [
        ("dollars", 6000, 70),
        ("euros", None, None),
    ]


def test_month_ranges():
    months = MonthRange(date(2023, 12, 1), date(2024, 2, 1))
    assert (len(months), list(months)[1], months.end) == (
        3,
        date(2024, 1, 1),
        date(2024, 3, 1),
    )
    assert MonthRange.single(2021, 1).with_previous_month().first == date(2020, 12, 1)
    with pytest.raises(ValueError, match="first days"):
        MonthRange(date(2021, 2, 1), date(2021, 1, 1))
