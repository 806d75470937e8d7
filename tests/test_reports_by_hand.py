"""Test reports on small synthetic inputs against results calculated by hand from each report's definition."""

from __future__ import annotations

import json
from datetime import UTC, date

import pytest

from tallylake.functions.periods import MonthRange
from tallylake.queries import analytics, current, predictions, quality
from tests.tables import (
    SITES,
    parse_timestamp,
    make_landing_lines,
    make_api_page,
    make_fx_payload,
    make_subscription,
    version,
    write_tables,
)

DAY = "2021-06-10"
APRIL, MAY, JUNE = (date(2021, month, 1) for month in (4, 5, 6))
USD_FX_PAYLOADS = [make_fx_payload(1, "2021-07-01", USD=2.0)]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, *args, columns=("*",), **tables):
        result_df = query(
            spark, write_tables(tmp_path, billing_sites=SITES, **tables), *args
        ).select(*columns)
        rounded_rows = (
            tuple(round(x, 9) if isinstance(x, float) else x for x in row)
            for row in result_df.collect()
        )
        return sorted(
            rounded_rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_report


def _to_epoch_seconds(timestamp):
    return int(parse_timestamp(timestamp).replace(tzinfo=UTC).timestamp())


def _coupon(subscription_id, coupon_id, amount, **overrides):
    defaults = {
        "status": "active",
        "discount_type": "fixed_amount",
        "discount_amount": amount,
    }
    return version(
        DAY, subscription_id=subscription_id, id=coupon_id, **(defaults | overrides)
    )


def test_arr_rollup(report):
    log = [
        make_subscription("a", DAY, customer_id="c"),
        make_subscription("b", DAY, customer_id="c", plan_id="pro"),
    ]
    countries = {DAY: " nl", "2021-07-02": "DE"}
    assert report(
        analytics.arr_rollup,
        subscription_log=[*log, make_subscription("nobody's", DAY, customer_id=None)],
        coupon_log=[_coupon("a", "A", 100)],
        customer_log=[version(day, id="c") for day in countries],
        address_log=[
            version(day, customer_id="c", country=country)
            for day, country in countries.items()
        ],
    ) == [
        ("country", "eu", None, None, 1, 0, 12000, 12000),
        ("country", "eu", "NL", None, 2, 1, 24000, 22800),
        ("entity", "eu", None, None, 3, 1, 36000, 34800),
        ("plan", "eu", None, "basic", 1, 0, 12000, 12000),
        ("plan", "eu", "NL", "basic", 1, 1, 12000, 10800),
        ("plan", "eu", "NL", "pro", 1, 1, 12000, 12000),
        ("total", None, None, None, 3, 1, 36000, 34800),
    ]


def test_addon_revenue(report):
    log = [make_subscription("quarterly", DAY, billing_period=3, currency_code="USD")]
    log += [
        make_subscription("free", DAY, plan_amount=None),
        make_subscription("gone", DAY, status="cancelled"),
    ]
    log += [make_subscription("bare", DAY), make_subscription("also bare", DAY)]
    subscription_ids = ("quarterly", "quarterly", "free", "gone")
    addons = [
        version(
            DAY, subscription_id=subscription_id, id="seats", quantity=2, amount=300
        )
        for subscription_id in subscription_ids
    ]
    actual = report(
        analytics.addon_revenue,
        subscription_log=log,
        addon_log=addons,
        fx_payloads=USD_FX_PAYLOADS,
    )
    assert actual == [("eu", "seats", 2, 4, 0.5, 12 * 100 * 0.5)]


def test_constant_currency_arr(report):
    log = [
        make_subscription(code, DAY, currency_code=code)
        for code in ("EUR", "USD", "GBP")
    ]
    rates = [
        make_fx_payload(1, "2021-01-01", USD=4.0),
        make_fx_payload(2, "2021-07-01", USD=2.0, GBP=1.0),
    ]
    actual = report(
        analytics.constant_currency_arr,
        MonthRange(JUNE, JUNE),
        subscription_log=log,
        fx_payloads=rates,
    )
    assert actual == [(JUNE, "eu", 3, 1, 12000 + 6000, 12000 + 3000)]


def test_discount_cost_by_coupon(report):
    coupons = [
        _coupon("a", "A", 100, apply_till="2021-06-30"),
        _coupon("b", "A", 1500, apply_till="2021-07-01"),
    ]
    log = [make_subscription(subscription_id, DAY) for subscription_id in "abc"]
    actual = report(
        analytics.discount_cost_by_coupon,
        MonthRange(JUNE, JUNE),
        subscription_log=log,
        coupon_log=coupons,
    )
    assert actual == [(JUNE, "eu", "A", 2, 1, 24000, 12 * 1600)]


def test_net_revenue_retention(report):
    log = [
        make_subscription(subscription_id, "2020-06-10")
        for subscription_id in ("grows", "shrinks", "leaves", "stays")
    ]
    log += [
        make_subscription("grows", DAY, plan_amount=3000),
        make_subscription("shrinks", DAY, plan_amount=500),
    ]
    log += [
        make_subscription("leaves", DAY, status="cancelled"),
        make_subscription("newcomer", DAY),
    ]
    actual = report(
        analytics.net_revenue_retention,
        MonthRange(date(2020, 6, 1), JUNE),
        subscription_log=log,
    )
    assert actual == [(JUNE, "eu", 4, 1, 48000, 54000, 4500 / 4000, 2500 / 4000)]


LIFECYCLE_VERSIONS = [
    make_subscription("s", "2021-05-01", status="in_trial"),
    make_subscription("s", "2021-06-01"),
    make_subscription("s", "2021-06-02"),
    make_subscription("s", "2021-06-02"),
    make_subscription("s", "2021-06-03", status="in_trial"),
    make_subscription("s", "2021-06-03", version_seq=1),
    make_subscription("s", "2021-06-04", deleted=True),
]


def test_status_transitions(report):
    assert report(
        analytics.status_transitions, subscription_log=LIFECYCLE_VERSIONS
    ) == [
        (MAY, "eu", None, "in_trial", 1, 1),
        (JUNE, "eu", "active", "deleted", 1, 1),
        (JUNE, "eu", "active", "in_trial", 1, 1),
        (JUNE, "eu", "in_trial", "active", 2, 1),
    ]


def test_subscription_validity(report):
    output_cols = "period_no", "valid_from_utc", "valid_to_utc", "versions", "status"
    assert report(
        analytics.subscription_validity,
        columns=output_cols,
        subscription_log=LIFECYCLE_VERSIONS,
    ) == [
        (
            1,
            parse_timestamp("2021-05-01"),
            parse_timestamp("2021-06-01"),
            1,
            "in_trial",
        ),
        (2, parse_timestamp("2021-06-01"), parse_timestamp("2021-06-03"), 2, "active"),
        (
            3,
            parse_timestamp("2021-06-03"),
            parse_timestamp("2021-06-03"),
            1,
            "in_trial",
        ),
        (4, parse_timestamp("2021-06-03"), parse_timestamp("2021-06-04"), 1, "active"),
        (5, parse_timestamp("2021-06-04"), None, 1, "active"),
    ]


def test_subscription_survival(report):
    end_dates = {
        "a": "2021-09-11",
        "b": "2021-09-21",
        "too late to count": "2021-10-05",
    }
    cancelled_fields = {"started_at": "2021-09-01", "status": "cancelled"}
    log = [
        make_subscription(
            subscription_id, DAY, cancelled_at=end_date, **cancelled_fields
        )
        for subscription_id, end_date in end_dates.items()
    ]
    log += [make_subscription("young", DAY, started_at="2021-09-16")]
    assert report(analytics.subscription_survival, subscription_log=log) == [
        ("basic", 10, 4, 1, 0, 0.75),
        ("basic", 15, 3, 0, 1, 0.75),
        ("basic", 20, 2, 1, 0, 0.375),
        ("basic", 30, 1, 0, 1, 0.375),
    ]


def test_audit_lake_integrity(report):
    invalid_row = make_subscription(
        "odd", DAY, plan_amount=None, billing_period_unit="week", current_term_end=None
    )
    assert report(
        quality.audit_lake_integrity,
        subscription_log=[
            make_subscription("s", DAY, customer_id="c"),
            invalid_row,
            invalid_row,
        ],
        addon_log=[
            version(DAY, subscription_id="s"),
            version(DAY, subscription_id="s", entity="us"),
        ],
        coupon_log=[
            _coupon("s", "A", 1),
            _coupon("s", "a", 1, version_seq=1),
            _coupon("s", "B", 1),
        ],
        customer_log=[version(DAY, id="c")],
        address_log=[version(DAY, customer_id="c", loaded_at="2021-08-01")],
        coupon_catalog=[{"entity": "eu", "id": "A"}],
    ) == [
        ("bad_term", 3, 2),
        ("missing_amount", 3, 2),
        ("odd_period", 3, 2),
        ("orphan_addon", 2, 1),
        ("orphan_address", 1, 0),
        ("orphan_coupon", 3, 1),
        ("unknown_coupon", 3, 2),
        ("unknown_customer", 3, 2),
    ]


def test_reconcile_source_mrr(report):
    cases = {
        "close enough": {"mrr": 1001},
        "has_addons": {"mrr": 1000},
        "no_plan_amount": {"mrr": 5, "plan_amount": None},
        "no_source_figure": {},
        "odd_period": {"mrr": 1000, "billing_period": 0},
        "unexplained": {"mrr": 998},
    }
    log = [
        make_subscription(name, DAY, **overrides) for name, overrides in cases.items()
    ]
    addons = [version(DAY, subscription_id="has_addons", amount=500)]
    actual = report(
        quality.reconcile_source_mrr,
        columns=("id", "reason"),
        subscription_log=log,
        addon_log=addons,
    )
    assert actual == [(name, name) for name in cases if name != "close enough"]


def test_status_forecast(report):
    log = [
        make_subscription(subscription_id, "2021-05-01")
        for subscription_id in ("stays", "goes")
    ]
    log += [make_subscription("goes", DAY, status="cancelled")]
    output_cols = "state", "step", "expected"
    actual = report(
        predictions.status_forecast,
        MonthRange(MAY, JUNE),
        columns=output_cols,
        subscription_log=log,
    )
    expected_active = [round(0.5**step, 9) for step in range(13)]
    assert [row[2] for row in actual] == pytest.approx(
        expected_active + [2 - active for active in expected_active]
    )


def test_arr_trend_forecast(report):
    amounts = {APRIL: 700, MAY: 800, JUNE: 300}
    log = [
        make_subscription("s", str(month), plan_amount=amount)
        for month, amount in amounts.items()
    ]
    output_cols = "month", "intercept", "slope", "rmse", "forecast_arr_eur"
    actual = report(
        predictions.arr_trend_forecast,
        MonthRange(APRIL, JUNE),
        columns=output_cols,
        subscription_log=log,
    )
    expected_fit = 9600, -2400, pytest.approx(1200 * 2**0.5)
    assert actual == [
        (date(2021, month, 1), *expected_fit, forecast)
        for month, forecast in ((7, 2400), (8, 0), (9, 0))
    ]


@pytest.mark.parametrize(
    ("query", "kind", "nested"),
    [
        (
            current.latest_contract_term,
            "subscription",
            {"contract_term": {"id": "term"}},
        ),
        (
            current.latest_one_off_fees,
            "subscription",
            {"event_based_addons": [{"id": "setup"}]},
        ),
        (current.latest_contacts, "customer", {"contacts": [{"id": "billing"}]}),
        (current.latest_balances, "customer", {"balances": [{"currency_code": "EUR"}]}),
    ],
)
def test_landed_child_rows_exclude_deleted_and_superseded_parents(
    report, query, kind, nested
):
    parent_ids = ("current", "current", "deleted", "superseded", "unlogged")
    landing_lines = make_landing_lines(
        *(
            {"id": parent_id, "updated_at": _to_epoch_seconds(DAY), **nested}
            for parent_id in parent_ids
        )
    )
    log = [
        version("2021-01-01", id="current"),
        version("2021-01-01", id="deleted", deleted=True),
    ]
    tables = {
        f"{kind}_lines": landing_lines,
        f"{kind}_log": [*log, version("2021-08-01", id="superseded")],
    }
    assert report(query, columns=[f"{kind}_id"], **tables) == [
        ("current",),
        ("unlogged",),
    ]


def test_deferred_revenue(report):
    term = {
        "current_term_start": "2021-05-22 18:00",
        "current_term_end": "2021-07-01 06:00",
    }
    log = [
        make_subscription("s", "2021-05-22", **term),
        make_subscription("s", "2021-05-23", plan_amount=4000, **term),
    ]
    log += [
        make_subscription("s", DAY, status="cancelled", **term),
        make_subscription("deleted", DAY, deleted=True, **term),
    ]
    assert report(analytics.deferred_revenue, subscription_log=log) == [
        (MAY, "eu", "EUR", 1, 4000, 1000, 3000),
        (JUNE, "eu", "EUR", 1, 0, 3000, 0),
    ]


def test_receivables_aging(report):
    def make_invoice(invoice_id, invoice_date, amount_due, updated_at=1, **overrides):
        defaults = {"customer_id": "c", "currency_code": "USD"}
        return {
            "id": invoice_id,
            "updated_at": updated_at,
            "date": invoice_date and _to_epoch_seconds(invoice_date),
            "amount_due": amount_due,
            **defaults,
            **overrides,
        }

    first_page = [
        make_invoice("new", "2021-12-02", 100),
        make_invoice("older", "2021-12-01 23:59", 999),
        make_invoice("undated", None, 8),
    ]
    first_page += [
        make_invoice("paid", DAY, 0, updated_at=2),
        make_invoice("void", DAY, 5, deleted=True),
        make_invoice("", DAY, 5),
    ]
    second_page = [
        make_invoice("older", "2021-12-01 23:59", 60),
        make_invoice("paid", DAY, 70),
        make_invoice("void", DAY, 5, updated_at=2),
    ]
    pages = [
        make_api_page(1, first_page, "invoices"),
        make_api_page(2, second_page, "invoices"),
    ]
    assert report(
        analytics.receivables_aging, api_pages=pages, fx_payloads=USD_FX_PAYLOADS
    ) == [
        ("eu", "c", "USD", "0-30", 1, 30, 100, 50),
        ("eu", "c", "USD", "31-60", 1, 31, 60, 30),
        ("eu", "c", "USD", "undated", 1, None, 8, 4),
    ]
