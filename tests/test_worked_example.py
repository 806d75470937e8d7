"""End-to-end tests of two monthly closes on synthetic data, with hand-calculated expected values."""

from __future__ import annotations

from datetime import date

import pytest

from tallylake.functions.periods import MonthRange
from tallylake.plans.monthly import REPORT_TABLE, close_months
from tallylake.sources.folder import read_history
from tallylake.sources.lake import Lake
from tests.tables import (
    make_fx_payload,
    make_subscription,
    values,
    version,
    write_tables,
)

JANUARY = MonthRange.single(2021, 1)
FEBRUARY = MonthRange.single(2021, 2)

_COLUMNS = (
    "customer_id",
    "currency_code",
    "status",
    "started_at",
    "current_term_start",
    "current_term_end",
    "billing_period",
    "billing_period_unit",
    "plan_amount",
)
_VERSIONS = [
    (
        "s1",
        "2021-01-05",
        "c1",
        "EUR",
        "active",
        "2020-06-01",
        "2020-06-01",
        "2021-06-01",
        1,
        "year",
        120000,
    ),
    (
        "s1",
        "2021-02-10",
        "c1",
        "EUR",
        "active",
        "2020-06-01",
        "2020-06-01",
        "2021-06-01",
        1,
        "year",
        120000,
    ),
    (
        "s1",
        "2021-03-01",
        "c1",
        "EUR",
        "cancelled",
        "2020-06-01",
        "2020-06-01",
        "2021-06-01",
        1,
        "year",
        120000,
    ),
    (
        "s2",
        "2021-01-15",
        "c2",
        "USD",
        "active",
        "2020-10-15",
        "2021-01-15",
        "2021-04-15",
        3,
        "month",
        30000,
    ),
    (
        "s3",
        "2021-01-10",
        "c3",
        "GBP",
        "active",
        "2020-02-10",
        "2021-01-10",
        "2021-02-10",
        1,
        "month",
        8000,
    ),
    (
        "s3",
        "2021-02-10",
        "c3",
        "GBP",
        "cancelled",
        "2020-02-10",
        "2021-01-10",
        "2021-02-10",
        1,
        "month",
        8000,
    ),
    (
        "s4",
        "2021-02-03",
        "c4",
        "EUR",
        "active",
        "2021-02-03",
        "2021-02-03",
        "2021-03-03",
        1,
        "month",
        5000,
    ),
    (
        "s5",
        "2021-02-20",
        "c1",
        "EUR",
        "non_renewing",
        "2021-02-20",
        "2021-02-20",
        "2022-02-20",
        1,
        "year",
        24000,
    ),
    ("s6", "2021-02-25", "c5", "EUR", "future", None, None, None, 1, "year", 60000),
]


def _coupon(
    subscription_id: str, timestamp: str, coupon_id: str, **overrides: object
) -> dict:
    defaults = {
        "status": "active",
        "discount_type": "percentage",
        "apply_on": "invoice_amount",
    }
    return version(
        timestamp,
        subscription_id=subscription_id,
        id=coupon_id,
        **(defaults | overrides),
    )


@pytest.fixture(scope="module")
def closed(spark, tmp_path_factory) -> Lake:
    input_dir = write_tables(
        tmp_path_factory.mktemp("example"),
        subscription_log=[
            *(
                make_subscription(sub_id, ts, **dict(zip(_COLUMNS, fields)))
                for sub_id, ts, *fields in _VERSIONS
            ),
            make_subscription("s7", "2021-02-12", customer_id="c6", deleted=True),
        ],
        addon_log=[
            version("2021-02-10", subscription_id="s1", id="a1", amount=12000),
            version("2021-02-10", subscription_id="s1", id="a2", amount=12000),
            version("2021-01-15", subscription_id="s2", id="a1", amount=6000),
        ],
        coupon_log=[
            _coupon("s1", "2021-02-10", "PCT10", discount_percentage=10.0),
            _coupon(
                "s2",
                "2021-01-15",
                "ITEM50",
                discount_percentage=50.0,
                apply_on="each_specified_item",
            ),
            _coupon(
                "s4",
                "2021-02-03",
                "FIX1000",
                discount_type="fixed_amount",
                discount_amount=1000,
            ),
            _coupon(
                "s5", "2021-02-20", "OLD", discount_percentage=20.0, status="archived"
            ),
        ],
        customer_log=[
            version("2020-01-01", id=f"c{number}", company=f"Firm {number}")
            for number in range(1, 7)
        ],
        fx_payloads=[
            make_fx_payload(1, "2021-02-01", USD=1.25, GBP=0.8),
            make_fx_payload(2, "2021-03-01", USD=1.6, GBP=0.8),
        ],
    )
    lake = Lake.temporary(spark)
    for month in (JANUARY, FEBRUARY):
        close_months(lake, read_history(spark, input_dir), month)
    return lake


def test_kpis(closed):
    kpis_df = closed.kpis.read(MonthRange(JANUARY.first, FEBRUARY.last))
    columns = [
        "subscriptions",
        "arr_excl_discount",
        "arr_incl_discount",
        "mrr_excl_discount",
        "mrr_incl_discount",
    ]
    assert values(
        kpis_df, "month", *columns, "churned", "new_clients", "cross_sell"
    ) == [
        (date(2021, 1, 1), 3, 355200, 307200, 29600, 25600, 0, 0, 0),
        (date(2021, 2, 1), 6, 318000, 254100, 26500, 21175, 120000, 60000, 24000),
    ]


def test_snapshot_rows(closed):
    metric_columns = [
        "total_plan_value",
        "total_discount_value",
        "total_arr",
        "rate",
        "arr_eur",
        "arr_discount_eur",
    ]
    flag_columns = ["customer_churn", "subscription_new", "customer_new"]
    assert values(
        closed.snapshots.read(FEBRUARY), "id", "company", *metric_columns, *flag_columns
    ) == [
        ("s1", "Firm 1", 144000, 14400, 144000, 1, 144000, 129600, False, False, False),
        (
            "s2",
            "Firm 2",
            36000,
            15000,
            144000,
            0.625,
            90000,
            52500,
            False,
            False,
            False,
        ),
        ("s3", "Firm 3", 8000, 0, 96000, 1.25, 120000, 120000, True, False, False),
        ("s4", "Firm 4", 5000, 1000, 60000, 1, 60000, 48000, False, True, True),
        ("s5", "Firm 1", 24000, 0, 24000, 1, 24000, 24000, False, True, False),
        ("s6", "Firm 5", 60000, 0, 60000, 1, 60000, 60000, False, False, False),
    ]


def test_movement_is_in_major_units(closed):
    assert values(
        closed.reports.read(FEBRUARY), "id", "plan_amount", "rx_result", "arr_diff_eur"
    ) == [
        ("s1", 1200, 0, 240),
        ("s2", 300, -252, 0),
        ("s3", 80, 0, 0),
        ("s4", 50, None, None),
        ("s5", 240, None, None),
        ("s6", 600, None, None),
    ]


def test_first_month_is_published_with_null_previous_month_arr(closed):
    january_df = closed.published(REPORT_TABLE).filter("month = '2021-01'")
    assert values(january_df, "id", "total_arr_prev_month") == [
        ("s1", None),
        ("s2", None),
        ("s3", None),
    ]
