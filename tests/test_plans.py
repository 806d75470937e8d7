"""Test the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from tallylake.functions.periods import MonthRange
from tallylake.operators.history import current_state
from tallylake.operators.nested import build_raw_table
from tallylake.operators.records import IS_ACCEPTED, scan_landing_jsonl
from tallylake.plans.monthly import build_snapshots
from tallylake.queries.inputs import load_priced_versions, read_lookups
from tallylake.queries.registry import get_all_queries
from tallylake.schema import SUBSCRIPTION_LAYOUT
from tallylake.sources.folder import read_history, read_table


def _explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that plans as if every table were too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.maxMetadataStringLength", 10000)
    return session


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.001"


def test_current_state_partially_deduplicates_before_shuffle(large, folder):
    plan = _explain_plan(current_state(read_history(large, folder)["subscriptions"]))
    assert plan.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .*, Partial", plan.partition("Exchange")[2])


def test_pricing_joins_add_no_shuffles_beyond_four_aggregations(large, folder):
    assert (
        _explain_plan(load_priced_versions(read_history(large, folder))).count(
            "Exchange"
        )
        == 4
    )


def test_normalisation_parses_lines_once_without_shuffling_them(large, folder):
    lookups = read_lookups(large, folder)
    scanned_df = scan_landing_jsonl(
        read_table(large, folder, "subscription_lines"),
        lookups.sites,
        SUBSCRIPTION_LAYOUT,
    )
    for name in ("subscriptions", "addons", "contract_term", "one_off_fees", "coupons"):
        raw_df = build_raw_table(
            name,
            scanned_df.filter(IS_ACCEPTED),
            SUBSCRIPTION_LAYOUT,
            lookups.coupon_catalog,
        )
        catalog_shuffles = int(name == "coupons")
        assert (
            _explain_plan(raw_df).count("from_json"),
            _explain_plan(raw_df).count("Exchange hash"),
        ) == (1, catalog_shuffles)


def test_snapshot_prices_once_and_pushes_down_month_filter(large, folder):
    plan = _explain_plan(
        build_snapshots(read_history(large, folder), MonthRange.single(2021, 6))
    )
    scans = {
        log: re.findall(rf"FileScan .*/{log}_log.*", plan)
        for log in ("subscription", "addon", "coupon")
    }
    assert len(scans["addon"]) == len(scans["coupon"]) == 1
    assert all(
        "LessThanOrEqual(updated_at_utc" in scan
        for log_scans in scans.values()
        for scan in log_scans
    )
    assert "invoice_notes" not in plan


def _count_shuffled_rows(node) -> int:
    """Count the rows written by the exchanges closest to the addon and coupon scans."""
    children = [node.children().apply(i) for i in range(node.children().size())]
    descendant_rows = sum(map(_count_shuffled_rows, children))
    if (
        not descendant_rows
        and node.nodeName() == "Exchange"
        and re.search("addon_log|coupon_log", node.toString())
    ):
        return node.metrics().apply("shuffleRecordsWritten").value()
    return descendant_rows


def test_shuffled_child_rows_are_proportional_to_snapshot_size(large, data_root):
    history = read_history(large, f"{data_root}/sf0.01")
    snapshot_df = build_snapshots(history, MonthRange.single(2021, 6))
    snapshot_count = len(snapshot_df.collect())
    child_count = history["addons"].count() + history["coupons"].count()
    assert (
        0
        < _count_shuffled_rows(snapshot_df._jdf.queryExecution().executedPlan())
        < 1.2 * snapshot_count
        < child_count / 5
    )


@pytest.mark.parametrize(
    "name",
    [
        "arr_bridge",
        "cohort_retention",
        "top_customers",
        "late_data_restatement",
        "plan_changes",
        "customer_at_version",
    ],
)
def test_reports_avoid_python_udfs_use_equi_joins_and_prune_inputs(large, folder, name):
    plan = _explain_plan(get_all_queries()[name](large, folder))
    assert not re.search("Python|Cartesian|NestedLoop|coupon_log|invoice_notes", plan)
