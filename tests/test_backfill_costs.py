"""Tests that backfills minimize full-row shuffles and return the same rows as plain joins."""

from __future__ import annotations

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tallylake.functions.periods import MonthRange
from tallylake.operators.skew import partitioned_left_join
from tallylake.plans.monthly import build_snapshots, write_reports, write_snapshots
from tallylake.sources.folder import read_history
from tallylake.sources.lake import Lake
from tests.comparison import assert_same_rows
from tests.tables import create_df, make_subscription, values, write_tables

SPRING = MonthRange(date(2021, 3, 1), date(2021, 6, 1))


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins and AQE disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture(scope="module")
def history(large, tmp_path_factory):
    log = [
        make_subscription(f"s{n}", f"2021-0{month}-15", plan_amount=100 * month)
        for n in range(200)
        for month in (3, 5)
    ]
    return read_history(
        large, write_tables(tmp_path_factory.mktemp("logs"), subscription_log=log)
    )


def _count_exchanges_with_column(node, column: str) -> int:
    children = [node.children().apply(i) for i in range(node.children().size())]
    is_match = node.nodeName() == "Exchange" and column in node.schema().catalogString()
    return is_match + sum(
        _count_exchanges_with_column(child, column) for child in children
    )


def _count_full_row_shuffles(job) -> int:
    """Run the job and count the shuffles in its write plans that include a pass-through column."""
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        job()
    plans = (
        call.args[0]._df._jdf.queryExecution().executedPlan()
        for call in parquet_spy.call_args_list
    )
    return sum(_count_exchanges_with_column(plan, "po_number") for plan in plans)


def test_partitioned_left_join_matches_plain_left_join(spark):
    left_df = create_df(
        spark,
        "key string, part int, own int",
        [("a", 0, 1), ("a", 0, 1), ("a", 1, None), (None, 0, 2)],
    )
    right_df = create_df(
        spark,
        "key string, part int, name string",
        [("a", 0, "A"), ("b", 0, None), (None, 0, "none")],
    )
    join_keys = ["key", "part"]
    assert_same_rows(
        partitioned_left_join(left_df, right_df, join_keys, ["part"]),
        left_df.join(right_df, join_keys, "left"),
    )


def test_reports_shuffle_full_rows_once_and_limit_file_count(large, history):
    lake = Lake.temporary(large)
    write_snapshots(lake, history, SPRING)
    assert _count_full_row_shuffles(lambda: write_reports(lake, SPRING)) == 1
    reports = lake.reports.read(SPRING)
    changes = values(
        reports.groupBy("month", "arr_diff").count(), "month", "arr_diff", "count"
    )
    assert changes == [
        (month, change, 200) for month, change in zip(SPRING, [None, 0, 24, 0])
    ]
    assert len(reports.inputFiles()) <= 16


def test_snapshots_shuffle_full_rows_twice_and_limit_file_count(large, history):
    lake = Lake.temporary(large)
    assert _count_full_row_shuffles(lambda: write_snapshots(lake, history, SPRING)) == 2
    snapshots = lake.snapshots.read(SPRING)
    assert snapshots.count() == 800 and len(snapshots.inputFiles()) <= 16


def test_snapshot_columns_and_flags_come_from_same_source_row(spark, tmp_path):
    reload_times = {"updated_at": "2021-06-01 01:00", "loaded_at": "2021-07-01"}
    log = [
        make_subscription("moved", "2021-05-31 23:00", plan_id="first download"),
        make_subscription(
            "moved", "2021-05-31 23:00", plan_id="last download", **reload_times
        ),
        make_subscription("tied", "2021-06-15", status="active"),
        make_subscription("tied", "2021-06-15", status="cancelled"),
        make_subscription("unnumbered", "2021-06-15", version_seq=None),
    ]
    snapshots = build_snapshots(
        read_history(spark, write_tables(tmp_path, subscription_log=log)), SPRING
    )
    snapshots = snapshots.selectExpr(
        "*", "customer_churn = (status = 'cancelled') AS agrees"
    )
    assert values(snapshots, "id", "month", "plan_id", "agrees") == [
        ("moved", SPRING.last, "last download", True),
        ("tied", SPRING.last, "basic", True),
        ("unnumbered", SPRING.last, "basic", True),
    ]
