"""Test restarting jobs that fail after writing their output but before committing it.

All pages and lines, including the truncated ones, are synthetic.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from tallylake.functions.periods import MonthRange
from tallylake.operators.history import drop_tombstones
from tallylake.operators.records import parse_record_headers
from tallylake.plans import maintenance, monthly
from tallylake.plans.invoices import load_invoices
from tallylake.plans.latest import (
    get_latest_records,
    rebuild_latest_tables,
    write_latest_table,
)
from tallylake.queries.inputs import load_priced_versions
from tallylake.queries.registry import load_expected_sql
from tallylake.sources.batches import CommitLog
from tallylake.sources.folder import LOG_TABLES, read_history, read_table
from tallylake.sources.lake import Lake
from tallylake.streaming import versions
from tests.comparison import assert_same_rows
from tests.odd_tables import EdgeCaseTableGenerator
from tests.tables import (
    make_landing_lines,
    make_api_page,
    make_subscription,
    table,
    values,
    write_tables,
)

NEW_EPOCH_SECONDS = 1612915200
INJECTED_FAILURE_MESSAGE = "stopped by the test"


@pytest.fixture
def until_done(monkeypatch) -> Callable[[Callable[[], object]], int]:
    """Fail each commit's first attempt and return a runner that retries a job to completion and counts failures."""
    attempted_commits = set()
    original_commit = CommitLog.commit

    def fail_once(commit_log: CommitLog, batch: object) -> None:
        if (commit_log.path, batch) not in attempted_commits:
            attempted_commits.add((commit_log.path, batch))
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_commit(commit_log, batch)

    def run_with_retries(job: Callable[[], object]) -> int:
        for failure_count in range(20):
            try:
                job()
            except Exception as error:
                if INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
            else:
                return failure_count
        raise AssertionError("the job makes no progress")

    monkeypatch.setattr(CommitLog, "commit", fail_once)
    return run_with_retries


@pytest.fixture(scope="module")
def odd_rows() -> dict[str, list[dict]]:
    return EdgeCaseTableGenerator(seed=7).all()


@pytest.fixture(scope="module")
def odd_folder(odd_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


def _files(lake: Lake, *zones: str) -> set[Path]:
    return {
        file
        for zone in zones
        for file in Path(urlsplit(lake.root).path, zone).rglob("part-*")
    }


def test_invoices_are_appended_exactly_once(spark, lake, until_done):
    pages_df = table(
        spark,
        "api_pages",
        [
            make_api_page(
                1, [{"id": "i", "updated_at": 0, "date": 0}, {"id": "j"}], "invoices"
            )
        ],
    )
    assert [until_done(lambda: load_invoices(lake, pages_df)) for _ in range(2)] == [
        1,
        0,
    ]
    assert values(lake.invoices.read(), "id") == ["i"]
    assert values(lake.quarantine["invoices"].read(), "position", "verdict") == [
        (1, "bad_updated_at")
    ]


def test_failed_rebuild_leaves_published_table_unchanged(spark, lake):
    old_df, new_df = (
        table(
            spark,
            "subscription_log",
            [make_subscription(subscription_id, "2021-01-01")],
        )
        for subscription_id in ("old", "new")
    )
    rebuild_latest_tables(lake, {"subscriptions": old_df})
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        write_latest_table(
            lake,
            "subscriptions",
            new_df.repartition(2).filter(
                f"raise_error(concat('{INJECTED_FAILURE_MESSAGE}', rand())) IS NULL"
            ),
        )
    spark.catalog.refreshTable(f"{lake.database}.latest_subscriptions")
    assert values(lake.published("latest_subscriptions"), "id") == ["old"]
    rebuild_latest_tables(lake, {"subscriptions": new_df})
    assert values(lake.published("latest_subscriptions"), "id") == ["new"]


def test_month_close_interrupted_before_report_can_be_rerun(spark, lake, tmp_path):
    history = read_history(
        spark,
        write_tables(tmp_path, subscription_log=[make_subscription("s", "2021-01-01")]),
    )
    june = MonthRange.single(2021, 6)
    with pytest.raises(FileNotFoundError, match="2021-06"):
        monthly.write_reports(lake, june)
    monthly.write_snapshots(lake, history, june)
    for _ in range(2):
        assert values(
            monthly.close_months(lake, history, june), "arr_excl_discount"
        ) == [12000]
        assert values(lake.published(monthly.REPORT_TABLE), "month", "arr_eur") == [
            ("2021-06", 120)
        ]


def test_compaction_preserves_results_and_is_idempotent(spark, lake, odd_folder):
    history = read_history(spark, odd_folder)
    assert (
        not maintenance.compact_raw_logs(lake, history)
        .filter("rows_after < rows_before")
        .isEmpty()
    )
    assert (
        maintenance.compact_raw_logs(lake, lake.history)
        .filter("rows_after != rows_before")
        .isEmpty()
    )
    for name in LOG_TABLES:
        expected_df = get_latest_records(history, name)
        assert_same_rows(
            get_latest_records(lake.history, name).select(*expected_df.columns),
            expected_df,
        )
    assert_same_rows(
        load_priced_versions(lake.history).select(
            *load_priced_versions(history).columns
        ),
        load_priced_versions(history),
    )
