"""Test that a micro-batch reads only the affected partitions instead of scanning all stored stream state."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallylake.operators import skew
from tallylake.schema import fields
from tallylake.sources import batches
from tallylake.sources.batches import CompactingLog
from tallylake.sources.folder import INPUT_TABLES, read_history
from tallylake.streaming import current, versions
from tallylake.streaming.running import read_table_stream
from tests.tables import (
    create_arrow_table,
    create_df,
    make_subscription,
    values,
    version,
    write_tables,
)

LOGS = ("subscription_log", "addon_log", "coupon_log")


@pytest.fixture(params=["keys fit a broadcast", "keys do not fit"])
def either_size(request, monkeypatch):
    if "not" in request.param:
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)


def _write_batch_and_open_streams(spark, folder: Path, batch_id: int, **rows) -> list:
    for name in LOGS:
        (folder / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            create_arrow_table(INPUT_TABLES[name], rows.get(name, ())),
            folder / f"{name}.parquet/{batch_id}.parquet",
        )
    return [read_table_stream(spark, str(folder), name) for name in LOGS]


def test_late_arriving_row_scans_only_its_own_period_partition(
    spark, lake, tmp_path, monkeypatch, either_size
):
    scanned_dfs = []
    original_read_all = CompactingLog.read_all
    monkeypatch.setattr(
        CompactingLog,
        "read_all",
        lambda *args: scanned_dfs.append(original_read_all(*args)) or scanned_dfs[-1],
    )
    monthly_versions = [
        make_subscription("s", f"2020-{month:02}-05") for month in range(1, 13)
    ]
    late_addon = version("2020-01-05", subscription_id="s", amount=500)
    micro_batches = {"subscription_log": monthly_versions}, {
        "subscription_log": [make_subscription("s", "2021-01-05")],
        "addon_log": [late_addon],
    }
    for batch_id, rows in enumerate(micro_batches):
        versions.stream_priced_history(
            lake, *_write_batch_and_open_streams(spark, tmp_path, batch_id, **rows)
        ).awaitTermination()
    expected_partitions = {
        f"period={(date(year, 1, 5) - date(1970, 1, 1)).days // 32}"
        for year in (2020, 2021)
    }
    assert {
        Path(file).parent.name for file in scanned_dfs[-1].inputFiles()
    } == expected_partitions
    assert values(versions.priced_history_table(lake).read(), "total_mrr") == [
        1000
    ] * 12 + [1500]


def test_state_lookup_reads_only_matching_buckets(spark, lake, either_size):
    table = lake.live_table(
        "state", fields("owner bigint, id bigint"), ["id", "owner"], bucket_by=["owner"]
    )
    table.upsert(spark.range(600).selectExpr("id", "id % 200 AS owner"), 1)
    table.upsert(
        create_df(spark, "owner bigint, id bigint", [(7, 207), (8, 8)]),
        2,
        remove_where="true",
    )
    lookup_df = create_df(spark, "owner bigint", [(7,)])
    for result_df in (
        table.read(matching=lookup_df),
        table.read_at_least(2, lookup_df),
    ):
        assert sorted(values(result_df, "id")) == [7, 407]
        assert len({Path(file).parent.name for file in result_df.inputFiles()}) == 1


def test_old_batches_are_compacted_into_fewer_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_MERGE", 2)
    log = CompactingLog(spark, str(tmp_path), fields("id bigint"))
    for batch_id in range(1, 8):
        log.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            range(1, batch_id),
            batch_id,
        )
        result_df = log.read_all(range(1, batch_id + 1))
        assert values(result_df, "id") == list(range(1, batch_id + 1))
        assert (
            len({Path(file).parent for file in result_df.inputFiles()})
            == batch_id.bit_count()
        )


def test_infinite_or_huge_arr_is_aggregated_and_can_be_retracted(
    spark, lake, tmp_path, tmp_path_factory
):
    coupon_fields = {
        "id": "A",
        "status": "active",
        "discount_type": "percentage",
        "apply_on": "invoice_amount",
    }
    percentages = {"endless": float("-inf"), "huge": -1e30}
    coupons = [
        version(
            "2021-01-01",
            subscription_id=subscription_id,
            discount_percentage=pct,
            **coupon_fields,
        )
        for subscription_id, pct in percentages.items()
    ]
    lookups = read_history(
        spark, write_tables(tmp_path_factory.mktemp("lookups"), coupon_log=coupons)
    )
    for batch_id, expected in enumerate(([float("inf"), 1.2e32], [12000, 12000]), 1):
        rows = [
            make_subscription(name, f"2021-01-0{batch_id}", plan_id=name)
            for name in percentages
        ]
        subscription_stream, *_ = _write_batch_and_open_streams(
            spark, tmp_path, batch_id, subscription_log=rows
        )
        current.stream_live_arr(lake, subscription_stream, lookups).awaitTermination()
        totals = dict(
            values(current.read_live_arr(lake), "plan_id", "arr_discount_eur")
        )
        assert totals == pytest.approx(dict(zip(percentages, expected)))
