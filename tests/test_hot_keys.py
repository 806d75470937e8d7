"""Test that operators for skewed and oversized groups match the naive result and balance rows across partitions."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, spark_partition_id

from tallylake.functions.periods import MonthRange
from tallylake.operators import skew, timelines
from tallylake.operators.history import purge_deleted_entities
from tallylake.operators.ordering import exact_percentile, with_row_number
from tallylake.operators.snapshot import flag_customers
from tallylake.operators.timelines import Timelines
from tallylake.reports.lifecycle import versions_with_company
from tests.comparison import assert_same_rows
from tests.tables import create_df, table

ROWS = 30000
PARTITIONS = 16


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return a DataFrame with one third hot-key rows and one third null keys, with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", PARTITIONS)
    return session.range(ROWS).selectExpr(
        "id",
        "decode(id % 3, 0, 'hot', 1, NULL, string(id % 1000)) AS key",
        "if(id % 2999 < 3, id, NULL) AS rare",
    )


def _max_partition_share(df: DataFrame, *required_cols: str) -> float:
    partition_sizes = df.groupBy(spark_partition_id()).agg(
        F.count("*").alias("rows"), *map(F.max, required_cols)
    )
    return max(row.rows for row in partition_sizes.collect()) / ROWS


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = (
        skewed.filter("key != '5'").selectExpr("key", "upper(key) AS name").distinct()
    )
    assert_same_rows(
        skew.salted_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_lookup_join_checks_broadcast_size_and_distributes_hot_keys_when_too_large(
    skewed, monkeypatch
):
    lookup_df = skewed.selectExpr("key", "repeat('x', 100) AS name").distinct()
    assert skew.fits_broadcast(lookup_df)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100 * lookup_df.count())
    assert not skew.fits_broadcast(lookup_df)
    assert _max_partition_share(skewed.join(lookup_df, "key", "left"), "name") > 0.33
    assert (
        _max_partition_share(
            skew.lookup_join(skewed.coalesce(1), lookup_df, ["key"]), "name"
        )
        < 0.13
    )


def test_purge_preserves_exact_duplicates_without_skew(skewed, monkeypatch, tmp_path):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    log_df = skewed.selectExpr(
        "coalesce(key, 'gone') AS id",
        "'eu' AS entity",
        "0 AS updated_at_utc",
        "0 AS version_seq",
    )
    log_df.write.parquet(str(tmp_path / "log"))
    deleted_df = log_df.filter("id = 'gone'").select("id", "entity").distinct()
    for source_df in (log_df, skewed.sparkSession.read.parquet(str(tmp_path / "log"))):
        retained_df = purge_deleted_entities(source_df, deleted_df)
        assert_same_rows(retained_df, log_df.filter("id != 'gone'"))
    assert _max_partition_share(retained_df) < 0.13


def test_timelines_match_window_functions_and_split_hot_keys(skewed, monkeypatch):
    monkeypatch.setattr(timelines, "MIN_ROWS_PER_SAMPLE", 10)
    timeline = Timelines(skewed, ["key"], ["id"])
    actual_df = timeline.with_earlier_count(
        timeline.with_previous(skewed, "last_rare", "rare"), "rares", "rare IS NOT NULL"
    )
    window_sql = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = skewed.selectExpr(
        "*",
        f"last(rare, true) {window_sql} AS last_rare",
        f"count(rare) {window_sql} AS rares",
    )
    assert_same_rows(actual_df, expected_df)
    assert (
        _max_partition_share(actual_df, "last_rare", "rares")
        < 0.13
        < 0.33
        < _max_partition_share(expected_df, "rares")
    )


def test_flag_customers_flags_hot_customer_consistently_without_skew(skewed):
    subscriptions_df = skewed.selectExpr(
        "id",
        "key AS customer_id",
        "'eu' AS entity",
        "DATE '2021-06-01' AS month",
        "if(id = 0, 'active', 'cancelled') AS status",
        "TIMESTAMP_NTZ '2021-06-05' AS started_at",
    )
    flagged_df = flag_customers(
        subscriptions_df,
        table(subscriptions_df.sparkSession, "customer_log", []),
        MonthRange.single(2021, 6),
    )
    flag_counts_df = (
        flagged_df.filter("customer_id = 'hot'")
        .groupBy("customer_churn", "customer_new")
        .count()
    )
    assert [tuple(row) for row in flag_counts_df.collect()] == [
        (False, True, ROWS // 3)
    ]
    assert _max_partition_share(flagged_df, "customer_churn") < 0.13


def test_company_join_distributes_hot_subscription_across_partitions(skewed):
    timestamp_exprs = (
        f"TIMESTAMP_NTZ '2021-06-05' AS {name}"
        for name in ("updated_at", "updated_at_utc", "loaded_at")
    )
    log_df = skewed.selectExpr(
        "id AS version_seq",
        "key AS id",
        "key AS customer_id",
        "'eu' entity",
        "'' status",
        *timestamp_exprs,
    )
    enriched_df = versions_with_company(
        log_df, log_df.withColumnRenamed("customer_id", "company"), date(2021, 7, 1)
    )
    assert enriched_df.filter("company = 'hot'").count() == ROWS // 3
    assert _max_partition_share(enriched_df, "company") < 0.13


def test_with_row_number_preserves_order_across_files(skewed, tmp_path):
    with_row_number(skewed, [asc_nulls_last("key"), desc("id")]).write.parquet(
        str(tmp_path / "out")
    )
    rows_by_file = [
        pq.read_table(path).to_pylist() for path in sorted(tmp_path.glob("out/part-*"))
    ]
    written_rows = [row for file_rows in rows_by_file for row in file_rows]
    expected = sorted(
        skewed.collect(), key=lambda row: (row.key is None, row.key, -row.id)
    )
    assert [(row["position"], row["id"]) for row in written_rows] == [
        (n, row.id) for n, row in enumerate(expected, 1)
    ]
    assert max(map(len, rows_by_file)) / ROWS < 0.13


@pytest.mark.parametrize("percent", [1, 50, 99, 100])
def test_exact_percentile_matches_nearest_rank(spark, percent):
    rng = random.Random(percent)
    groups = {
        size: [
            rng.choice([0, 4095, 4096, rng.randint(-9999, 99999)]) for _ in range(size)
        ]
        for size in (1, 100, 777)
    }
    counts = [
        (size, value, count)
        for size, group in groups.items()
        for value, count in Counter(group).items()
    ]
    actual_df = exact_percentile(
        create_df(spark, "size int, lag bigint, n bigint", counts),
        ["size"],
        "lag",
        "n",
        percent,
    )
    assert dict(actual_df.collect()) == {
        size: sorted(group)[math.ceil(percent * size / 100) - 1]
        for size, group in groups.items()
    }
