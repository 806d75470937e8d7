"""Queries that replay the full stored history through each streaming job and return its final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.sql import union_all
from tallylake.operators.records import parse_record_headers
from tallylake.queries.inputs import read_lookups
from tallylake.schema import CUSTOM_FIELD_TABLES, VERSION_FIELDS
from tallylake.sources.folder import read_history, read_lines
from tallylake.sources.lake import Lake
from tallylake.sources.landing_files import landed_lines
from tallylake.streaming import current, ingest, versions
from tallylake.streaming.running import replay_rows, replay_table


def stream_land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API pages into the landing zone, deduplicating by record version, and return the landed records."""
    lake = Lake.temporary(spark)
    ingest.stream_land_pages(
        lake, replay_table(spark, data_dir, "api_pages")
    ).awaitTermination()
    return parse_record_headers(
        landed_lines(lake), keep=["entity", "endpoint"]
    ).selectExpr(
        "entity",
        "endpoint",
        "id",
        "updated_at",
        "coalesce(resource_version, 0) AS version_seq",
    )


def stream_landing_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise landing files as they arrive, and return each parent row with its child row count."""
    lake = Lake.temporary(spark)
    lines = replay_rows(read_lines(spark, data_dir), file_format="json")
    ingest.stream_landing_to_raw(
        lake, lines, read_lookups(spark, data_dir)
    ).awaitTermination()

    def with_child_counts(endpoint: str) -> DataFrame:
        child_tables = [
            child
            for child in lake.children[endpoint]
            if child != CUSTOM_FIELD_TABLES[endpoint]
        ]
        child_rows = union_all(
            lake.history[child].select("line_id") for child in child_tables
        )
        return (
            lake.history[endpoint]
            .join(child_rows.groupBy("line_id").count(), "line_id", "left")
            .selectExpr(
                f"'{endpoint}' AS endpoint",
                "line_id",
                "entity",
                "id",
                *VERSION_FIELDS,
                "coalesce(count, 0) AS child_rows",
            )
        )

    return union_all(map(with_child_counts, lake.layouts))


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest subscription state from a stream of versions, handling late rows and tombstones."""
    lake = Lake.temporary(spark)
    current.stream_latest_state(
        lake, replay_table(spark, data_dir, "subscription_log")
    ).awaitTermination()
    return current.latest_state_table(lake).read()


def stream_priced_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price subscription versions whose addon and coupon rows arrive on separate streams, in any order."""
    lake = Lake.temporary(spark)
    logs = [
        replay_table(spark, data_dir, name)
        for name in ("subscription_log", "addon_log", "coupon_log")
    ]
    versions.stream_priced_history(lake, *logs).awaitTermination()
    return versions.priced_history_table(lake).read()


def stream_live_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of live subscriptions and their ARR per site and plan."""
    lake = Lake.temporary(spark)
    log = replay_table(spark, data_dir, "subscription_log")
    current.stream_live_arr(lake, log, read_history(spark, data_dir)).awaitTermination()
    return current.read_live_arr(lake)


def stream_churn_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a watchlist of churning customers."""
    lake = Lake.temporary(spark)
    current.stream_churn_watchlist(
        lake, replay_table(spark, data_dir, "subscription_log")
    ).awaitTermination()
    return current.churn_watchlist_table(lake).read()


def stream_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct subscription changes and deletions per site and day as they arrive."""
    lake = Lake.temporary(spark)
    versions.stream_daily_changes(
        lake, replay_table(spark, data_dir, "subscription_log")
    ).awaitTermination()
    return versions.daily_changes_table(lake).read()
