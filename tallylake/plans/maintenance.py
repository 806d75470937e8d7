"""Raw log maintenance: compaction and purging of deleted entities.

Run these between loads. Each rewrite creates a new generation of the table; files from the previous generation are
left to expire under the storage retention policy.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallylake.functions.sql import with_columns, named_columns, total, union_all
from tallylake.operators.history import (
    deleted_ids,
    dedupe_reloaded_rows,
    purge_deleted_entities,
)
from tallylake.plans.running import run_concurrently
from tallylake.schema import ENTITY_KEY, RAW_TABLES
from tallylake.sources.folder import History
from tallylake.sources.lake import Lake
from tallylake.storage import stage


def _open_version_logs(history: History) -> dict[str, DataFrame]:
    """Open all history tables except the exchange rates up front, pinning each to its current files."""
    return {name: history[name] for name in history if name in RAW_TABLES}


def compact_raw_logs(lake: Lake, history: History) -> DataFrame:
    """Rewrite the logs without duplicates from overlapping downloads, and return row counts per table and site."""

    def compact_log(name: str, log_df: DataFrame) -> DataFrame:
        # Sort by time within each file to preserve data skipping for time-range scans.
        lake.raw[name].rewrite(
            dedupe_reloaded_rows(log_df).sortWithinPartitions(
                "entity", "updated_at_utc"
            )
        )
        before_df = log_df.selectExpr("entity", "true AS is_before")
        after_df = lake.raw[name].read().selectExpr("entity", "false AS is_before")
        return with_columns(before_df.unionByName(after_df), table_name=f"'{name}'")

    audit_dfs = run_concurrently(
        lake.spark,
        [
            partial(compact_log, name, log_df)
            for name, log_df in _open_version_logs(history).items()
        ],
    )
    agg_exprs = named_columns(
        rows_before="count_if(is_before)", rows_after="count_if(NOT is_before)"
    )
    return union_all(audit_dfs).groupBy("table_name", "entity").agg(*agg_exprs)


def purge_raw_logs(lake: Lake, history: History) -> DataFrame:
    """Rewrite the logs, removing all versions and child rows of any id that was ever deleted.

    Returns the number of rows kept, rows removed and ids removed, per table and site.
    """
    logs = _open_version_logs(history)
    parent_names = [name for name in logs if RAW_TABLES[name].parent is None]
    staged_dfs = run_concurrently(
        lake.spark, [partial(stage, deleted_ids(logs[name])) for name in parent_names]
    )
    deleted_ids_by_table = dict(zip(parent_names, staged_dfs))

    def purge_log(name: str, log_df: DataFrame) -> DataFrame:
        table = RAW_TABLES[name]
        deleted_ids_df = deleted_ids_by_table[table.parent or name]
        lake.raw[name].rewrite(
            purge_deleted_entities(log_df, deleted_ids_df, table.id_column)
        )
        id_counts_df = log_df.groupBy(*named_columns(id=table.id_column), "entity").agg(
            *named_columns(removed="count(*)")
        )
        removed_df = id_counts_df.join(
            deleted_ids_df, list(ENTITY_KEY), "left_semi"
        ).selectExpr("entity", "0 AS kept", "removed")
        retained_df = (
            lake.raw[name].read().selectExpr("entity", "1 AS kept", "NULL AS removed")
        )
        return with_columns(removed_df.unionByName(retained_df), table_name=f"'{name}'")

    audit_dfs = run_concurrently(
        lake.spark, [partial(purge_log, name, log_df) for name, log_df in logs.items()]
    )
    agg_exprs = named_columns(
        rows_kept=total("kept"),
        rows_removed=total("removed"),
        ids_removed="count(removed)",
    )
    return union_all(audit_dfs).groupBy("table_name", "entity").agg(*agg_exprs)
