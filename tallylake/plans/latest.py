"""Build current-state tables by full rebuild from history or by incremental merge."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallylake.functions.sql import with_columns
from tallylake.operators.history import (
    current_children,
    current_state,
    latest_or_tombstone,
)
from tallylake.operators.rates import latest_fx_rates
from tallylake.plans.running import computed_once, run_concurrently
from tallylake.schema import (
    ENTITY_KEY,
    LOAD_FIELDS,
    RAW_TABLES,
    SUBSCRIPTION_FIELDS,
    VERSION_FIELDS,
    VERSION_ORDER,
    fields,
)
from tallylake.sources.folder import History
from tallylake.sources.lake import Lake
from tallylake.sources.upserts import UpsertTable

# Tie-break duplicates of a version: prefer the most recently loaded log row (null line_id), then the lowest line_id.
# This is a total ordering, so the merge is idempotent and independent of how changes are batched.
_MERGE_ORDER = (*VERSION_ORDER, "line_id IS NULL", "~line_id", "loaded_at")


def get_latest_records(
    history: History, name: str, ready: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return the current state of a raw table. Child tables keep only the rows of current parent versions.

    ``ready`` holds already-built latest tables, to avoid recomputing a parent's current state.
    """
    if name == "fx_rates":
        return latest_fx_rates(history[name])
    table = RAW_TABLES.get(name)
    log_df = history[name]
    if table is None or table.id_column not in log_df.columns:
        raise ValueError(
            f"the table {name!r} has neither a key of its own nor that of a parent"
        )
    if table.parent is None:
        return current_state(log_df)
    parent_df = (
        ready[table.parent] if ready else get_latest_records(history, table.parent)
    )
    return current_children(log_df, table, parent_df)


def overwrite_latest(
    lake: Lake,
    history: History,
    name: str,
    ready: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Fully overwrite a latest table and return the stored result."""
    return write_latest_table(lake, name, get_latest_records(history, name, ready))


def write_latest_table(lake: Lake, name: str, df: DataFrame) -> DataFrame:
    """Write a latest table as a new generation, so that a failed write cannot corrupt the published one."""
    generations = lake.latest_generations(name)
    next_generation = generations.last() + 1
    df.write.mode("overwrite").parquet(lake.latest_path(name, next_generation))
    generations.commit(next_generation)
    return lake.spark.read.schema(df.schema).parquet(
        lake.latest_path(name, next_generation)
    )


def rebuild_latest_tables(lake: Lake, history: History) -> None:
    """Rebuild the current state of every table in the history and publish it as ``latest_<table>``.

    Child tables are joined to the stored parent tables, so each parent's state is computed only once and no child
    rows are orphaned.
    """
    child_names = [
        name for name in history if name in RAW_TABLES and RAW_TABLES[name].parent
    ]
    top_level_names = [name for name in history if name not in child_names]
    stored_dfs = run_concurrently(
        lake.spark,
        [partial(overwrite_latest, lake, history, name) for name in top_level_names],
    )
    ready = dict(zip(top_level_names, stored_dfs))
    run_concurrently(
        lake.spark,
        [partial(overwrite_latest, lake, history, name, ready) for name in child_names],
    )
    run_concurrently(
        lake.spark,
        [
            partial(lake.publish, f"latest_{name}", lake.latest_path(name))
            for name in history
        ],
    )


def merged_subscriptions(lake: Lake) -> UpsertTable:
    """Return the target table of ``merge_subscriptions``. Deleted ids are retained as tombstones."""
    columns = (
        fields("entity string, id string")
        | VERSION_FIELDS
        | LOAD_FIELDS
        | SUBSCRIPTION_FIELDS
    )
    return lake.live_table("merged_subscriptions", columns, ENTITY_KEY)


def merge_subscriptions(lake: Lake, changes_df: DataFrame) -> None:
    """Upsert subscription rows into the current-state table, writing only the ids whose state changed.

    Rows without a ``line_id``, such as raw log rows, serve as the initial load.
    """
    table = merged_subscriptions(lake)
    if "line_id" not in changes_df.columns:
        changes_df = with_columns(changes_df, line_id="cast(NULL AS bigint)")
    source_df = latest_or_tombstone(changes_df.select(*table.columns), _MERGE_ORDER)
    version = table.version()
    if not version:
        table.upsert(source_df, 1)
        return
    with computed_once(source_df):
        target_df = table.read(version, matching=source_df.select(*ENTITY_KEY))
        candidates_df = with_columns(source_df, is_stored="false").unionByName(
            with_columns(target_df, is_stored="true")
        )
        latest_df = latest_or_tombstone(candidates_df, [*_MERGE_ORDER, "is_stored"])
        table.upsert(latest_df.filter("NOT is_stored"), version + 1)
