"""Deduplication, latest-row selection, tombstone handling and current state for append-only version logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rank, row_number

from tallylake.functions.periods import midnight
from tallylake.functions.revenue import IS_TOMBSTONE
from tallylake.functions.sql import Sql, named_columns, quote_columns
from tallylake.operators.skew import lookup_join, salted_join
from tallylake.schema import (
    ENTITY_KEY,
    LOAD_FIELDS,
    VERSION_KEY,
    VERSION_ORDER,
    RawTable,
)


def _filter_top_ranked(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Sql], rank_expr: Column
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(
        *(F.expr(expr).desc() for expr in order_by)
    )
    return (
        df.withColumn("_rank", rank_expr.over(window)).filter("_rank = 1").drop("_rank")
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Sql]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Spark runs a top-1 window as a group limit on both sides of the shuffle. Each map task emits one row per key,
    so hot keys and heavily duplicated rows do not cause partition skew.
    """
    return _filter_top_ranked(df, key, order_by, row_number())


def download_order(log: DataFrame) -> list[str]:
    """Return the columns that order downloads of the same version."""
    return [column for column in LOAD_FIELDS if column in log.columns]


def row_order(log: DataFrame) -> list[str]:
    """Return the columns that order an id's rows. Local time is excluded because it moves backwards when DST ends."""
    return [*VERSION_ORDER, *download_order(log)]


def filter_known_before(log: DataFrame, cutoff: date) -> DataFrame:
    """Keep rows updated before the start of ``cutoff`` in their site's local time."""
    return log.filter(f"updated_at < {midnight(cutoff)}")


def latest_downloads(log: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Each version once, as it was last downloaded. Of downloads that tie, the greatest in ``tie_break`` counts."""
    return latest_per_key(log, VERSION_KEY, [*download_order(log), *tie_breakers])


def state_before(log: DataFrame, cutoff: date) -> DataFrame:
    """Return the latest row per id before ``cutoff``, including tombstones."""
    return latest_per_key(filter_known_before(log, cutoff), ENTITY_KEY, row_order(log))


def latest_or_tombstone(log: DataFrame, order_by: Sequence[Sql]) -> DataFrame:
    """Return one row per id: its latest tombstone if it has any, otherwise its latest row."""
    return latest_per_key(log, ENTITY_KEY, [IS_TOMBSTONE, *order_by])


def drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(f"NOT {IS_TOMBSTONE}")


def current_state(log: DataFrame) -> DataFrame:
    """Return the latest row of every id that was never deleted. Ids restored after deletion remain excluded."""
    return drop_tombstones(latest_or_tombstone(log, row_order(log))).drop(*LOAD_FIELDS)


def current_children(log: DataFrame, table: RawTable, parents: DataFrame) -> DataFrame:
    """Return the deduplicated child rows for the versions in ``parents``."""
    version_key = [*VERSION_ORDER, table.id_column, "entity"]
    children = latest_per_key(log, [*version_key, *table.identity], download_order(log))
    parent_versions = parents.select(*VERSION_KEY).withColumnRenamed(
        "id", table.id_column
    )
    children = children.join(parent_versions, version_key, "left_semi")
    if table.superseded_per:
        children = _filter_top_ranked(
            children, [*version_key, *table.superseded_per], ["loaded_at"], rank()
        )
    return children.select(*log.columns).drop(*LOAD_FIELDS, "position")


def dedupe_versions(log: DataFrame) -> DataFrame:
    """Deduplicate to one row per id and update time, with the original row count in ``copies``.

    Keeps the earliest download of the highest version number. Falls back to ``customer_id`` if there is no ``id``
    column and raises ``ValueError`` if neither exists, because guessing a key would silently merge unrelated rows.
    """
    id_column = next(
        (name for name in ("id", "customer_id") if name in log.columns), None
    )
    if id_column is None:
        raise ValueError(
            f"a log needs an id or a customer_id column, but has only {log.columns}"
        )
    key = ["updated_at_utc", id_column, "entity"]
    value_columns = quote_columns(column for column in log.columns if column not in key)
    latest_version_expr = (
        f"min_by(struct({value_columns}), struct(~version_seq, loaded_at))"
    )
    grouped = log.groupBy(*key).agg(
        *named_columns(kept=latest_version_expr, copies="count(*)")
    )
    return grouped.select(
        *(column if column in key else f"kept.`{column}`" for column in log.columns),
        "copies",
    )


def dedupe_reloaded_rows(log: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in load time and source line, keeping the latest load."""
    load_columns = download_order(log)
    return latest_per_key(
        log,
        sorted(set(log.columns) - set(load_columns), key=_time_first_sort_key),
        load_columns,
    )


def _time_first_sort_key(column: str) -> tuple[bool, str]:
    return column != "updated_at_utc", column


def deleted_ids(log: DataFrame) -> DataFrame:
    """Return the ids that have a tombstone in any version."""
    return log.filter("deleted").select(*ENTITY_KEY).distinct()


def purge_deleted_entities(
    log: DataFrame, deleted_keys: DataFrame, id_column: str = "id"
) -> DataFrame:
    """Remove all rows whose site and ``id_column`` match a row in ``deleted_keys``."""
    ids = deleted_keys.withColumnRenamed("id", id_column)
    indexed = log.withColumn("_place", _file_row_position(log))
    retained = lookup_join(
        indexed,
        ids,
        [id_column, "entity"],
        "left_anti",
        spread_by=[*row_order(log), "_place"],
    )
    return retained.select(*log.columns)


def _file_row_position(log: DataFrame) -> Column:
    """Return the Parquet row index, the only stable way to distinguish exact duplicates, or 0 for other sources."""
    try:
        log.select("_metadata.row_index")
    except AnalysisException:
        return lit(0)
    return col("_metadata.row_index")


def keep_group_minimum(
    df: DataFrame, key: Sequence[str], column: str, dropped_count_column: str
) -> DataFrame:
    """Keep the rows with the minimum ``column`` value in each group, including ties.

    Adds ``dropped_count_column`` with the count of the group's other rows. Rows with a null key or value are ignored.
    """
    df = df.dropna(subset=[*key, column])
    value_counts = df.groupBy(*key, column).count()
    group_minimums = value_counts.groupBy(*key).agg(
        *named_columns(
            **{
                dropped_count_column: f"sum(count) - min_by(count, {column})",
                column: f"min({column})",
            }
        )
    )
    return salted_join(df, group_minimums, [*key, column], "inner")
