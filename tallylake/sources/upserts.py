"""A keyed Parquet table whose insert, update and delete cost scales with the change rather than the table size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.sql import Sql, cast_to_schema, with_columns, quote_columns
from tallylake.operators.history import latest_per_key
from tallylake.operators.skew import KeyFilter
from tallylake.sources.batches import BatchTable, CommitLog

# Interval between full snapshots, starting at version 1. Limits how many deltas a reader has to merge.
VERSIONS_PER_FULL_COPY = 16
BUCKETS = 32


class UpsertTable:
    """A merge-on-read table: each version stores its changed rows, and readers take the latest row per key.

    A version is visible only once committed, so an interrupted write leaves the previous one intact. If ``bucket_by``
    names a subset of the key columns, rows are partitioned by hash bucket and lookups read only the buckets they need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
    ) -> None:
        self.columns = columns
        self.key = list(key)
        self._bucket_by = set(bucket_by)
        self._bucket = (
            f"pmod(xxhash64({quote_columns(bucket_by)}), {BUCKETS})"
            if bucket_by
            else "0"
        )
        self._ledger = CommitLog(spark, f"{path}/_versions")
        storage_schema = {
            **columns,
            "_removed": "boolean",
            "_version": "int",
            "bucket": "int",
        }
        self._files = BatchTable(
            spark, path, storage_schema, ["bucket"] if bucket_by else []
        )

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table has never been written."""
        return self._ledger.last()

    def is_replay(self, version: int) -> bool:
        return self._ledger.is_replay(version)

    def upsert(
        self, rows: DataFrame, version: int, remove_where: Sql = "false"
    ) -> None:
        """Commit ``rows``, which must have unique keys, as the next version. Replaying the latest one is a no-op."""
        if self.is_replay(version):
            return
        current_version = version - 1
        with_metadata_df = with_columns(
            rows,
            _removed=f"({remove_where}) IS TRUE",
            _version=str(version),
            bucket=self._bucket,
        )
        changes_df = cast_to_schema(with_metadata_df, self._files.columns)
        if current_version > 0 and current_version % VERSIONS_PER_FULL_COPY == 0:
            changes_df = self._resolve(
                self._since_full_copy(current_version).unionByName(changes_df)
            )
        self._files.write(
            changes_df.hint("rebalance", "bucket") if self._bucket_by else changes_df,
            version,
        )
        self._ledger.commit(version)

    def read(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally filtered to the keys in ``matching``."""
        if matching is not None and not set(matching.columns) <= set(self.key):
            raise ValueError(
                f"rows can be matched by {self.key} only, but got {matching.columns}"
            )
        version = self.version() if version is None else version
        stored = self._since_full_copy(version, matching)
        if matching is not None and version > 0:
            stored = KeyFilter(matching).exactly(stored)
        is_snapshot = version % VERSIONS_PER_FULL_COPY == 1
        return (
            stored.filter("NOT _removed") if is_snapshot else self._resolve(stored)
        ).select(*self.columns)

    def read_at_least(self, version: int, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the rows that match ``lookup_df``, whose columns need not form a key.

        The lookup columns may be heavily skewed, so the table is never shuffled on them.
        """
        candidates_df = KeyFilter(lookup_df).at_least(
            self._since_full_copy(version, lookup_df)
        )
        if set(lookup_df.columns) <= set(self.key):
            return self._resolve(candidates_df).select(*self.columns)
        return self.read(version, candidates_df.select(*self.key).distinct())

    def written_in(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in the given version."""
        return (
            self._files.read([version])
            .filter(f"_version = {version} AND NOT _removed")
            .select(*self.columns)
        )

    def _since_full_copy(
        self, version: int, wanted: DataFrame | None = None
    ) -> DataFrame:
        buckets = None
        if (
            version
            and wanted is not None
            and self._bucket_by
            and self._bucket_by <= set(wanted.columns)
        ):
            buckets = [
                row[0] for row in wanted.selectExpr(self._bucket).distinct().collect()
            ]
        return self._files.read(
            range(version - (version - 1) % VERSIONS_PER_FULL_COPY, version + 1),
            buckets,
        )

    def _resolve(self, stored: DataFrame) -> DataFrame:
        return latest_per_key(stored, self.key, ["_version"]).filter("NOT _removed")
