"""Exactly-once appends to file-based tables.

A job writes each of its tables to a directory named after the batch, then commits the batch with a single marker
file. If a run fails before committing, the retry reuses the batch number and overwrites the partial output.
Each commit log supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.sql import cast_to_schema, with_columns
from tallylake.operators.skew import KeyFilter, broadcast_if_small
from tallylake.schema import to_ddl
from tallylake.storage import create_marker, list_names, create_empty_df

BatchId = int | str

BATCHES_PER_MERGE = 16


class CommitLog:
    """An ordered log of committed batches.

    A batch is identified by its number. When several job types share a log, the ID also includes the job name, as in
    ``7-pages``, so that one job's commit can never publish another job's partial output.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def committed(self, after: int = 0) -> list[str]:
        markers = [
            name for name in list_names(self.spark, self.path) if name[0].isdecimal()
        ]
        return sorted(
            (name for name in markers if _parse_batch_number(name) > after),
            key=_parse_batch_number,
        )

    def last(self) -> int:
        """Return the latest committed batch number, or 0 if there are no commits."""
        return max(map(_parse_batch_number, self.committed()), default=0)

    def jobs(self) -> set[str]:
        """Return the names of the jobs that have committed a batch."""
        return {batch.partition("-")[2] for batch in self.committed()}

    def next_batch(self, job: str) -> str:
        return f"{self.last() + 1}-{job}"

    def label(self, batch: BatchId) -> str:
        """Return the label for writing a batch to a raw table, where it is visible only once committed to this log."""
        return f"{self.path.rpartition('/')[2]}@{_parse_batch_number(str(batch))}"

    def is_replay(self, batch_number: int) -> bool:
        """Return True if a micro-batch replays the last committed batch, or False if it is the next batch.

        Any other number raises ValueError, as it means the stream's checkpoint does not belong to these tables.
        """
        last_committed = self.last()
        if batch_number not in (last_committed, last_committed + 1):
            raise ValueError(
                f"batch {batch_number} cannot follow batch {last_committed} in {self.path}"
            )
        return batch_number == last_committed

    def commit(self, batch: BatchId) -> None:
        if _parse_batch_number(str(batch)) <= self.last():
            raise RuntimeError(
                f"another job has committed to {self.path} since batch {batch} began; run it again"
            )
        create_marker(self.spark, f"{self.path}/{batch}")


def _parse_batch_number(batch: str) -> int:
    return int(batch.partition("-")[0])


class BatchTable:
    """An append-only table with a declared schema and one ``batch=`` directory per write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self.partition_by = partition_by
        self.file_format = file_format

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        """Write a batch, casting it to the declared schema so that all batches have the same columns and types."""
        writer = (
            cast_to_schema(rows, self.columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy(*self.partition_by).format(self.file_format).save(
            f"{self.path}/batch={batch}"
        )

    def present(self, batches: Iterable[BatchId] | None = None) -> list[str]:
        """List the batches whose directory exists, optionally restricted to ``batches``."""
        existing = {
            name.removeprefix("batch=")
            for name in list_names(self.spark, self.path)
            if name.startswith("batch=")
        }
        return (
            sorted(existing)
            if batches is None
            else [str(batch) for batch in batches if str(batch) in existing]
        )

    def read(
        self,
        batches: Iterable[BatchId] | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the given batches, or all by default. ``partitions`` selects values of the first partition column.

        Other batches and partitions are pruned without listing their directories.
        """
        paths = [f"{self.path}/batch={batch}" for batch in self.present(batches)]
        if partitions is not None:
            dir_names = {f"{self.partition_by[0]}={value}" for value in partitions}
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in list_names(self.spark, path)
                if name in dir_names
            ]
        # Text files hold a single column, so Spark cannot read the table unless it finds a partition directory.
        if not paths or (
            self.file_format == "text" and not any(map(self._has_partitions, paths))
        ):
            return create_empty_df(self.spark, self.columns)
        reader = (
            self.spark.read.schema(to_ddl(self.columns))
            .option("basePath", self.path)
            .format(self.file_format)
        )
        df = reader.load(paths).select(*self.columns)
        return _restore_entity(df) if "entity" in self.partition_by else df

    def _has_partitions(self, folder: str) -> bool:
        return any("=" in name for name in list_names(self.spark, folder))


def _restore_entity(rows: DataFrame) -> DataFrame:
    """Restore empty ``entity`` partition values, which Spark reads back as null. A site name is never null."""
    return with_columns(rows, entity="coalesce(entity, '')")


class CompactingLog(BatchTable):
    """A table that incrementally compacts small batches, for long-running streams that append to and reread it.

    Every 16th batch is also written merged with the previous 15, every 256th with the previous 255, and so on. The
    number of directories a reader opens is therefore logarithmic in the number of batches.
    """

    def append(
        self, rows: DataFrame, earlier: Sequence[BatchId], batch: BatchId
    ) -> None:
        """Write the batch following all ``earlier`` ones and compact if due. Files are sorted by the first column."""
        sort_columns = [*self.partition_by, next(iter(self.columns))]
        rebalanced_df = (
            rows.hint("rebalance", *self.partition_by) if self.partition_by else rows
        )
        self.write(rebalanced_df.sortWithinPartitions(*sort_columns), batch)
        span = _compaction_span(len(earlier) + 1)
        if span > 1:
            merged_df = self.read([*self._covering(earlier[1 - span :]), batch])
            self.write(merged_df.orderBy(*sort_columns), f"merged-{batch}")

    def read_all(
        self, batches: Sequence[BatchId], partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the log using compacted batches where available. ``batches`` must list every batch so far, in order."""
        return self.read(self._covering(batches), partitions)

    def _covering(self, batches: Sequence[BatchId]) -> list[BatchId]:
        """Return the fewest batch IDs, original or compacted, that cover the given batches."""
        existing = set(self.present())
        covering_ids = []
        remaining = len(batches)
        while remaining:
            merged_id = f"merged-{batches[remaining - 1]}"
            covering_ids.append(
                merged_id if merged_id in existing else batches[remaining - 1]
            )
            remaining -= _compaction_span(remaining) if merged_id in existing else 1
        return covering_ids


def _compaction_span(position: int) -> int:
    """Return the number of batches compacted at this position: the greatest power of 16 that divides it."""
    return (
        1
        if position % BATCHES_PER_MERGE
        else BATCHES_PER_MERGE * _compaction_span(position // BATCHES_PER_MERGE)
    )


class ProcessedKeyStore:
    """The keys processed in a job's committed batches, used to deduplicate redelivered input."""

    def __init__(
        self, commit_log: CommitLog, name: str, key: Mapping[str, str]
    ) -> None:
        self._ledger = commit_log
        self._table = CompactingLog(commit_log.spark, f"{commit_log.path}/{name}", key)
        self._key = list(key)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys have not been processed. Input keys must be distinct.

        Keys are matched first, so full rows are shuffled only if there are many duplicates.
        """
        batches = self._table.present(self._ledger.committed())
        if not batches:
            return rows
        duplicate_keys_df = KeyFilter(rows.select(*self._key)).exactly(
            self._table.read_all(batches)
        )
        return rows.join(broadcast_if_small(duplicate_keys_df), self._key, "left_anti")

    def remember(self, rows: DataFrame, batch: BatchId) -> DataFrame:
        """Write the rows' keys to a batch that is not yet committed, and return the stored keys."""
        self._table.append(rows, self._table.present(self._ledger.committed()), batch)
        return self._table.read([batch])


class RawLog:
    """A raw table. Loads append batches to it; maintenance writes a new generation alongside the current one.

    A batch named by ``CommitLog.label`` is invisible to readers, including maintenance, until committed to that log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        ledger_of: Callable[[str], CommitLog],
    ) -> None:
        self._generations = CommitLog(spark, f"{path}/_generations")
        self._ledger_of = ledger_of
        self.path = path
        self.columns = columns

    def _generation(self, generation: int) -> BatchTable:
        partition_by = ["entity"] if "entity" in self.columns else []
        return BatchTable(
            self._generations.spark,
            f"{self.path}/generation-{generation}",
            self.columns,
            partition_by,
        )

    def widened(self, rows: DataFrame) -> DataFrame:
        """Add any missing declared columns as typed nulls, for rows that come from an external log."""
        null_exprs = {
            name: f"cast(NULL AS {self.columns[name]})"
            for name in set(self.columns) - set(rows.columns)
        }
        return with_columns(rows, **null_exprs)

    def append(self, rows: DataFrame, batch: BatchId) -> None:
        self._generation(self._generations.last()).write(rows, batch)

    def read(self) -> DataFrame:
        table = self._generation(self._generations.last())
        labels = {batch: batch.rpartition("@")[::2] for batch in table.present()}
        last_commit = {
            job: self._ledger_of(job).last()
            for job in {job for job, _ in labels.values()}
            if job
        }
        return table.read(
            batch
            for batch, (job, number) in labels.items()
            if not job or int(number) <= last_commit[job]
        )

    def rewrite(self, rows: DataFrame) -> None:
        """Replace the table's rows. Readers see the old generation until the new one commits; old files are kept."""
        next_generation = self._generations.last() + 1
        self._generation(next_generation).write(self.widened(rows), "rewrite")
        self._generations.commit(next_generation)
