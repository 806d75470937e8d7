"""Directory layout of the data lake.

::

    landing/records/batch=N/endpoint=/entity=/load_date=/   full records as JSON Lines
    landing/fx_rates/batch=N/                               exchange-rate quotes as JSON Lines
    raw/<table>/generation-G/batch=B/entity=/               typed, append-only version logs
    latest/<table>/generation-G/                            current state
    monthly/{snapshot,kpis,processed}/month=yyyy-MM/        month-end snapshots, KPIs and movements
    live/<table>/                                           tables updated by upserts and streams
    quarantine/<input>/batch=B/                             rejected input
    state/                                                  cursors, commit logs and stream checkpoints
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallylake.schema import (
    CURSOR_FIELDS,
    CATALOG_SNAPSHOT_FIELDS,
    INVOICE_FIELDS,
    LAYOUTS,
    RATE_FIELDS,
    RAW_TABLES,
    fields,
)
from tallylake.sources.batches import BatchTable, CommitLog, RawLog
from tallylake.sources.catalog import publish_table
from tallylake.sources.folder import INPUT_TABLES, History, LazyHistory
from tallylake.sources.months import MonthlyTable
from tallylake.sources.upserts import UpsertTable
from tallylake.storage import list_names, qualify_path, create_scratch_folder

_LANDING_PARTITION_FIELDS = fields("endpoint string, entity string, load_date date")
_REJECTED_LINE_FIELDS = fields(
    "line_id bigint, entity string, landed_at timestamp_ntz, verdict string, line string"
)
_INVOICE_VERSION_FIELDS = fields("""
    entity string, id string, updated_at_utc timestamp_ntz, version_seq bigint, loaded_at timestamp_ntz,
    page_id bigint, position int
""")
_QUARANTINE_SCHEMAS = {
    **{
        name: INPUT_TABLES[name]
        for name in ("api_pages", "coupon_pages", "fx_payloads")
    },
    "invoices": fields(
        "page_id bigint, position int, entity string, verdict string, line string"
    ),
    **dict.fromkeys(LAYOUTS, _REJECTED_LINE_FIELDS),
    "stray_lines": fields(
        "endpoint string, entity string, landed_at timestamp_ntz, line string"
    ),
}


class Lake:
    """The data lake tables under one root directory.

    ``database`` is the catalog database that tables are published to. ``custom_fields`` adds columns to subscriptions
    or customers, as in ``{"subscriptions": {"cf_channel": "string"}}``; these are null in previously loaded rows.
    ``shipping_and_dues`` enables two tables for shipping addresses and outstanding dues, which are otherwise dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "billing",
        custom_fields: Mapping[str, Mapping[str, str]] | None = None,
        shipping_and_dues: bool = False,
    ) -> None:
        extra_fields = custom_fields or {}
        if set(extra_fields) - set(LAYOUTS):
            raise ValueError(
                f"only {sorted(LAYOUTS)} take custom fields, but got {sorted(extra_fields)}"
            )
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.database = database
        self.layouts = {
            name: layout.with_fields(extra_fields.get(name, {}))
            for name, layout in LAYOUTS.items()
        }

        self.landing_ledger = self.ledger("landing")
        self.landing = self.batch_table(
            "landing/records",
            fields("line string") | _LANDING_PARTITION_FIELDS,
            list(_LANDING_PARTITION_FIELDS),
            "text",
        )
        self.landed_rates = self.batch_table(
            "landing/fx_rates", RATE_FIELDS, file_format="json"
        )
        self.cursor_log = self.batch_table(
            "state/cursors", CURSOR_FIELDS | fields("previous bigint, records bigint")
        )
        self.quarantine = {
            name: self.batch_table(f"quarantine/{name}", schema)
            for name, schema in _QUARANTINE_SCHEMAS.items()
        }

        tables = [
            table
            for table in RAW_TABLES.values()
            if shipping_and_dues or not table.optional
        ]
        self.children = {
            parent: [table.name for table in tables if table.parent == parent]
            for parent in LAYOUTS
        }
        self.raw = {
            table.name: self.raw_log(
                table.name, {**table.columns, **extra_fields.get(table.name, {})}
            )
            for table in tables
        }
        self.raw["fx_rates"] = self.raw_log("fx_rates", RATE_FIELDS)
        self.history: History = LazyHistory(
            {name: log.read for name, log in self.raw.items()}
        )
        self.invoices = self.raw_log(
            "invoices", _INVOICE_VERSION_FIELDS | INVOICE_FIELDS
        )
        self.coupon_editions = self.raw_log("coupon_editions", CATALOG_SNAPSHOT_FIELDS)

        self.snapshots = MonthlyTable(spark, f"{self.root}/monthly/snapshot")
        self.kpis = MonthlyTable(spark, f"{self.root}/monthly/kpis")
        self.reports = MonthlyTable(spark, f"{self.root}/monthly/processed")

    @classmethod
    def temporary(cls, spark: SparkSession, shipping_and_dues: bool = False) -> Lake:
        """Create an empty lake with its own database in cluster scratch space, scoped to this Spark application."""
        root = create_scratch_folder(spark, "lake")
        database = f"billing_{uuid4().hex[:12]}"
        return cls(spark, root, database, shipping_and_dues=shipping_and_dues)

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return not {"raw", "state"}.isdisjoint(list_names(spark, root))

    def ledger(self, job: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/state/ledgers/{job}")

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/state/checkpoints/{stream}"

    def latest_generations(self, table: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/latest/{table}/_generations")

    def latest_path(self, table: str, generation: int | None = None) -> str:
        """Return the path to a generation of a ``latest`` table, defaulting to the last committed one."""
        return f"{self.root}/latest/{table}/generation-{generation or self.latest_generations(table).last()}"

    def batch_table(
        self,
        subpath: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.root}/{subpath}", columns, partition_by, file_format
        )

    def raw_log(self, table: str, columns: Mapping[str, str]) -> RawLog:
        return RawLog(self.spark, f"{self.root}/raw/{table}", columns, self.ledger)

    def live_table(
        self,
        table: str,
        columns: Mapping[str, str],
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.root}/live/{table}", columns, key, bucket_by
        )

    def cursors(self) -> DataFrame:
        """Read the download cursors as of the last committed landing batch."""
        return self.cursor_log.read(
            self.cursor_log.present(self.landing_ledger.committed())[-1:]
        )

    def publish(self, name: str, path: str, partitioned: bool = False) -> None:
        create_database_sql = (
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder"
        )
        self.spark.sql(
            create_database_sql,
            {"name": self.database, "folder": f"{self.root}/state/database"},
        )
        publish_table(self.spark, f"{self.database}.{name}", path, partitioned)

    def published(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")
