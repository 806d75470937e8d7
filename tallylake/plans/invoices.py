"""Load invoices from saved API pages into a raw log and a latest-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallylake.functions.json_values import (
    epoch_to_local_time,
    untyped_struct,
    with_parsed_json,
)
from tallylake.functions.sql import with_columns
from tallylake.operators.history import latest_or_tombstone, drop_tombstones
from tallylake.operators.pages import unwrap_api_pages
from tallylake.operators.records import IS_ACCEPTED, conform_to_schema
from tallylake.plans.latest import write_latest_table
from tallylake.plans.running import computed_once, run_concurrently
from tallylake.schema import INVOICE_FIELDS, VERSION_ORDER, fields
from tallylake.sources.batches import ProcessedKeyStore
from tallylake.sources.lake import Lake

_LINEAGE_COLUMNS = ("page_id", "position", "loaded_at")
_VALIDATION_STATUS_SQL = """CASE WHEN id IS NULL OR id = '' THEN 'missing_id'
    WHEN updated_at IS NULL THEN 'bad_updated_at' ELSE 'accepted' END"""


def load_invoices(lake: Lake, pages: DataFrame) -> None:
    """Append invoices from unprocessed pages to the raw log, with timestamps in UTC. No cursor filter is applied.

    Records without an id or an update time are quarantined.
    """
    ledger = lake.ledger("invoices")
    processed_pages = ProcessedKeyStore(ledger, "pages", fields("page_id bigint"))
    pages = processed_pages.unseen(pages.filter("endpoint = 'invoices'"))
    if pages.isEmpty():
        return
    batch_id = ledger.last() + 1
    with computed_once(
        with_columns(
            unwrap_api_pages(pages).filter("line IS NOT NULL"),
            verdict=_VALIDATION_STATUS_SQL,
        )
    ) as (records, _):
        run_concurrently(
            lake.spark,
            [
                lambda: lake.invoices.append(
                    _parse_invoices(records.filter(IS_ACCEPTED)), ledger.label(batch_id)
                ),
                lambda: lake.quarantine["invoices"].write(
                    records.filter(f"NOT {IS_ACCEPTED}"), batch_id
                ),
                lambda: processed_pages.remember(pages, batch_id),
            ],
        )
    ledger.commit(batch_id)


def _parse_invoices(records: DataFrame) -> DataFrame:
    parsed = with_parsed_json(records, "record", "line", untyped_struct(INVOICE_FIELDS))
    timestamped = with_columns(
        parsed, updated_at_utc=epoch_to_local_time("updated_at"), loaded_at="fetched_at"
    )
    return conform_to_schema(
        timestamped,
        "record",
        INVOICE_FIELDS,
        ["entity", "id", *VERSION_ORDER, *_LINEAGE_COLUMNS],
    )


def rebuild_latest_invoices(lake: Lake) -> DataFrame:
    """Overwrite and publish ``latest_invoices`` with the latest record of every invoice that was never deleted."""
    latest = latest_or_tombstone(
        lake.invoices.read(), [*VERSION_ORDER, *_LINEAGE_COLUMNS]
    )
    stored = write_latest_table(
        lake, "invoices", drop_tombstones(latest).drop(*_LINEAGE_COLUMNS)
    )
    lake.publish("latest_invoices", lake.latest_path("invoices"))
    return stored
