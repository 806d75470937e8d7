"""Streaming ingestion into the landing zone and normalisation into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallylake.operators.history import latest_per_key
from tallylake.operators.pages import landable_records, unwrap_api_pages
from tallylake.plans.normalize import Lookups, append_all_endpoints, normalize_landed
from tallylake.plans.running import computed_once, run_concurrently
from tallylake.schema import fields
from tallylake.sources.batches import ProcessedKeyStore
from tallylake.sources.lake import Lake
from tallylake.sources.landing_files import write_landing
from tallylake.streaming.running import start

_RECORD_VERSION_FIELDS = fields(
    "updated_at bigint, version_seq bigint, id string, endpoint string, entity string"
)


def stream_land_pages(
    lake: Lake, pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write records from a stream of API pages to the landing zone, deduplicating versions with no time limit.

    No cursor is applied. Records without an id or an update time cannot be deduplicated and are dropped.
    """
    landed_keys = ProcessedKeyStore(
        lake.landing_ledger, "versions", _RECORD_VERSION_FIELDS
    )
    dedup_key = list(_RECORD_VERSION_FIELDS)

    def land_batch(batch_df: DataFrame, _: int) -> None:
        landing_batch = lake.landing_ledger.next_batch("stream")
        with computed_once(unwrap_api_pages(batch_df)) as (entries_df, _):
            records_df = landable_records(entries_df).filter(
                "id != '' AND updated_at IS NOT NULL"
            )
            with computed_once(records_df.select(*dedup_key).distinct()) as (
                version_keys_df,
                _,
            ):
                new_keys_df = landed_keys.remember(
                    landed_keys.unseen(version_keys_df), landing_batch
                )
            new_records_df = latest_per_key(records_df, dedup_key, ["fetched_at"]).join(
                new_keys_df, dedup_key
            )
            run_concurrently(
                lake.spark,
                [
                    lambda: write_landing(
                        lake, new_records_df, "fetched_at", landing_batch
                    ),
                    lambda: lake.quarantine["api_pages"].write(
                        entries_df.filter("NOT usable"), landing_batch
                    ),
                ],
            )
        lake.landing_ledger.commit(landing_batch)

    return start(pages, lake.checkpoint("land_pages"), land_batch, every)


def stream_landing_to_raw(
    lake: Lake, lines: DataFrame, lookups: Lookups, every: str | None = None
) -> StreamingQuery:
    """Normalise a stream of landed lines into the raw tables with exactly-once semantics.

    ``lines`` must have the columns ``endpoint``, ``entity``, ``landed_at`` and ``line``, as returned by
    ``read_landing_files``. A ``line_id`` column is optional.
    """
    commit_log = lake.ledger("landing_to_raw")

    def normalize_batch(batch_df: DataFrame, batch_number: int) -> None:
        if not commit_log.is_replay(batch_number):
            append_all_endpoints(
                lake, batch_df, lookups, commit_log.label(batch_number)
            )
            commit_log.commit(batch_number)

    return start(lines, lake.checkpoint("landing_to_raw"), normalize_batch, every)


def stream_landed_batches(
    lake: Lake, lookups: Lookups, every: str | None = None
) -> StreamingQuery:
    """Normalise batches as they are committed to the lake's landing zone, processing each line exactly once.

    The stream reads the commit markers, because a batch's files may be overwritten until it is committed. It shares
    its commit log with the daily run, so either can resume where the other stopped.
    """
    commits_df = lake.spark.readStream.text(f"{lake.landing_ledger.path}/[0-9]*")
    return start(
        commits_df,
        lake.checkpoint("landed_batches"),
        lambda *_: normalize_landed(lake, lookups),
        every,
    )
