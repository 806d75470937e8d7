"""The monthly close: snapshots, KPIs, month-over-month comparison and publishing.

Every step takes a range of months, so the same plan handles both a single close and a backfill.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallylake.functions.periods import MonthRange
from tallylake.operators.kpis import snapshot_kpis
from tallylake.operators.movement import monthly_movement
from tallylake.operators.pricing import VersionSelection
from tallylake.operators.rates import manual_fx_rates, month_end_fx_rates
from tallylake.operators.snapshot import (
    NARROW_SPAN_COLUMNS,
    filter_term_overlap,
    monthly_snapshot,
    narrow_month_end_spans,
)
from tallylake.operators.spans import explode_months, fill_missing_months
from tallylake.plans.running import run_concurrently
from tallylake.sources.folder import History
from tallylake.sources.lake import Lake
from tallylake.storage import stage

REPORT_TABLE = "monthly_processed"

# Subscription log columns excluded from snapshots unless requested. Invoice notes can be very long.
OPTIONAL_COLUMNS = ("invoice_notes", "line_id")


def build_snapshots(
    history: History,
    months: MonthRange,
    manual_rates: Mapping[str, float] | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the snapshot rows for the given months, in minor currency units.

    ``manual_rates``, in EUR per unit, replace all stored rates. ``extra_columns`` lists any ``OPTIONAL_COLUMNS`` to
    include.

    Version selection and customer flags are computed on a narrow projection. Full rows are shuffled only twice: once
    for pricing and once to partition by month.
    """
    log_df = history["subscriptions"]
    selected_columns = dict.fromkeys(
        [*log_df.drop(*OPTIONAL_COLUMNS).columns, *extra_columns]
    )

    def select_month_end_versions() -> VersionSelection:
        return VersionSelection(narrow_month_end_spans(log_df, months))

    def load_closing_rates() -> DataFrame:
        if manual_rates is None:
            return stage(month_end_fx_rates(history["fx_rates"], months))
        return manual_fx_rates(log_df.sparkSession, manual_rates)

    selection, rates_df = run_concurrently(
        log_df.sparkSession, [select_month_end_versions, load_closing_rates]
    )
    period_columns = ["first_period", "last_period"]
    spans_df = selection.whole_rows(log_df, period_columns, NARROW_SPAN_COLUMNS).select(
        *selected_columns, *period_columns
    )
    priced_df = selection.price(spans_df, history["addons"], history["coupons"])
    wide_df, narrow_df = (
        filter_term_overlap(explode_months(df, months))
        for df in (priced_df, selection.versions)
    )
    return monthly_snapshot(wide_df, history["customers"], rates_df, months, narrow_df)


def write_snapshots(
    lake: Lake,
    history: History,
    months: MonthRange,
    manual_rates: Mapping[str, float] | None = None,
    extra_columns: Sequence[str] = (),
) -> None:
    """Overwrite the snapshot partitions for the given months, leaving other months unchanged."""
    lake.snapshots.replace(
        build_snapshots(history, months, manual_rates, extra_columns),
        months,
        gathered=True,
    )


def compute_monthly_kpis(lake: Lake, months: MonthRange) -> DataFrame:
    """Aggregate the stored snapshots of all sites into one KPI row per month. Empty months are zero-filled."""
    return fill_missing_months(
        snapshot_kpis(lake.snapshots.read(months), ["month"]), months
    )


def build_movement_report(lake: Lake, months: MonthRange) -> DataFrame:
    """Build the month-over-month report from the stored snapshots of the given months and the prior month, if any."""
    missing_months = sorted(set(months) - set(lake.snapshots.stored(months)))
    if missing_months:
        raise FileNotFoundError(
            f"no snapshot is stored for {', '.join(f'{month:%Y-%m}' for month in missing_months)}"
        )
    snapshots_df = lake.snapshots.read(months.with_previous_month())
    return monthly_movement(
        snapshots_df.filter(f"month >= DATE '{months.first}'"),
        snapshots_df.filter(f"month < DATE '{months.last}'"),
        months,
    )


def write_reports(lake: Lake, months: MonthRange) -> None:
    """Overwrite the month-over-month reports for the given months, in major currency units."""
    lake.reports.replace(build_movement_report(lake, months), months, gathered=True)


def publish_reports(lake: Lake) -> None:
    lake.publish(REPORT_TABLE, lake.reports.path, partitioned=True)


def close_months(
    lake: Lake,
    history: History,
    months: MonthRange,
    manual_rates: Mapping[str, float] | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Run the full close, storing and returning each month's KPIs. Rerunning a month overwrites its results."""
    write_snapshots(lake, history, months, manual_rates, extra_columns)
    run_concurrently(
        lake.spark,
        [
            lambda: lake.kpis.replace(compute_monthly_kpis(lake, months), months),
            lambda: write_reports(lake, months),
        ],
    )
    publish_reports(lake)
    return lake.kpis.read(months)
