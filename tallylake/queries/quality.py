"""Data quality checks on the source feed and the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.periods import MonthRange
from tallylake.operators.rates import month_end_fx_rates
from tallylake.queries.inputs import REPORT_RANGE, load_current_prices, open_history
from tallylake.reports import audits, restatement
from tallylake.sources.folder import LOG_TABLES, read_lines, read_table


def audit_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each paginated download is complete by following its offsets from the first page."""
    return audits.audit_page_chains(read_table(spark, data_dir, "api_pages"))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the landing zone to detect new custom fields and type changes."""
    return audits.landing_schema_drift(read_lines(spark, data_dir))


def audit_lake_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned and unpriceable log rows caused by partial loads or invalid source data."""
    return audits.audit_lake_integrity(
        open_history(spark, data_dir), read_table(spark, data_dir, "coupon_catalog")
    )


def reconcile_source_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live subscriptions whose computed MRR differs from the MRR reported by the billing source."""
    return audits.reconcile_source_mrr(
        load_current_prices(open_history(spark, data_dir))
    )


def load_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile load lag and duplicate downloads of versions, to help choose a safe date for the monthly close."""
    history = open_history(spark, data_dir)
    return audits.load_lag_profile(
        {LOG_TABLES[name]: history[name] for name in ("subscriptions", "customers")}
    )


def late_data_restatement(
    spark: SparkSession, data_dir: str, months: MonthRange = REPORT_RANGE
) -> DataFrame:
    """Report how late-arriving rows have changed each month's figures since it was closed."""
    history = open_history(spark, data_dir)
    rates = month_end_fx_rates(history["fx_rates"], months)
    return restatement.late_data_restatement(
        history["subscriptions"], history["addons"], rates, months
    )
