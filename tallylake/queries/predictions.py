"""Forecasting and model scoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.periods import MonthRange
from tallylake.models import anomalies, churn, forecasts, segments
from tallylake.queries.inputs import REPORT_MONTH, REPORT_RANGE, live_rows, open_history


def status_forecast(
    spark: SparkSession, data_dir: str, months: MonthRange = REPORT_RANGE
) -> DataFrame:
    """Forecast the subscription status distribution twelve months ahead from observed monthly transition rates."""
    return forecasts.status_forecast(
        open_history(spark, data_dir)["subscriptions"], months
    )


def arr_trend_forecast(
    spark: SparkSession, data_dir: str, months: MonthRange = REPORT_RANGE
) -> DataFrame:
    """Fit an ARR trend for each site and plan, and forecast the next three months."""
    return forecasts.arr_trend_forecast(
        live_rows(open_history(spark, data_dir), months), months
    )


def churn_risk_scores(
    spark: SparkSession, data_dir: str, month: MonthRange = REPORT_MONTH
) -> DataFrame:
    """Return each live subscription's three-month churn probability as of month end, with the actual outcome."""
    return churn.backtest(open_history(spark, data_dir)["subscriptions"], month.end)


def customer_segments(
    spark: SparkSession, data_dir: str, month: MonthRange = REPORT_MONTH
) -> DataFrame:
    """Group a month's paying customers into five segments by revenue, subscription count and tenure."""
    return segments.customer_segments(
        live_rows(open_history(spark, data_dir), month), month.end
    )


def revenue_anomaly_scores(
    spark: SparkSession, data_dir: str, month: MonthRange = REPORT_MONTH
) -> DataFrame:
    """Rank a month's price, addon and discount changes by anomaly score, for review before the monthly close."""
    return anomalies.revenue_anomaly_scores(open_history(spark, data_dir), month)
