"""Parse saved exchange rate payloads and derive the EUR value of one unit of each currency.

A *quote* is the provider's value, in currency units per unit of the base. A *rate* is its inverse, in EUR per unit.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, map_from_arrays

from tallylake.functions.json_values import (
    cast_double,
    json_string,
    json_type,
    with_parsed_json,
)
from tallylake.functions.periods import MonthRange
from tallylake.functions.revenue import REPORTING_CURRENCY, arr
from tallylake.functions.sql import with_columns, named_columns
from tallylake.operators.history import latest_per_key
from tallylake.operators.skew import lookup_join
from tallylake.operators.spans import month_calendar, explode_months, validity_spans

# Maps each EUR column to its source column in the subscription's currency.
EUR_COLUMNS = {
    "total_plan_value_eur": "total_plan_value",
    "total_subscription_value_eur": "total_subscription_value",
    "mrr_eur": "total_mrr",
    "mrr_discount_eur": "total_mrr_discount",
    "arr_eur": "total_arr",
    "arr_discount_eur": "total_arr_discount",
}


def parse_fx_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload's ``base``, ``date`` and ``rates`` map, flagging it ``usable`` if all three are non-null."""
    parsed = with_parsed_json(
        payloads, "payload", "body", "struct<base variant, date string, rates variant>"
    )
    is_iso_date = (
        "length(payload.date) = 10 AND payload.date RLIKE '[0-9]{4}-[0-9]{2}-[0-9]{2}'"
    )
    extracted = with_columns(
        parsed,
        base=json_string("payload.base"),
        date=f"if({is_iso_date}, try_cast(payload.date AS date), NULL)",
        rates="try_cast(payload.rates AS map<string, variant>)",
    )
    return with_columns(
        extracted, usable="base IS NOT NULL AND date IS NOT NULL AND rates IS NOT NULL"
    ).drop("payload")


def unpivot_fx_rates(payloads: DataFrame) -> DataFrame:
    """Return one quote per usable payload and currency, dropping non-numeric values."""
    quotes = parse_fx_payloads(payloads).selectExpr(
        "payload_id",
        "date",
        "base",
        "explode(if(usable, rates, NULL)) AS (currency_code, quote)",
    )
    return quotes.filter(f"{json_type('quote')} = 'number'").selectExpr(
        "payload_id",
        "currency_code",
        "date",
        "base",
        f"{cast_double('string(quote)')} AS rate",
    )


def latest_fx_rates(quotes: DataFrame) -> DataFrame:
    """Return all quotes for the table's latest date. Currencies quoted only on earlier dates are excluded."""
    return quotes.filter(col("date") == quotes.agg(F.max("date")).scalar())


def invert_rate(quotes: DataFrame) -> DataFrame:
    """Invert positive EUR-based quotes into rates. EUR itself is excluded because its rate is always 1."""
    is_valid = f"base = '{REPORTING_CURRENCY}' AND currency_code != '{REPORTING_CURRENCY}' AND rate > 0"
    return with_columns(quotes.filter(is_valid), rate="try_divide(1D, rate)")


def month_end_fx_rates(quotes: DataFrame, months: MonthRange) -> DataFrame:
    """Return each currency's monthly closing rate: the latest on or before the first day of the next month."""
    spans = validity_spans(
        invert_rate(quotes),
        ["currency_code"],
        ["date", "payload_id"],
        months,
        "date_sub(date, 1)",
    )
    foreign_rates = explode_months(spans, months).selectExpr(
        "month", "currency_code", "date AS rate_date", "rate"
    )
    eur_rate_columns = named_columns(
        currency_code=f"'{REPORTING_CURRENCY}'",
        rate_date="add_months(month, 1)",
        rate="1D",
    )
    return foreign_rates.unionByName(
        month_calendar(quotes.sparkSession, months).select("month", *eur_rate_columns)
    )


def current_fx_rates(quotes: DataFrame) -> DataFrame:
    """Return each currency's rate on the latest quoted date, taken from its last payload for that date."""
    foreign_rates = latest_per_key(
        invert_rate(latest_fx_rates(quotes)), ["currency_code"], ["payload_id"]
    )
    eur_rate = manual_fx_rates(quotes.sparkSession, {REPORTING_CURRENCY: 1.0})
    return foreign_rates.select("currency_code", "rate").unionByName(eur_rate)


def manual_fx_rates(spark: SparkSession, rates: Mapping[str, float]) -> DataFrame:
    """Build a DataFrame of the given rates, in EUR per unit. They apply to every month; no defaults are added."""
    codes = lit(list(rates)).cast("array<string>")
    values = lit([float(rate) for rate in rates.values()]).cast("array<double>")
    pairs = explode(map_from_arrays(codes, values)).alias("currency_code", "rate")
    return spark.range(0, 1, numPartitions=1).select(pairs)


def join_fx_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Join ``rate`` on currency, and on month if ``rates`` has that column. Unmatched rows get a null rate."""
    join_key = [
        column for column in ("currency_code", "month") if column in rates.columns
    ]
    return lookup_join(df, rates.select(*join_key, "rate"), join_key)


def convert_to_eur(priced: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ARR, the rate and the EUR columns to priced subscriptions. Without a rate the EUR columns are null."""
    with_arr = with_columns(
        priced, total_arr=arr("total_mrr"), total_arr_discount=arr("total_mrr_discount")
    )
    return with_columns(
        join_fx_rate(with_arr, rates),
        **{target: f"{source} * rate" for target, source in EUR_COLUMNS.items()},
    )
