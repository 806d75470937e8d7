"""Estimates from mergeable sketches, whose size does not depend on the number of rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from tallylake.functions.periods import MonthRange
from tallylake.functions.sql import with_columns, named_columns

# 2**16 registers give a standard error of about 0.4%.
_HLL_BITS = 16
_QUANTILE_ACCURACY = 10000
# At this sketch size, the count error is at most 3.5 / 16384 of the total row count.
_TRACKED_CUSTOMERS = 10000
_PARTITIONS_PER_MERGE = 256


def approx_paying_customers(live_snapshots: DataFrame, months: MonthRange) -> DataFrame:
    """Estimate distinct paying customers per site for each month and its trailing twelve-month window."""
    sketches = (
        live_snapshots.filter("customer_id IS NOT NULL")
        .groupBy("month", "entity")
        .agg(
            *named_columns(sketch=f"hll_sketch_agg(xxhash64(customer_id), {_HLL_BITS})")
        )
    )
    trailing_window = f"OVER (PARTITION BY entity ORDER BY {months.index_of('month')} RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"
    estimates = named_columns(
        customers="hll_sketch_estimate(sketch)",
        customers_12m=f"hll_sketch_estimate(hll_union_agg(sketch) {trailing_window})",
    )
    return sketches.select("month", "entity", *estimates)


def approx_arr_quantiles(live_snapshots: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of subscription ARR per month and site."""
    quantiles = (
        f"approx_percentile(arr_eur, array(0.5D, 0.9D, 0.99D), {_QUANTILE_ACCURACY})"
    )
    return (
        live_snapshots.filter("arr_eur IS NOT NULL")
        .groupBy("month", "entity")
        .agg(*named_columns(subscriptions="count(*)", at=quantiles))
        .select(
            "month",
            "entity",
            "subscriptions",
            *named_columns(p50="at[0]", p90="at[1]", p99="at[2]"),
        )
    )


def approx_busiest_customers(log: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find customers with at least ``min_share`` of the log's rows, in one scan that shuffles only sketches.

    The sketch never underestimates, so there are no false negatives; false positives are possible near the threshold.
    """
    customers = with_columns(
        log.filter("customer_id IS NOT NULL"),
        customer="to_json(array(entity, customer_id))",
        merge_group=f"spark_partition_id() DIV {_PARTITIONS_PER_MERGE}",
    )
    partial_sketches = customers.groupBy("merge_group").agg(
        *named_columns(
            sketch=f"approx_top_k_accumulate(customer, {_TRACKED_CUSTOMERS})",
            rows="count(*)",
        )
    )
    # Group by a constant so that an empty log returns no rows; a global aggregate over zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(*named_columns(whole_log="true")).agg(
        *named_columns(
            sketch=f"approx_top_k_combine(sketch, {_TRACKED_CUSTOMERS})",
            total_rows="sum(rows)",
        )
    )
    top_k = merged_sketch.selectExpr(
        "total_rows", f"inline(approx_top_k_estimate(sketch, {ceil(2 / min_share)}))"
    )
    return with_columns(
        top_k.filter(f"count >= {min_share} * total_rows"),
        key="from_json(item, 'array<string>')",
    ).select(
        *named_columns(entity="key[0]", customer_id="key[1]", estimated_rows="count"),
        "total_rows",
    )
