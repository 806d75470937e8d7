"""Forecasts of the subscription status mix and of ARR."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallylake.functions.periods import MonthRange
from tallylake.functions.revenue import LIFECYCLE_STATE
from tallylake.functions.sql import Sql, with_columns, named_columns, total
from tallylake.operators.history import row_order
from tallylake.operators.skew import fits_broadcast
from tallylake.operators.spans import validity_spans
from tallylake.schema import ENTITY_KEY
from tallylake.storage import stage


def transition_rates(log: DataFrame, months: MonthRange) -> DataFrame:
    """Estimate each site's monthly transition probability (``share``) from ``state`` to ``next_state``.

    Every state has a self-transition row, where ``present`` is its subscription count at the end of the last month.
    """
    spans = with_columns(
        validity_spans(log, ENTITY_KEY, row_order(log), months), state=LIFECYCLE_STATE
    )
    spans = with_columns(
        spans,
        following="lead(state) OVER (PARTITION BY id, entity ORDER BY first_period)",
    )
    transitions_expr = """stack(2,
        state, last_period - first_period, if(following IS NULL, 1, 0),
        following, 1, 0) AS (next_state, pairs, present)"""
    counts = (
        spans.selectExpr("entity", "state", transitions_expr)
        .filter("next_state IS NOT NULL")
        .groupBy("entity", "state", "next_state")
        .agg(*named_columns(pairs="sum(pairs)", present="sum(present)"))
    )
    return with_columns(
        counts,
        share="coalesce(try_divide(pairs, sum(pairs) OVER (PARTITION BY entity, state)), 1D)",
    )


def status_forecast(
    log: DataFrame, months: MonthRange, horizon_months: int = 12
) -> DataFrame:
    """Forecast monthly subscription counts per site and state using a Markov chain."""
    rates = stage(transition_rates(log, months))
    transitions = rates.select("entity", "state", "next_state", "share")
    series = rates.filter("state = next_state").selectExpr(
        "entity", "state", "array(double(present)) AS path"
    )
    if fits_broadcast(transitions):
        # Broadcast the transitions and repartition once, so every iteration reuses the partitioning without a shuffle.
        transitions = broadcast(transitions)
        series = series.repartition("entity")
    append_step_expr = "array_append(first(path) FILTER (WHERE state = next_state), sum(element_at(path, -1) * share))"
    for _ in range(horizon_months):
        inflows = series.join(transitions, ["entity", "state"]).groupBy(
            "entity", "next_state"
        )
        series = inflows.agg(*named_columns(path=append_step_expr)).withColumnRenamed(
            "next_state", "state"
        )
    forecast = series.selectExpr(
        "entity", "state", "posexplode(path) AS (step, expected)"
    )
    return forecast.select("entity", "step", "state", "expected")


def arr_trend_forecast(
    live_df: DataFrame, months: MonthRange, horizon_months: int = 3
) -> DataFrame:
    """Forecast monthly ARR per site and plan by extrapolating a least-squares linear trend.

    Months without live rows are treated as 0, and negative forecasts are clamped to 0.
    """
    num_months = len(months)
    if num_months < 2:
        raise ValueError("a trend needs at least two months")
    mean_x = (num_months - 1) / 2
    sum_sq_dev_x = num_months * (num_months**2 - 1) / 12

    def sum_over_months(term: Sql) -> Sql:
        return f"aggregate(sequence(0, {num_months - 1}), 0D, (sum, x) -> sum + {term})"

    monthly = live_df.groupBy(
        "entity", "plan_id", *named_columns(x=months.index_of("month"))
    ).agg(*named_columns(y=total("arr_eur")))
    series = monthly.groupBy("entity", "plan_id").agg(
        *named_columns(ys="map_from_entries(collect_list(struct(x, y)))")
    )
    y = "coalesce(ys[x], 0D)"
    fitted = with_columns(
        series, slope=f"{sum_over_months(f'(x - {mean_x}D) * {y}')} / {sum_sq_dev_x}D"
    )
    fitted = with_columns(
        fitted, intercept=f"{sum_over_months(y)} / {num_months} - slope * {mean_x}D"
    )
    fitted = with_columns(
        fitted,
        rmse=f"sqrt({sum_over_months(f'pow({y} - intercept - slope * x, 2)')} / {num_months})",
    )
    return with_columns(
        fitted, x=f"explode(sequence({num_months}, {num_months + horizon_months - 1}))"
    ).selectExpr(
        "entity",
        "plan_id",
        f"{months.start_of('x')} AS month",
        "intercept",
        "slope",
        "rmse",
        "greatest(intercept + slope * x, 0D) AS forecast_arr_eur",
    )
