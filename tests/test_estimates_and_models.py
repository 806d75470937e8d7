"""Tests for results with no exact SQL equivalent, checked against error bounds or evaluated on held-out data."""

from __future__ import annotations

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallylake.models import churn
from tallylake.operators.history import filter_known_before
from tallylake.queries import analytics, predictions
from tallylake.queries.registry import load_expected_sql
from tallylake.reports.estimates import approx_busiest_customers
from tallylake.sources.folder import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import EdgeCaseTableGenerator
from tests.tables import (
    make_fx_payload,
    make_subscription,
    table,
    values,
    version,
    write_tables,
)

_LIVE_ROWS_SQL = f"({load_expected_sql('live_rows')})"
_STATE_BEFORE_SQL = """
    FROM subscription_log WHERE updated_at < '{}'
    QUALIFY row_number() OVER (
        PARTITION BY entity, id ORDER BY updated_at_utc DESC, version_seq DESC, loaded_at DESC) = 1
"""


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def folder(request, data_root, tmp_path_factory) -> str:
    if request.param == "odd":
        return write_tables(
            tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(seed=11).all()
        )
    return f"{data_root}/{request.param}"


def test_paying_customers_are_within_five_percent(spark, folder):
    live = run_sql(
        folder,
        f"SELECT month, entity, customer_id FROM {_LIVE_ROWS_SQL} WHERE customer_id IS NOT NULL",
    ).to_pandas()
    estimates = analytics.approx_paying_customers(spark, folder).collect()
    assert sorted((row.month, row.entity) for row in estimates) == sorted(
        set(zip(live.month, live.entity))
    )
    for row in estimates:
        last_12m = live[(live.entity == row.entity) & (live.month <= row.month)]
        last_12m = last_12m[last_12m.month > row.month.replace(year=row.month.year - 1)]
        assert row.customers == pytest.approx(
            last_12m[last_12m.month == row.month].customer_id.nunique(), rel=0.05, abs=2
        )
        assert row.customers_12m == pytest.approx(
            last_12m.customer_id.nunique(), rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sorted_arr_sql = f"""SELECT month, entity, list(arr_eur ORDER BY arr_eur)
        FROM {_LIVE_ROWS_SQL} WHERE arr_eur IS NOT NULL GROUP BY ALL"""
    groups = {
        (month, entity): amounts
        for month, entity, amounts in zip(
            *run_sql(folder, sorted_arr_sql).to_pydict().values()
        )
    }
    estimates = analytics.approx_arr_quantiles(spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts = groups[row.month, row.entity]
        assert row.subscriptions == len(amounts)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low = math.floor((quantile - 0.005) * len(amounts))
            high = math.ceil((quantile + 0.005) * len(amounts))
            assert (
                amounts[max(low, 1) - 1]
                <= estimate
                <= amounts[min(high, len(amounts)) - 1]
            )


def _assert_heavy_hitters(log, heavy_hitters):
    counts = {
        (row[0], row[1]): row[2]
        for row in log.dropna().groupBy("entity", "customer_id").count().collect()
    }
    total_rows = sum(counts.values())
    estimates = {
        (row.entity, row.customer_id): row.estimated_rows for row in heavy_hitters
    }
    assert len(estimates) == len(heavy_hitters) and {
        row.total_rows for row in heavy_hitters
    } == {total_rows}
    assert {
        key for key, count in counts.items() if count * 1000 >= 5 * total_rows
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            counts[key] >= 0.004 * total_rows
            and abs(estimate - counts[key]) <= 0.001 * total_rows
        )


def test_busiest_customers(spark, folder):
    log = read_table(spark, folder, "subscription_log").select("entity", "customer_id")
    _assert_heavy_hitters(
        log, analytics.approx_busiest_customers(spark, folder).collect()
    )


def test_busiest_customers_when_cardinality_exceeds_sketch_capacity(spark):
    customer_expr = "CASE WHEN id % 200 = 0 THEN 'at the limit' WHEN id % 3 = 0 THEN 'reseller' ELSE string(id) END"
    log = spark.range(0, 120000, numPartitions=300).selectExpr(
        "'eu' AS entity", f"{customer_expr} AS customer_id"
    )
    _assert_heavy_hitters(log, approx_busiest_customers(log).collect())


def _roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_churn_scores_are_calibrated_and_beat_heuristic_baseline(spark, folder):
    ground_truth = run_sql(
        folder,
        f"""SELECT entity, id, later.status IS NOT DISTINCT FROM 'cancelled' AS churned,
            list_sum([now.status = 'non_renewing', now.due_since IS NOT NULL, now.auto_collection = 'off']::INT[])
                AS signs
        FROM ({_STATE_BEFORE_SQL.format("2021-07-01")}) now
        JOIN ({_STATE_BEFORE_SQL.format("2021-10-01")}) later USING (entity, id)
        WHERE now.status IN ('active', 'non_renewing') AND NOT now.deleted""",
    )
    scores = predictions.churn_risk_scores(spark, folder).toArrow()
    assert_same_rows(
        scores.drop_columns("churn_probability"), ground_truth.drop_columns("signs")
    )
    pdf = scores.to_pandas().merge(ground_truth.to_pandas())
    assert pdf.churn_probability.between(0, 1).all()
    if folder.endswith("sf0.1"):
        assert pdf.churn_probability.mean() == pytest.approx(
            pdf.churned.mean(), abs=0.01
        )
        baseline_auc = _roc_auc(pdf.signs.astype(float), pdf.churned)
        assert _roc_auc(pdf.churn_probability, pdf.churned) > baseline_auc


def test_churn_training_examples_do_not_leak_data_after_cutoff(spark, data_root):
    log = read_table(spark, f"{data_root}/sf0.01", "subscription_log")
    cutoff = date(2021, 7, 1)
    pre_cutoff_log = filter_known_before(log, cutoff)
    assert_same_rows(
        churn.training_examples(log, cutoff),
        churn.training_examples(pre_cutoff_log, cutoff),
    )


def test_churn_training_examples_include_first_month(spark):
    log = [
        make_subscription("s", "2020-01-15"),
        make_subscription("s", "2020-02-15", status="cancelled"),
    ]
    assert values(
        churn.training_examples(
            table(spark, "subscription_log", log), date(2021, 7, 1)
        ),
        "label",
    ) == [1]


def test_segments_explain_at_least_half_of_the_variance(spark, folder):
    profiles_sql = f"""SELECT entity, customer_id, count(*) AS subscriptions, coalesce(sum(arr_eur), 0) AS arr_eur,
        greatest(DATE '2021-07-01' - min(started_at)::DATE, 0)::INT AS tenure_days
        FROM {_LIVE_ROWS_SQL} WHERE month = '2021-06-01' AND customer_id IS NOT NULL GROUP BY ALL"""
    segments = predictions.customer_segments(spark, folder).toArrow()
    assert_same_rows(segments.drop_columns("segment"), run_sql(folder, profiles_sql))
    pdf = segments.to_pandas()
    features = np.log1p(pdf[["arr_eur", "subscriptions", "tenure_days"]].clip(lower=0))
    features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = features.groupby(pdf.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.arr_eur.is_monotonic_increasing
    )
    assert (
        (features.to_numpy() - centroids.loc[pdf.segment].to_numpy()) ** 2
    ).sum() <= (features**2).sum().sum() / 2


def test_injected_anomalies_rank_above_normal_changes(spark, tmp_path):
    rng, log = random.Random(0), []
    for i in range(150):
        amount = 10000
        for month in range(1, 7):
            amount = int(amount * rng.choice([1, 1.1, 0.9, 1.5]))
            log.append(
                make_subscription(
                    f"ordinary {i}", f"2021-0{month}-10", plan_amount=amount
                )
            )
    addons = [version("2021-06-10", subscription_id="huge addon", amount=90000)] + [
        version(
            row["updated_at"],
            subscription_id=row["id"],
            amount=rng.choice([3, 500, 900]),
        )
        for row in rng.sample(log, 300)
    ]
    anomalies = {
        "cents as euros": {"plan_amount": 100000},
        "currency only": {"currency_code": "JPY"},
        "given away": {},
        "huge addon": {},
    }
    repriced = {"repriced": {"currency_code": "JPY", "plan_amount": 125000}}
    for name, overrides in (anomalies | repriced).items():
        log += [
            make_subscription(name, "2021-05-10"),
            make_subscription(name, "2021-06-10", **overrides),
        ]
    coupon = {
        "id": "FREE",
        "status": "active",
        "discount_type": "fixed_amount",
        "discount_amount": 1000,
    }
    folder = write_tables(
        tmp_path,
        subscription_log=log,
        addon_log=addons,
        coupon_log=[version("2021-06-10", subscription_id="given away", **coupon)],
        fx_payloads=[make_fx_payload(1, "2021-07-01", JPY=125.0)],
    )
    ranked = predictions.revenue_anomaly_scores(spark, folder)
    assert values(ranked.where("rank <= 4"), "id", "reason") == [
        ("cents as euros", "price"),
        ("currency only", "price"),
        ("given away", "discount"),
        ("huge addon", "addons"),
    ]
    assert "repriced" not in values(ranked, "id")
    assert sorted(values(ranked, "rank")) == list(range(1, ranked.count() + 1))
