"""Test invariants: related metrics must reconcile, and irrelevant input changes must not affect results."""

from __future__ import annotations

import random

import pytest

from tallylake.queries import analytics


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.01"


def _collect_scalar(df, expr: str) -> float:
    return df.selectExpr(expr).first()[0]


def test_arr_bridge_reconciles_opening_to_closing(spark, folder):
    residual_expr = "opening + added - lost + upsell - downsell + fx_effect + currency_switch - closing"
    assert (
        _collect_scalar(
            analytics.arr_bridge(spark, folder), f"max(abs({residual_expr}))"
        )
        < 1e-4
    )
