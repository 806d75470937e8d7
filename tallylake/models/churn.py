"""Logistic regression model for the probability that a live subscription churns within the prediction horizon."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from tallylake.functions.periods import MonthRange, month_of, shift_month
from tallylake.functions.revenue import IS_LIVE, MONTHS_PER_PERIOD
from tallylake.functions.sql import Sql, with_columns, named_columns
from tallylake.operators.history import filter_known_before, row_order, state_before
from tallylake.operators.snapshot import MONTH_END, filter_not_deleted
from tallylake.operators.spans import explode_months, validity_spans
from tallylake.schema import ENTITY_KEY
from tallylake.storage import stage

HORIZON_MONTHS = 3

_TERM_ENDS_IN_HORIZON = (
    f"(current_term_end >= add_months(as_of, {HORIZON_MONTHS})) IS NOT TRUE"
)
# Binary subscription features, evaluated at ``as_of``. A null term end is treated as ending within the horizon.
SIGNALS = {
    "non_renewing": "status = 'non_renewing'",
    "term_ends": _TERM_ENDS_IN_HORIZON,
    "runs_out": f"status = 'non_renewing' AND {_TERM_ENDS_IN_HORIZON}",
    "overdue": "due_since IS NOT NULL",
    "pays_by_hand": "auto_collection = 'off'",
    "billed_monthly": f"{MONTHS_PER_PERIOD} = 1",
    "in_first_half_year": "started_at >= add_months(as_of, -6)",
}


def _indicator(feature: str) -> Sql:
    return f"if({SIGNALS[feature]}, 1D, 0D)"


def _filter_at_risk(states: DataFrame) -> DataFrame:
    return filter_not_deleted(states).filter(IS_LIVE)


@dataclass(frozen=True)
class ChurnModel:
    intercept: float
    weights: Mapping[str, float]

    def score(self, log: DataFrame, as_of: date) -> DataFrame:
        """Predict ``churn_probability`` for every subscription that is live at the start of ``as_of``."""
        terms = [
            f"{weight!r}D * {_indicator(feature)}"
            for feature, weight in self.weights.items()
        ]
        log_odds = " + ".join([f"{self.intercept!r}D", *terms])
        states = with_columns(
            _filter_at_risk(state_before(log, as_of)), as_of=f"DATE '{as_of}'"
        )
        return states.select(
            "entity",
            "id",
            *named_columns(churn_probability=f"1 / (1 + exp(-({log_odds})))"),
        )


def training_examples(log: DataFrame, cutoff: date) -> DataFrame:
    """Build features for live subscriptions at each past month end, labelled by churn at the end of the horizon.

    To prevent leakage, features and labels only use changes made before ``cutoff``, the first day of a month.
    """
    last_month = shift_month(cutoff, -1)
    first_month = (
        _filter_at_risk(filter_known_before(log, cutoff))
        .selectExpr(month_of("min(updated_at)"))
        .first()[0]
    )
    months = MonthRange(first_month or last_month, last_month)
    states = explode_months(
        validity_spans(log, ENTITY_KEY, row_order(log), months), months
    )
    label_expr = f"lead(if(status = 'cancelled', 1D, 0D), {HORIZON_MONTHS}) OVER (PARTITION BY id, entity ORDER BY month)"
    examples = _filter_at_risk(
        with_columns(states, label=label_expr, as_of=MONTH_END)
    ).filter("label IS NOT NULL")
    return examples.select(
        "label", *named_columns(**{feature: _indicator(feature) for feature in SIGNALS})
    )


def train(log: DataFrame, cutoff: date) -> ChurnModel:
    """Fit the model on all examples before ``cutoff``.

    Identical examples are aggregated into weighted rows, so the cost per solver iteration is independent of data size.
    A prior of one row per class with weight 0.5 keeps the fit well defined when a class is absent from the data.
    """
    weighted = (
        training_examples(log, cutoff)
        .groupBy("label", *SIGNALS)
        .agg(*named_columns(weight="double(count(*))"))
    )
    prior = log.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    examples = stage(weighted.unionByName(prior, allowMissingColumns=True).fillna(0.0))
    estimator = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5)
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(array(*SIGNALS)))
    )
    return ChurnModel(
        model.intercept, dict(zip(SIGNALS, model.coefficients.toArray().tolist()))
    )


def backtest(log: DataFrame, cutoff: date) -> DataFrame:
    """Train and score as of ``cutoff``, then join the actual ``churned`` outcome at the end of the horizon."""
    horizon_states = state_before(log, shift_month(cutoff, HORIZON_MONTHS))
    outcomes = horizon_states.select(
        *ENTITY_KEY, *named_columns(churned="(status = 'cancelled') IS TRUE")
    )
    scores = train(log, cutoff).score(log, cutoff)
    return scores.join(outcomes, list(ENTITY_KEY)).select(
        "entity", "id", "churn_probability", "churned"
    )
