"""Business rules for subscription statuses and recurring revenue calculations.

Amounts are in minor units (cents). The ``_discount`` suffix means the amount after discount, not the discount itself.
"""

from __future__ import annotations

from tallylake.functions.sql import Sql

REPORTING_CURRENCY = "EUR"
MINOR_UNITS_PER_MAJOR = 100

IS_LIVE = "status IN ('active', 'non_renewing')"
IS_ENDING = "status IN ('non_renewing', 'cancelled')"
IS_CONTINUING = "status IN ('active', 'future')"
IS_TOMBSTONE = "(deleted IS TRUE)"
LIFECYCLE_STATE = f"if({IS_TOMBSTONE}, 'deleted', coalesce(status, 'unknown'))"

# Any unit other than month is treated as year. Invalid billing periods are still priced, but flagged for audit.
MONTHS_PER_PERIOD = (
    "(cast(billing_period AS bigint) * if(billing_period_unit = 'month', 1, 12))"
)
HAS_INVALID_PERIOD = (
    "(billing_period >= 1 AND billing_period_unit IN ('month', 'year')) IS NOT TRUE"
)


def plan_value(plan_amount: Sql, addon_value: Sql) -> Sql:
    """Return the pre-discount price of one billing period. A null plan amount gives 0, even if there are addons."""
    return f"coalesce({plan_amount} + {addon_value}, 0)"


def percentage_of(value: Sql, percentage: Sql) -> Sql:
    """Return a percentage of ``value``: null if the percentage is null, 0 if the value is null or the result is NaN."""
    return f"nanvl(coalesce({value}, 0) * ({percentage} / 100), 0D)"


def mrr(period_value: Sql) -> Sql:
    """Compute monthly recurring revenue from one billing period's value. Returns 0 for a null or zero period."""
    return f"coalesce(try_divide({period_value}, {MONTHS_PER_PERIOD}), 0D)"


def arr(monthly_value: Sql) -> Sql:
    """Compute annual recurring revenue from a monthly value."""
    return f"({monthly_value} * 12)"
