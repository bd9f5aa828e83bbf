"""Intervals (spells) between a subscriber's recharges, measured in days or weeks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airtally.functions.activity import activity_pattern, gaps, idle_steps
from airtally.operators.events import get_valid_payments
from airtally.periods import Period


def compute_recharge_gaps(
    topups_df: DataFrame, observed: Period, keys: Sequence[str], step_days: int = 1
) -> DataFrame:
    """Return each subscriber's `gaps` between time steps with a recharge, and the `idle` steps since the last one."""
    return (
        get_valid_payments(topups_df, [*keys, "day_key"], observed)
        .groupBy(*keys)
        .agg(activity_pattern("day_key", observed, step_days).alias("pattern"))
        .select(
            *keys, gaps("pattern").alias("gaps"), idle_steps("pattern").alias("idle")
        )
    )


def compute_recharge_spells(
    topups_df: DataFrame, observed: Period, keys: Sequence[str], step_days: int = 1
) -> DataFrame:
    """Return one row per spell with its `length`. `ended` is true if a recharge ended it, false if right-censored."""
    return (
        compute_recharge_gaps(topups_df, observed, keys, step_days)
        .selectExpr(
            *keys, "posexplode(array_prepend(gaps, idle)) AS (position, length)"
        )
        .selectExpr(*keys, "length", "position > 0 AS ended")
    )
