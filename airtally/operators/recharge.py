"""The 28 weekly recharge features.

A subscriber gets a feature row if they have any staged row in the cutoff's twelve-week lookback. Means are computed
over staged rows, so inactive days do not lower them. Aggregates ignore nulls and return null when there are no values.

Features are SQL aggregates over partial aggregates. A partial aggregate holds sums and their row counts, so it can
represent one staged row or many. This lets single-week runs, backfills and streaming share one definition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airtally.functions.measures import (
    to_cents,
    combine_cents_sql,
    split_money,
    average_ticket,
)
from airtally.operators.weeks import filter_lookback, join_lookback
from airtally.periods import BANDS, Band
from airtally.sources.catalog import WEEKDAY_SUFFIXES

type Features = dict[str, str]

_MEASURES = ("recharges", "cents", "ticket_cents")
# Maps each additive partial aggregate column to its SQL expression for a single staged row.
_PARTIAL_AGG_EXPRS = (
    {measure: measure for measure in (*_MEASURES, "billions")}
    | {f"{measure}_rows": f"if({measure} IS NULL, 0, 1)" for measure in _MEASURES}
    | {
        f"{measure}_{day}": f"if(dia = {day_number}, {measure}, 0)"
        for measure in ("recharges", "cents", "billions")
        for day_number, day in enumerate(WEEKDAY_SUFFIXES, start=1)
    }
)
_IS_CUTOFF_WEEK = "age = 0"

# Staged rows compress well and partial aggregates are wide, so the shuffle can reach this multiple of the stored size.
PARTIAL_AGG_GROWTH_FACTOR = 12


def _sum_sql(measure: str, condition: str, others: str = "NULL") -> str:
    return f"sum(if({condition}, {measure}, {others}))"


def _mean_sql(measure: str, condition: str) -> str:
    return f"try_divide({_sum_sql(measure, condition)}, {_sum_sql(f'{measure}_rows', condition)})"


def _amount_sql(condition: str, suffix: str = "", others: str = "NULL") -> str:
    return (
        combine_cents_sql(lambda column: _sum_sql(column + suffix, condition, others))
        + " / 100"
    )


def _mean_amount_sql(condition: str) -> str:
    return f"try_divide({combine_cents_sql(lambda column: _sum_sql(column, condition))}, {_sum_sql('cents_rows', condition)}) / 100"


def week_total_features() -> Features:
    """Return the total recharge count and amount for the cutoff week."""
    return {
        "cantidad": _sum_sql("recharges", _IS_CUTOFF_WEEK),
        "monto": _amount_sql(_IS_CUTOFF_WEEK),
    }


def week_mean_features() -> Features:
    """Return the mean recharge count and amount per staged row in the cutoff week."""
    return {
        "avg_cantidad": _mean_sql("recharges", _IS_CUTOFF_WEEK),
        "avg_monto": _mean_amount_sql(_IS_CUTOFF_WEEK),
    }


def weekday_count_features() -> Features:
    """Return the recharge count per day of the cutoff week. Other rows add 0, so inactive days are 0, not null."""
    return {
        f"cantidad_{day}": _sum_sql(f"recharges_{day}", _IS_CUTOFF_WEEK, others="0")
        for day in WEEKDAY_SUFFIXES
    }


def weekday_amount_features() -> Features:
    """Return the recharge amount per day of the cutoff week, zero-filled like `weekday_count_features`."""
    return {
        f"monto_{day}": _amount_sql(_IS_CUTOFF_WEEK, f"_{day}", others="0")
        for day in WEEKDAY_SUFFIXES
    }


def last_day() -> Features:
    """Return the latest activity date in the twelve-week lookback."""
    return {"ultima": "max(day_key)"}


def band_count_features(bands: Sequence[Band] = BANDS) -> Features:
    """Return the mean recharge count per staged row for each band."""
    return {
        f"prep_rech_avgq_evt_{band.name}": _mean_sql("recharges", band.covers("age"))
        for band in bands
    }


def band_amount_features(bands: Sequence[Band] = BANDS) -> Features:
    """Return the mean recharge amount per staged row for each band."""
    return {
        f"prep_rech_avgamt_{band.name}": _mean_amount_sql(band.covers("age"))
        for band in bands
    }


def band_ticket_features(bands: Sequence[Band] = BANDS) -> Features:
    """Return the mean of each staged row's amount per recharge, by band (a mean of ratios, not a ratio of sums)."""
    return {
        f"prep_rech_tkt_{band.name}": f"{_mean_sql('ticket_cents', band.covers('age'))} / 100"
        for band in bands
    }


def all_features() -> Features:
    """Return all 28 feature expressions, keyed by name."""
    week_features = (
        week_total_features()
        | week_mean_features()
        | weekday_count_features()
        | weekday_amount_features()
    )
    return (
        week_features
        | last_day()
        | band_count_features()
        | band_amount_features()
        | band_ticket_features()
    )


def to_partial_aggregates(stage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each staged row to a partial aggregate."""
    measures_df = stage.withColumns(
        {
            "recharges": col("cantidad"),
            **split_money("monto"),
            "ticket_cents": average_ticket(to_cents("monto"), "cantidad"),
        }
    )
    return measures_df.selectExpr(
        *keys,
        "domingo",
        "day_key",
        *[f"{expr} AS {name}" for name, expr in _PARTIAL_AGG_EXPRS.items()],
    )


def weekly_partial_aggregates(stage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce staged rows to one partial aggregate per subscriber and week."""
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in _PARTIAL_AGG_EXPRS]
    return (
        to_partial_aggregates(stage, keys)
        .groupBy(*keys, "domingo")
        .agg(F.expr("max(day_key) AS day_key"), *sum_exprs)
    )


def aggregate_features(
    lookback_df: DataFrame, keys: Sequence[str], features: Features | None = None
) -> DataFrame:
    """Merge partial aggregates with a cutoff (`fin`) and `age` into one row per subscriber and cutoff (`domingo`)."""
    agg_exprs = [
        F.expr(f"{agg_sql} AS {name}")
        for name, agg_sql in (features or all_features()).items()
    ]
    return (
        lookback_df.groupBy(*keys, "fin")
        .agg(*agg_exprs)
        .withColumnRenamed("fin", "domingo")
    )


def recharge_features(
    stage: DataFrame,
    calendar: DataFrame,
    cutoffs: Sequence[date],
    keys: Sequence[str],
    features: Features | None = None,
) -> DataFrame:
    """Compute `features` (all by default) per subscriber for each cutoff present in the calendar.

    A single cutoff needs one shuffle of partial aggregates. With multiple cutoffs, a row can contribute to up to
    twelve of them, so the data is repartitioned by subscriber first to avoid shuffling the 12x fan-out.
    Pre-aggregating by week limits skew: even the largest reseller has only one row per week.
    """
    if len(cutoffs) > 1:
        partials_df = weekly_partial_aggregates(
            filter_lookback(stage, *cutoffs), keys
        ).repartition(*keys)
    else:
        partials_df = to_partial_aggregates(stage, keys)
    return aggregate_features(
        join_lookback(partials_df, calendar, cutoffs), keys, features
    )
