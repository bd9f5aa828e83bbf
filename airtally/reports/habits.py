"""Reports on subscriber recharge behaviour: timing, regularity and trends."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from airtally.functions.labels import pack_family
from airtally.functions.measures import mask_measure, total
from airtally.functions.times import seconds_between
from airtally.operators.events import HAS_MSISDN, get_timed_payments
from airtally.operators.joins import join_group_summary
from airtally.operators.spells import compute_recharge_gaps
from airtally.operators.timeline import with_previous_event
from airtally.operators.weeks import filter_lookback
from airtally.periods import BANDS, Period
from airtally.runtime import materialize
from airtally.scopes import MARKET_COLUMN, NUMBER_COLUMN, SUBSCRIBER_KEYS


def weekend_payers(stage: DataFrame, cutoff: date) -> DataFrame:
    """Return each subscriber's top weekday by amount over twelve weeks, and flag those who pay mostly on weekends."""
    return (
        filter_lookback(stage, cutoff)
        .filter(f"{HAS_MSISDN} AND dia BETWEEN 1 AND 7 AND monto > 0")
        .groupBy(*SUBSCRIBER_KEYS, "dia")
        .agg(expr("sum(monto) AS monto"))
        .groupBy(*SUBSCRIBER_KEYS)
        .agg(
            expr("sum(monto) AS whole"),
            total(mask_measure("dia >= 6", "monto")).alias("weekend"),
            expr("max(monto) AS favourite"),
            expr("max_by(dia, (monto, -dia)) AS favourite_dia"),
        )
        .selectExpr(
            *SUBSCRIBER_KEYS,
            "double(whole) AS amount",
            "double(weekend) / double(whole) AS weekend_share",
            "weekend > whole - weekend AS weekend_payer",
            "favourite_dia",
            "double(favourite) / double(whole) AS favourite_share",
        )
    )


def trend_shift(stage: DataFrame, cutoff: date) -> DataFrame:
    """Classify each subscriber's recharge `trend` across the three bands and compare it with their market's.

    `recent_ratio` is the short-term amount divided by the mean of the other two bands, and `market_ratio` is the same
    ratio for the whole market. Market totals are aggregated and joined back, because a window partitioned by market
    would put the largest market in a single task.
    """
    amount_columns = [f"amount_{band.name}" for band in BANDS]
    subscriber_amounts = materialize(
        filter_lookback(stage, cutoff)
        .selectExpr("*", f"datediff(DATE '{cutoff}', domingo) AS age")
        .filter(
            f"{HAS_MSISDN} AND monto > 0 AND ({' OR '.join(band.covers('age') for band in BANDS)})"
        )
        .groupBy(*SUBSCRIBER_KEYS)
        .agg(
            *[
                total(mask_measure(band.covers("age"), "monto")).alias(name)
                for band, name in zip(BANDS, amount_columns)
            ]
        )
    )
    ratio_sql = "try_divide(double(amount_x1), double(amount_x2 + amount_x3) / 2)"
    market_ratios = (
        subscriber_amounts.groupBy(MARKET_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in amount_columns])
        .selectExpr(MARKET_COLUMN, f"{ratio_sql} AS market_ratio")
    )
    trend_sql = """CASE
        WHEN amount_x1 = 0 THEN 'stopped'
        WHEN amount_x2 = 0 AND amount_x3 = 0 THEN 'new'
        WHEN amount_x1 < amount_x2 AND amount_x2 < amount_x3 THEN 'falling'
        WHEN amount_x1 > amount_x2 AND amount_x2 > amount_x3 THEN 'rising'
        ELSE 'mixed'
    END"""
    return join_group_summary(
        subscriber_amounts, market_ratios, [MARKET_COLUMN]
    ).selectExpr(
        *SUBSCRIBER_KEYS,
        *[f"double({name}) AS {name}" for name in amount_columns],
        f"{ratio_sql} AS recent_ratio",
        "market_ratio",
        f"{trend_sql} AS trend",
    )


def recharge_rhythm(topups: DataFrame, observed: Period) -> DataFrame:
    """Summarize the gaps between recharge days per MSISDN. `overdue` means the idle time exceeds the longest gap."""
    return (
        compute_recharge_gaps(topups, observed, [NUMBER_COLUMN])
        .selectExpr(
            NUMBER_COLUMN, "idle", "sort_array(gaps) AS gaps", "size(gaps) AS count"
        )
        .selectExpr(
            NUMBER_COLUMN,
            "count + 1 AS recharge_days",
            "try_divide(aggregate(gaps, 0, (sum, gap) -> sum + gap), count) AS mean_gap",
            "(get(gaps, int((count - 1) / 2)) + get(gaps, int(count / 2))) / 2 AS median_gap",
            "array_max(gaps) AS max_gap",
            "idle AS idle_days",
            "coalesce(idle > array_max(gaps), false) AS overdue",
        )
    )


def pack_switch_matrix(purchases: DataFrame) -> DataFrame:
    """Build each market's pack type transition matrix with mean time between purchases, including same-type repeats."""
    purchases_with_previous = with_previous_event(
        get_timed_payments(
            purchases, [*SUBSCRIBER_KEYS, "event_id", "event_ts", "pack_type"]
        ).withColumn("pack_type", pack_family("pack_type")),
        SUBSCRIBER_KEYS,
    )
    return (
        purchases_with_previous.filter("previous IS NOT NULL")
        .groupBy(
            MARKET_COLUMN,
            expr("previous.pack_type AS from_type"),
            expr("pack_type AS to_type"),
        )
        .agg(
            expr("count(*) AS moves"),
            F.sum(seconds_between("previous.event_ts", "event_ts")).alias("seconds"),
        )
        .withColumn(
            "moves_from_type",
            F.sum("moves").over(Window.partitionBy(MARKET_COLUMN, "from_type")),
        )
        .selectExpr(
            MARKET_COLUMN,
            "from_type",
            "to_type",
            "moves",
            "moves / moves_from_type AS share",
            "double(seconds) / moves / 3600 AS mean_hours",
        )
    )


def multi_market_numbers(stage: DataFrame, cutoff: date) -> DataFrame:
    """Return MSISDNs that recharged in multiple markets in twelve weeks. Their features differ between the two scopes."""
    return (
        filter_lookback(stage, cutoff)
        .filter(f"{MARKET_COLUMN} IS NOT NULL AND {HAS_MSISDN}")
        .groupBy(*SUBSCRIBER_KEYS)
        .agg(total("monto").alias("amount"))
        .groupBy(NUMBER_COLUMN)
        .agg(
            expr("int(count(*)) AS markets"),
            expr(
                f"array_join(sort_array(collect_list({MARKET_COLUMN})), ',') AS market_list"
            ),
            expr(f"min_by({MARKET_COLUMN}, (-amount, {MARKET_COLUMN})) AS main_market"),
            expr("double(max(amount)) AS main_amount"),
            expr("double(sum(amount) - max(amount)) AS other_amount"),
        )
        .filter("markets > 1")
    )
