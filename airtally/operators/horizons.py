"""Multi-week aggregates: the twelve-week trend, the four-week outcome window and calendar-month totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from airtally.functions.activity import active_steps, activity_pattern
from airtally.functions.measures import sum_money, total
from airtally.operators.events import get_valid_payments
from airtally.operators.joins import union_by_name
from airtally.operators.weeks import filter_cutoff
from airtally.periods import LAPSE_DAYS, QUARTER_DAYS, Period


def build_trend_12w(
    recharges: DataFrame, packs: DataFrame, cutoff: date, keys: Sequence[str]
) -> DataFrame:
    """Aggregate recharge and pack counts, amounts and active weeks over the twelve weeks up to `cutoff`.

    The inputs can be the staging tables or the weekly feature tables, which use the same measure column names. A
    week is active if its total count is positive. A subscriber present in only one input gets zeros for the other.
    """
    measure_columns = {
        "recharge": ("cantidad", "monto"),
        "pack": ("pack_cantidad", "pack_monto"),
    }
    weekly_aggs, quarterly_aggs = [], []
    for event_type, (count_column, amount_column) in measure_columns.items():
        weekly_aggs += [
            F.sum(count_column).alias(count_column),
            sum_money(amount_column).alias(amount_column),
        ]
        quarterly_aggs += [
            total(count_column).alias(f"{event_type}_count"),
            sum_money(amount_column).alias(f"{event_type}_amount"),
            expr(f"count_if({count_column} > 0) AS {event_type}_weeks"),
        ]
    return (
        filter_cutoff(
            union_by_name([recharges, packs]),
            "domingo",
            *Period.ending(cutoff, QUARTER_DAYS).sundays(),
        )
        .groupBy(*keys, "domingo")
        .agg(*weekly_aggs)
        .groupBy(*keys)
        .agg(*quarterly_aggs)
        .withColumn("domingo", lit(cutoff))
    )


def build_window_4w(
    population: DataFrame, recharge_stage: DataFrame, start: date, keys: Sequence[str]
) -> DataFrame:
    """Aggregate recharges in the 28 days after `start` for each subscriber in `population`, flagging those with none."""
    recharges = recharge_stage.filter(
        Period.following(start, LAPSE_DAYS).covers("day_key")
    )
    return (
        union_by_name(
            [
                population.selectExpr(*keys, "true AS member"),
                recharges.select(*keys, "cantidad", "monto"),
            ]
        )
        .groupBy(*keys)
        .agg(
            expr("any(member) AS member"),
            total("cantidad").alias("next_count"),
            sum_money("monto").alias("next_amount"),
        )
        .filter("member")
        .selectExpr(
            "* EXCEPT (member)",
            f"DATE '{start}' AS window_start",
            "next_count = 0 AS no_recharge",
        )
    )


def build_monthly_totals(
    topups: DataFrame, purchases: DataFrame, month: Period, keys: Sequence[str]
) -> DataFrame:
    """Aggregate recharge and pack totals for each subscriber with either in `month`. Missing totals are 0."""
    recharges = get_valid_payments(
        topups, [*keys, "day_key", "amount"], month
    ).withColumnRenamed("amount", "recharge")
    packs = get_valid_payments(purchases, [*keys, "amount"], month).withColumnRenamed(
        "amount", "pack"
    )
    return (
        union_by_name([recharges, packs])
        .groupBy(*keys)
        .agg(
            count("recharge").alias("recharge_count"),
            sum_money("recharge").alias("recharge_amount"),
            active_steps(activity_pattern("day_key", month)).alias("recharge_days"),
            count("pack").alias("pack_count"),
            sum_money("pack").alias("pack_amount"),
        )
    )
