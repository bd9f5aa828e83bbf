"""Aggregate raw top-ups and pack purchases into the daily staging totals used by the weekly features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.functions.dates import week_end, weekday
from airtally.functions.labels import normalize_label
from airtally.functions.measures import sum_money
from airtally.operators.events import get_valid_payments
from airtally.periods import Period


def extract_recharges(
    topups_df: DataFrame, period: Period | None, keys: Sequence[str]
) -> DataFrame:
    """Return valid, deduplicated top-ups in `period`, or for all dates if it is None."""
    return get_valid_payments(topups_df, [*keys, "day_key", "amount"], period)


def aggregate_daily_recharges(
    recharges_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate recharge count (`cantidad`) and amount (`monto`) by subscriber and day. Inactive days have no row."""
    return recharges_df.groupBy(*keys, "day_key").agg(
        expr("count(*) AS cantidad"), sum_money("amount").alias("monto")
    )


def add_week_columns(daily_df: DataFrame) -> DataFrame:
    """Add the week-ending date (`domingo`) and the weekday (`dia`) of `day_key`."""
    return daily_df.withColumns(
        {"domingo": week_end("day_key"), "dia": weekday("day_key")}
    )


def recharge_stage(
    topups_df: DataFrame, period: Period | None, keys: Sequence[str]
) -> DataFrame:
    """Build daily recharge totals with week columns for `period`, or for all dates if it is None."""
    return add_week_columns(
        aggregate_daily_recharges(extract_recharges(topups_df, period, keys), keys)
    )


def extract_packs(
    purchases_df: DataFrame, period: Period, keys: Sequence[str]
) -> DataFrame:
    """Return valid, deduplicated pack purchases in `period`, with `pack_type` normalized."""
    valid_df = get_valid_payments(
        purchases_df, [*keys, "day_key", "pack_type", "amount"], period
    )
    return valid_df.withColumn("pack_type", normalize_label("pack_type"))


def aggregate_daily_packs(packs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate pack count and amount by subscriber, day and pack type."""
    return packs_df.groupBy(*keys, "day_key", "pack_type").agg(
        expr("count(*) AS pack_cantidad"), sum_money("amount").alias("pack_monto")
    )


def build_pack_stage(
    purchases_df: DataFrame, period: Period, keys: Sequence[str]
) -> DataFrame:
    """Build daily pack totals for `period`, with their week-ending date."""
    return add_week_columns(
        aggregate_daily_packs(extract_packs(purchases_df, period, keys), keys)
    ).drop("dia")
