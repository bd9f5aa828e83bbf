"""Reports on subscriber behaviour, retention and revenue."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from airtally.periods import Period
from airtally.queries.defaults import CUTOFF, OBSERVED, SNAPSHOT_WEEKS
from airtally.queries.folders import (
    get_output_warehouse,
    read,
    read_tables,
    read_event_tables,
)
from airtally.reports import habits, money_trail, retention, revenue, sketches
from airtally.scopes import BY_MARKET
from airtally.sources.catalog import (
    ADJUSTMENTS,
    LOW_BALANCE,
    PACK_PURCHASES,
    RECHARGE_STAGE,
    RECHARGER_SKETCHES,
    SNAPSHOTS,
    TOPUPS,
)


def weekend_payers(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Find each subscriber's preferred recharge weekday, and flag those who pay mostly on weekends."""
    return habits.weekend_payers(read(spark, data_dir, RECHARGE_STAGE), cutoff)


def recharge_trend_shift(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Compare each subscriber's short-, medium- and long-term recharge amounts to detect changes in behaviour."""
    return habits.trend_shift(read(spark, data_dir, RECHARGE_STAGE), cutoff)


def recharge_rhythm(
    spark: SparkSession, data_dir: str, *, observed: Period = OBSERVED
) -> DataFrame:
    """Compute the gaps between each MSISDN's recharge days, and flag those idle beyond their longest previous gap."""
    return habits.recharge_rhythm(read(spark, data_dir, TOPUPS), observed)


def pack_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pack type transitions between each subscriber's consecutive purchases, per market."""
    return habits.pack_switch_matrix(read(spark, data_dir, PACK_PURCHASES))


def multi_market_numbers(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """List the MSISDNs that recharge in multiple markets, for which single-market and per-market features differ."""
    return habits.multi_market_numbers(read(spark, data_dir, RECHARGE_STAGE), cutoff)


def recharge_survival_curve(
    spark: SparkSession, data_dir: str, *, observed: Period = OBSERVED
) -> DataFrame:
    """Estimate, per market, the probability that a subscriber has not yet recharged after a given number of days."""
    return retention.survival_curve(read(spark, data_dir, TOPUPS), observed)


def recharge_cohort_retention(
    spark: SparkSession, data_dir: str, *, observed: Period = OBSERVED
) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of first recharge."""
    return retention.cohort_retention(read(spark, data_dir, TOPUPS), observed)


def population_flow(
    spark: SparkSession, data_dir: str, *, weeks: Period = SNAPSHOT_WEEKS
) -> DataFrame:
    """Break down the weekly change in each market's active population into new, reactivated and churned subscribers."""
    return retention.population_flow(read(spark, data_dir, SNAPSHOTS), weeks)


def recharge_value_scores(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Score each recharging subscriber from 1 to 5 on recency, frequency and amount (RFM) within their market."""
    return revenue.rfm_scores(read(spark, data_dir, TOPUPS), cutoff)


def top_rechargers(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank the top recharging MSISDNs in each market and week, with their share of the total."""
    return revenue.top_rechargers(read(spark, data_dir, TOPUPS), places)


def market_weekly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly recharge, pack, adjustment and low-balance metrics per market and across all markets."""
    return revenue.market_dashboard(
        *read_tables(spark, data_dir, TOPUPS, PACK_PURCHASES, ADJUSTMENTS, LOW_BALANCE)
    )


def segment_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly recharges by each subscriber's point-in-time segment."""
    return revenue.segment_revenue(*read_tables(spark, data_dir, TOPUPS, SNAPSHOTS))


def low_balance_response(
    spark: SparkSession, data_dir: str, *, within_hours: int = 168
) -> DataFrame:
    """Match each low-balance alert to the MSISDN's next top-up."""
    alerts, topups = read_tables(spark, data_dir, LOW_BALANCE, TOPUPS)
    return money_trail.low_balance_response(
        alerts, topups, timedelta(hours=within_hours)
    )


def pack_topup_attribution(
    spark: SparkSession, data_dir: str, *, within_hours: int = 72
) -> DataFrame:
    """Attribute each pack purchase to the preceding top-up, showing how much of each recharge is spent on packs."""
    topups, packs = read_tables(spark, data_dir, TOPUPS, PACK_PURCHASES)
    return money_trail.pack_attribution(topups, packs, timedelta(hours=within_hours))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile consecutive snapshot balances with the transactions between them to find unexplained credit."""
    tables = read_tables(
        spark, data_dir, SNAPSHOTS, TOPUPS, ADJUSTMENTS, PACK_PURCHASES
    )
    return money_trail.balance_reconciliation(*tables)


def approx_rolling_rechargers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write weekly recharger sketches per market, and estimate distinct rechargers over 1, 4 and 12 rolling weeks."""
    table = get_output_warehouse(spark, output_dir, BY_MARKET).table(RECHARGER_SKETCHES)
    table.overwrite(sketches.weekly_recharger_sketches(read(spark, data_dir, TOPUPS)))
    return sketches.rolling_rechargers(table.read())


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of recharge amounts per market and week."""
    return sketches.ticket_quantiles(read(spark, data_dir, TOPUPS))


def approx_heavy_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: MSISDNs, usually resellers, with a disproportionate share of a raw event table."""
    return sketches.heavy_hitters(read_event_tables(spark, data_dir))
