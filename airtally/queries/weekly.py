"""Weekly and monthly jobs, and the steps of those jobs that also run standalone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.audit import AuditContext
from airtally.operators.joins import union_by_name
from airtally.operators.staging import recharge_stage
from airtally.operators.weeks import order_by_week
from airtally.periods import LAPSE_DAYS, Period, require_sunday, last_sunday_before
from airtally.plans import control, monthly, weekly
from airtally.plans.backlog import load_and_run_weeks
from airtally.queries.defaults import (
    CUTOFF,
    DELIVERED_WEEKS,
    MONTH_TURN_DATE,
    MONTHLY_RUN_DATE,
    WEEKLY_RUN_DATE,
    WINDOW_START,
)
from airtally.queries.folders import (
    restore_archived_deliveries,
    restore_archived_snapshots,
    get_output_warehouse,
    read,
    read_tables,
)
from airtally.runtime import step
from airtally.scopes import BY_MARKET, SINGLE_MARKET
from airtally.sources import catalog
from airtally.sources.warehouse import Warehouse


def weekly_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = WEEKLY_RUN_DATE,
    cutoff: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the single-market week: calendar row, population, recharge and pack features, then the token.

    The week ends on `cutoff`, by default the last Sunday before `run_date`. Returns one wide row per number.
    """
    return _run_week(
        data_dir,
        get_output_warehouse(spark, output_dir, SINGLE_MARKET),
        cutoff or last_sunday_before(run_date),
    )


def weekly_job_by_market(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = WEEKLY_RUN_DATE,
    cutoff: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the same steps as `weekly_job` per market, treating an MSISDN in two markets as two subscribers."""
    return _run_week(
        data_dir,
        get_output_warehouse(spark, output_dir, BY_MARKET),
        cutoff or last_sunday_before(run_date),
    )


def weekly_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    single_market: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Complete every week that was started but has no completion token, and return the control totals of those weeks.

    Uses the per-market scope unless `single_market` is set.
    """
    target = get_output_warehouse(
        spark, output_dir, SINGLE_MARKET if single_market else BY_MARKET
    )
    return weekly.compute_control_totals(
        target,
        weekly.run_unfinished_weeks(_prepare_control_tables(data_dir, target), target),
    )


def weekly_chain_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = WEEKLY_RUN_DATE,
    cutoff: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the single-market weekly job, then build the twelve-week trend and four-week window and return their join."""
    return _run_chain(
        data_dir,
        get_output_warehouse(spark, output_dir, SINGLE_MARKET),
        cutoff or last_sunday_before(run_date),
    )


def weekly_chain_job_by_market(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = WEEKLY_RUN_DATE,
    cutoff: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the same steps as `weekly_chain_job`, keyed by market and MSISDN."""
    return _run_chain(
        data_dir,
        get_output_warehouse(spark, output_dir, BY_MARKET),
        cutoff or last_sunday_before(run_date),
    )


def files_to_features_job(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = DELIVERED_WEEKS,
    snapshot_inbox: str | None = None,
    event_inbox: str | None = None,
    context: AuditContext | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load pending subscriber files and event deliveries, then run the per-market weekly job on existing and new rows.

    Falls back to the archived files if an inbox is not given. Returns the `weekly_job_by_market` rows for each cutoff.
    """
    target = get_output_warehouse(spark, output_dir)
    weeks = sorted(set(map(require_sunday, cutoffs)))
    snapshot_dir = snapshot_inbox or restore_archived_snapshots(spark, data_dir)
    event_dir = event_inbox or restore_archived_deliveries(spark, data_dir)
    load_and_run_weeks(
        Warehouse(spark, data_dir),
        target,
        snapshot_dir,
        event_dir,
        weeks,
        context or AuditContext(),
    )
    return union_by_name(
        weekly.read_week_overview(target.for_scope(BY_MARKET), cutoff)
        for cutoff in weeks
    )


def monthly_close_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = MONTHLY_RUN_DATE,
    single_market: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Close the month before `run_date`: write recharge and pack totals per subscriber, then the completion token.

    Uses the per-market scope unless `single_market` is set.
    """
    source = Warehouse(spark, data_dir)
    target = get_output_warehouse(
        spark, output_dir, SINGLE_MARKET if single_market else BY_MARKET
    )
    control.copy_control_tables(source, target, [catalog.TOKENS])
    return target.table(catalog.MONTHLY_TOTALS).read_slices(
        [monthly.close_month(source, target, run_date)]
    )


def month_turn_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = MONTH_TURN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Close the single-market month before `run_date`, and record its token in the last full week's calendar row.

    Returns the monthly totals per MSISDN, with the `fin` and `last_monthly` columns of that calendar row.
    """
    target = get_output_warehouse(spark, output_dir, SINGLE_MARKET)
    month = monthly.close_month(
        _prepare_control_tables(data_dir, target), target, run_date
    )
    with step("calendar"):
        calendar_row = control.refresh_calendar(target, [last_sunday_before(run_date)])
    totals = target.table(catalog.MONTHLY_TOTALS).read_slices([month])
    return totals.withColumns(
        {name: calendar_row.select(name).scalar() for name in ("fin", "last_monthly")}
    )


def week_calendar_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the cutoff's row in the week calendar, recording the latest monthly run, and return the full calendar."""
    target = get_output_warehouse(spark, output_dir, SINGLE_MARKET)
    control.copy_control_tables(Warehouse(spark, data_dir), target)
    control.refresh_calendar(target, [require_sunday(cutoff)])
    return target.read(catalog.CALENDAR)


def active_population(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the MSISDNs that are active in their latest snapshot of the cutoff's month."""
    return _build_population(
        data_dir, get_output_warehouse(spark, output_dir, SINGLE_MARKET), cutoff
    )


def active_population_by_market(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each market's subscribers that are active in their latest snapshot as of the cutoff, regardless of age."""
    return _build_population(
        data_dir, get_output_warehouse(spark, output_dir, BY_MARKET), cutoff
    )


def recharge_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate twelve weeks of raw top-ups into daily totals per subscriber, with weekday and week columns."""
    target = get_output_warehouse(spark, output_dir, BY_MARKET)
    weekly.stage_recharges(read(spark, data_dir, catalog.TOPUPS), target, [cutoff])
    return target.read(catalog.RECHARGE_STAGING)


def pack_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate raw pack purchases since the previous month into daily totals per subscriber and normalised type."""
    target = get_output_warehouse(spark, output_dir, BY_MARKET)
    weekly.stage_packs(read(spark, data_dir, catalog.PACK_PURCHASES), target, [cutoff])
    return target.read(catalog.PACK_STAGING)


def recharge_features(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the week's 28 recharge features per MSISDN, from activity staged by an upstream system."""
    return _build_recharge_features(
        data_dir, get_output_warehouse(spark, output_dir, SINGLE_MARKET), [cutoff]
    )


def recharge_features_by_market(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the week's 28 recharge features per market and MSISDN."""
    return _build_recharge_features(
        data_dir, get_output_warehouse(spark, output_dir, BY_MARKET), [cutoff]
    )


def recharge_features_backfill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill the per-market recharge features for all calendar weeks in one pass, and return them oldest first."""
    cutoffs = control.get_calendar_cutoffs(read(spark, data_dir, catalog.CALENDAR))
    return order_by_week(
        _build_recharge_features(
            data_dir, get_output_warehouse(spark, output_dir, BY_MARKET), cutoffs
        )
    )


def pack_features(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the week's 13 pack features per number, from activity that another system has staged."""
    return _build_pack_features(
        data_dir, get_output_warehouse(spark, output_dir, SINGLE_MARKET), [cutoff]
    )


def pack_features_by_market(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the week's 13 pack features per market and number."""
    return _build_pack_features(
        data_dir, get_output_warehouse(spark, output_dir, BY_MARKET), [cutoff]
    )


def pack_features_backfill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the per-market pack features of every calendar week in one pass, and return them oldest first."""
    cutoffs = control.get_calendar_cutoffs(read(spark, data_dir, catalog.CALENDAR))
    return order_by_week(
        _build_pack_features(
            data_dir, get_output_warehouse(spark, output_dir, BY_MARKET), cutoffs
        )
    )


def trend_12w(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the twelve-week trend per subscriber: staged recharge and pack totals, and active week counts."""
    target = get_output_warehouse(spark, output_dir, BY_MARKET)
    recharges, packs = read_tables(
        spark, data_dir, catalog.RECHARGE_STAGE, catalog.PACK_STAGE
    )
    weekly.refresh_trend(recharges, packs, target, require_sunday(cutoff))
    return target.table(catalog.TREND).read_slices([cutoff])


def window_4w(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = WINDOW_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Write recharge totals over the next 28 days for subscribers active on `start`, flagging those with none."""
    target = get_output_warehouse(spark, output_dir, BY_MARKET)
    snapshots, topups = read_tables(spark, data_dir, catalog.SNAPSHOTS, catalog.TOPUPS)
    recharges = recharge_stage(
        topups, Period.following(start, LAPSE_DAYS), BY_MARKET.keys
    )
    weekly.refresh_window(snapshots, recharges, target, start)
    return target.table(catalog.WINDOW).read_slices([start])


def _prepare_control_tables(data_dir: str, target: Warehouse) -> Warehouse:
    source = Warehouse(target.spark, data_dir)
    control.copy_control_tables(source, target)
    return source


def _run_week(data_dir: str, target: Warehouse, cutoff: date) -> DataFrame:
    require_sunday(cutoff)
    weekly.run_weeks(_prepare_control_tables(data_dir, target), target, [cutoff])
    return weekly.read_week_overview(target, cutoff)


def _run_chain(data_dir: str, target: Warehouse, cutoff: date) -> DataFrame:
    require_sunday(cutoff)
    weekly.run_chain(_prepare_control_tables(data_dir, target), target, cutoff)
    return weekly.read_chain_overview(target, cutoff)


def _build_population(data_dir: str, target: Warehouse, cutoff: date) -> DataFrame:
    weekly.refresh_population(
        read(target.spark, data_dir, catalog.SNAPSHOTS), target, [cutoff]
    )
    return target.table(catalog.POPULATION).read_slices([cutoff])


def _build_recharge_features(
    data_dir: str, target: Warehouse, cutoffs: list[date]
) -> DataFrame:
    stage, calendar = read_tables(
        target.spark, data_dir, catalog.RECHARGE_STAGE, catalog.CALENDAR
    )
    weekly.refresh_recharge_features(stage, calendar, target, cutoffs)
    return target.table(catalog.RECHARGE_FEATURES).read_slices(cutoffs)


def _build_pack_features(
    data_dir: str, target: Warehouse, cutoffs: list[date]
) -> DataFrame:
    stage, calendar = read_tables(
        target.spark, data_dir, catalog.PACK_STAGE, catalog.CALENDAR
    )
    weekly.refresh_pack_features(stage, calendar, target, cutoffs)
    return target.table(catalog.PACK_FEATURES).read_slices(cutoffs)
