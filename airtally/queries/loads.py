"""Daily loads, data quality checks on deliveries, and table maintenance jobs.

A load reads the CSV files in its `inbox`. If none is given, it first restores the files it needs to a scratch
directory from the `snapshot_lines` or `feed_lines` archive in `data_dir`. A daily load logs a warning for a missing
file and continues; with `require_files`, it fails after loading the remaining files.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtally.functions.audit import AuditContext
from airtally.functions.dates import SNAPSHOT_LAG_DAYS
from airtally.operators.joins import union_by_name
from airtally.operators.subscribers import build_status_history
from airtally.plans import audit, event_loads, maintenance, snapshot_loads
from airtally.queries.defaults import (
    ARCHIVE_AUDIT,
    CUTOFF,
    DELIVERY_DATE,
    SNAPSHOT_RUN_DATE,
)
from airtally.queries.folders import (
    restore_archived_deliveries,
    restore_archived_delivery,
    restore_archived_snapshots,
    get_output_warehouse,
    read,
    read_tables,
    read_event_tables,
)
from airtally.reports import deliveries, subscriber_checks
from airtally.scopes import BY_MARKET
from airtally.sources import catalog
from airtally.sources.delimited import IS_VALID
from airtally.sources.feeds import (
    with_snapshot_date,
    parse_feed_lines,
    parse_snapshot_lines,
)
from airtally.sources.warehouse import Warehouse


def daily_snapshot_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = SNAPSHOT_RUN_DATE,
    lag_days: int = SNAPSHOT_LAG_DAYS,
    inbox: str | None = None,
    require_files: bool = False,
    context: AuditContext | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage, load and audit the subscriber file dated `lag_days` before `run_date`, and return the loaded rows."""
    target = get_output_warehouse(spark, output_dir)
    snapshot_date = run_date - timedelta(lag_days)
    inbox = inbox or restore_archived_snapshots(spark, data_dir, snapshot_date)
    report = snapshot_loads.run_daily_load(
        inbox, target, run_date, context or AuditContext(), lag_days
    )
    if require_files:
        report.require_all()
    return target.table(catalog.SNAPSHOTS).read_slices([snapshot_date])


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    context: AuditContext | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load all pending subscriber files in one pass, ignoring unrecognized files, and return the loaded rows."""
    target = get_output_warehouse(spark, output_dir)
    snapshot_dates = snapshot_loads.run_backfill(
        inbox or restore_archived_snapshots(spark, data_dir),
        target,
        context or AuditContext(),
    )
    return target.table(catalog.SNAPSHOTS).read_slices(snapshot_dates)


def daily_events_job(
    spark: SparkSession,
    data_dir: str,
    *,
    load_date: date = DELIVERY_DATE,
    inbox: str | None = None,
    require_files: bool = False,
    context: AuditContext | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage, load and audit one day's three event files, skipping already loaded events, and return the new rows."""
    source = Warehouse(spark, data_dir)
    target = get_output_warehouse(spark, output_dir)
    delivery_dir = inbox or restore_archived_delivery(spark, data_dir, load_date)
    report = event_loads.run_daily_load(
        delivery_dir, target, load_date, context or AuditContext(), earlier=source
    )
    if require_files:
        report.require_all()
    return event_loads.read_loaded_events(target, [load_date])


def event_feed_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    context: AuditContext | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a backlog of overlapping, stale and missing deliveries, deduplicating events across deliveries."""
    target = get_output_warehouse(spark, output_dir)
    inbox = inbox or restore_archived_deliveries(spark, data_dir)
    load_dates = event_loads.run_catch_up(
        inbox, target, context or AuditContext(), Warehouse(spark, data_dir)
    )
    return event_loads.read_loaded_events(target, load_dates)


def load_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    context: AuditContext = ARCHIVE_AUDIT,
    output_dir: str | None = None,
) -> DataFrame:
    """Record line counts and the JSON audit message for every archived file, once per run id."""
    target = get_output_warehouse(spark, output_dir)
    snapshot_lines, feed_lines = read_tables(
        spark, data_dir, catalog.SNAPSHOT_LINES, catalog.FEED_LINES
    )
    dated_snapshot_lines = with_snapshot_date(snapshot_lines).withColumnRenamed(
        "snapshot_date", "load_date"
    )
    parsed_df = union_by_name(
        [parse_snapshot_lines(dated_snapshot_lines), parse_feed_lines(feed_lines)]
    )
    audit.append_load_audit(
        target, audit.compute_line_counts(parsed_df, audit.FILE_COLUMNS), context
    )
    audit_df = target.read(catalog.LOAD_AUDIT).filter(col("run_id") == context.run_id)
    return audit_df.select(
        "file_name",
        "load_date",
        "data_lines",
        "malformed_lines",
        "run_stamp",
        "message",
    )


def load_reject_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every malformed line in the archived files with its rejection reason, for the senders to fix."""
    snapshot_lines, feed_lines = read_tables(
        spark, data_dir, catalog.SNAPSHOT_LINES, catalog.FEED_LINES
    )
    table = get_output_warehouse(spark, output_dir).table(catalog.REJECT_REPORT)
    parsed_df = union_by_name(
        [parse_snapshot_lines(snapshot_lines), parse_feed_lines(feed_lines)]
    )
    table.overwrite(deliveries.reject_report(parsed_df))
    return table.read()


def stale_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an event file was missing or was a duplicate of the previous file."""
    return deliveries.stale_deliveries(read(spark, data_dir, catalog.FEED_LINES))


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event arrival delay per feed and week, to identify weeks that need a rerun."""
    return deliveries.lateness_profile(read_event_tables(spark, data_dir))


def unknown_subscriber_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity of subscribers missing from all snapshots, who get features but are never in the population."""
    return deliveries.unknown_subscribers(
        read_event_tables(spark, data_dir), read(spark, data_dir, catalog.SNAPSHOTS)
    )


def snapshot_coverage_check(
    spark: SparkSession, data_dir: str, *, max_drop_percent: int = 10
) -> DataFrame:
    """Find snapshot dates where a market is missing or a drop in its subscriber count suggests a truncated file."""
    return subscriber_checks.snapshot_coverage(
        read(spark, data_dir, catalog.SNAPSHOTS), max_drop_percent
    )


def daily_snapshot_coverage(
    spark: SparkSession, data_dir: str, *, max_drop_percent: int = 10
) -> DataFrame:
    """Apply the `snapshot_coverage_check` rules to a subscriber file expected daily, including days with no file."""
    snapshots = read(spark, data_dir, catalog.DAILY_SNAPSHOTS)
    return subscriber_checks.snapshot_coverage(
        snapshots, max_drop_percent, due_daily=True
    )


def number_spelling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List padded and prefixed phone number variants, which split one subscriber's activity across several keys."""
    return subscriber_checks.number_format_variants(
        read_tables(spark, data_dir, *catalog.EVENT_TABLES, catalog.SNAPSHOTS)
    )


def staging_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per data quality rule, the staged rows that would silently distort the weekly features."""
    return deliveries.staging_quality(
        *read_tables(spark, data_dir, catalog.RECHARGE_STAGE, catalog.PACK_STAGE)
    )


def event_history_repair(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the four event tables without the duplicates from repeated loads, and report what was double-counted."""
    return maintenance.repair_event_history(
        Warehouse(spark, data_dir), get_output_warehouse(spark, output_dir)
    )


def subscriber_master_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the archived subscriber files into a master table with one current row per subscriber."""
    target = get_output_warehouse(spark, output_dir)
    snapshots, snapshot_lines = read_tables(
        spark, data_dir, catalog.SNAPSHOTS, catalog.SNAPSHOT_LINES
    )
    maintenance.initialize_master(snapshots, target)
    maintenance.upsert_master(
        parse_snapshot_lines(with_snapshot_date(snapshot_lines)).filter(IS_VALID),
        target,
    )
    return target.keyed_table(catalog.SUBSCRIBER_MASTER).read()


def subscriber_status_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the validity periods of each subscriber's segment and active flag (SCD Type 2)."""
    table = get_output_warehouse(spark, output_dir).table(catalog.STATUS_HISTORY)
    table.overwrite(build_status_history(read(spark, data_dir, catalog.SNAPSHOTS)))
    return table.read()


def recharge_staging_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the accumulated recharge staging table from the previous month onward, and return the full table.

    If the table does not exist yet, it is first initialized as of the previous week's run.
    """
    topups = read(spark, data_dir, catalog.TOPUPS)
    target = get_output_warehouse(spark, output_dir, BY_MARKET)
    maintenance.initialize_accumulated_staging(
        topups, target, cutoff - timedelta(weeks=1)
    )
    maintenance.refresh_accumulated_staging(topups, target, cutoff)
    return target.read(catalog.ACCUMULATED_STAGING).drop("month_key")


def late_week_restatement(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Restate the published weekly recharge totals to include late-arriving top-ups, and return the corrections."""
    return maintenance.restate_late_weeks(
        read(spark, data_dir, catalog.TOPUPS),
        get_output_warehouse(spark, output_dir, BY_MARKET),
    )
