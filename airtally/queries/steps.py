"""Individual steps of the daily and weekly jobs, run on the input tables to trace how a value is derived.

Each query is named after the operator or expression that it demonstrates.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from airtally.functions import audit, dates, measures
from airtally.operators import packs, recharge, staging, weeks
from airtally.periods import BANDS, QUARTER_DAYS, Period
from airtally.plans import event_loads, snapshot_loads
from airtally.queries.defaults import ARCHIVE_AUDIT, CUTOFF, DELIVERY_DATE, SNAPSHOT_DAY
from airtally.queries.folders import (
    restore_archived_deliveries,
    restore_archived_delivery,
    restore_archived_snapshots,
    get_output_warehouse,
    read,
    read_tables,
)
from airtally.scopes import SINGLE_MARKET, SUBSCRIBER_KEYS
from airtally.sources import catalog, feeds, inbox
from airtally.sources.catalog import (
    CALENDAR,
    PACK_PURCHASES,
    PACK_STAGE,
    RECHARGE_STAGE,
    TOPUPS,
)
from airtally.sources.delimited import IS_VALID
from airtally.sources.warehouse import Warehouse

# Daily load steps, run on the archived files.


def scan_dated_files(
    spark: SparkSession, data_dir: str, *, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return the raw lines of the subscriber file that the daily load selects for `day`."""
    return inbox.scan_dated_files(spark, _restore_snapshot_file(spark, data_dir, day))


def rotate_snapshot_stage(
    spark: SparkSession, data_dir: str, *, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Stage the two previous days, rotate in the file for `day`, and return the valid lines left in staging."""
    inbox_dir = restore_archived_snapshots(
        spark, data_dir, *Period.ending(day, 3).days()
    )
    target = get_output_warehouse(spark)
    paths = inbox.find_snapshot_files(spark, inbox_dir)
    snapshot_loads.stage_snapshot_files(
        target,
        {file_date: path for file_date, path in paths.items() if file_date < day},
    )
    if day in paths:
        snapshot_loads.rotate_snapshot_stage(target, paths[day], day)
    return catalog.SNAPSHOTS.conform(
        target.read(catalog.STAGED_SNAPSHOTS).filter(IS_VALID)
    )


def load_snapshot(
    spark: SparkSession, data_dir: str, *, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Load one day's subscriber file into the single-market snapshot table, and return the loaded rows."""
    target = get_output_warehouse(spark)
    staged = snapshot_loads.stage_snapshot_files(
        target, _restore_snapshot_file(spark, data_dir, day)
    )
    snapshot_loads.load_snapshot(staged, target, [day])
    return target.for_scope(SINGLE_MARKET).read(catalog.SNAPSHOTS)


def load_market_snapshot(
    spark: SparkSession, data_dir: str, *, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Load one day's subscriber file into the per-market snapshot table, and return the loaded rows."""
    target = get_output_warehouse(spark)
    staged = snapshot_loads.stage_snapshot_files(
        target, _restore_snapshot_file(spark, data_dir, day)
    )
    snapshot_loads.load_market_snapshot(staged, target, [day])
    return target.read(catalog.SNAPSHOTS)


def refresh_event_stage(
    spark: SparkSession, data_dir: str, *, load_date: date = DELIVERY_DATE
) -> DataFrame:
    """Return the valid lines in staging after the delivery for `load_date` replaces the previous day's."""
    days = (load_date - timedelta(1), load_date)
    target = get_output_warehouse(spark)
    inbox_dir = restore_archived_deliveries(spark, data_dir, *days)
    for day in days:
        event_loads.refresh_event_stage(
            target,
            inbox.find_delivery(spark, inbox.delivery_folder(inbox_dir, day), day),
        )
    return catalog.FEED_EVENTS.conform(
        target.read(catalog.STAGED_EVENTS).filter(IS_VALID)
    )


def load_topups(
    spark: SparkSession, data_dir: str, *, load_date: date = DELIVERY_DATE
) -> DataFrame:
    """Load only the top-up file of a delivery, and return the new top-ups."""
    return _load_feed(spark, data_dir, feeds.TOPUP_FEED, load_date)


def load_adjustments(
    spark: SparkSession, data_dir: str, *, load_date: date = DELIVERY_DATE
) -> DataFrame:
    """Load only the adjustment file of a delivery, and return the new adjustments."""
    return _load_feed(spark, data_dir, feeds.ADJUSTMENT_FEED, load_date)


def load_low_balance(
    spark: SparkSession, data_dir: str, *, load_date: date = DELIVERY_DATE
) -> DataFrame:
    """Load only the low-balance file of a delivery, and return the new alerts."""
    return _load_feed(spark, data_dir, feeds.LOW_BALANCE_FEED, load_date)


def parse_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived subscriber file's line count and the date parsed from its name (null if unrecognised)."""
    files = (
        read(spark, data_dir, catalog.SNAPSHOT_LINES)
        .groupBy("file_name")
        .agg(expr("count(*) AS lines"))
    )
    return files.withColumn("snapshot_date", feeds.snapshot_date("file_name"))


def load_day_keys(
    spark: SparkSession, data_dir: str, *, lag_days: int | None = None
) -> DataFrame:
    """For each top-up load date, return the keys and file names of the snapshots that its run loads and drops."""
    run_dates = Warehouse(spark, data_dir).read(TOPUPS, "load_date").distinct()
    return run_dates.withColumn(
        "keys", dates.load_day_keys("load_date", lag_days)
    ).select("load_date", "keys.*")


def audit_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest top-up timestamp in each delivery, in the audit message format."""
    latest_event_ts = audit.format_audit_timestamp(F.max("event_ts")).alias(
        "newest_event"
    )
    return read(spark, data_dir, TOPUPS).groupBy("load_date").agg(latest_event_ts)


def audit_json(
    spark: SparkSession, data_dir: str, *, context: audit.AuditContext = ARCHIVE_AUDIT
) -> DataFrame:
    """Build the audit message for each archived event file, without persisting it."""
    files = (
        Warehouse(spark, data_dir)
        .read(catalog.FEED_LINES, "file_name", "load_date")
        .distinct()
    )
    return files.withColumn(
        "message", audit.build_audit_json(col("file_name"), context)
    )


# Staging steps of the single-market job.


def recharge_extract(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Extract the qualifying top-ups in the twelve weeks ending on the cutoff."""
    quarter = Period.ending(cutoff, QUARTER_DAYS)
    return staging.extract_recharges(
        read(spark, data_dir, TOPUPS), quarter, SINGLE_MARKET.keys
    )


def recharge_daily(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Aggregate the extracted top-ups by MSISDN and day."""
    return staging.aggregate_daily_recharges(
        recharge_extract(spark, data_dir, cutoff=cutoff), SINGLE_MARKET.keys
    )


def recharge_stage(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Add week and weekday columns to the daily recharge totals per MSISDN."""
    return staging.add_week_columns(recharge_daily(spark, data_dir, cutoff=cutoff))


def pack_extract(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Extract qualifying pack purchases from the start of the previous month to the cutoff, with normalised types."""
    period = Period(Period.month_before(cutoff).first, cutoff)
    return staging.extract_packs(
        read(spark, data_dir, PACK_PURCHASES), period, SINGLE_MARKET.keys
    )


def pack_daily(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Aggregate the extracted pack purchases by MSISDN, day and pack type."""
    return staging.aggregate_daily_packs(
        pack_extract(spark, data_dir, cutoff=cutoff), SINGLE_MARKET.keys
    )


def pack_stage(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Add the week column to the daily pack totals per MSISDN."""
    return staging.add_week_columns(pack_daily(spark, data_dir, cutoff=cutoff)).drop(
        "dia"
    )


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw top-up rows per billing month, which exposes dates that are off by years."""
    month = dates.month_key("day_key").alias("month_key")
    return (
        read(spark, data_dir, TOPUPS).groupBy(month).agg(expr("count(*) AS topup_rows"))
    )


def previous_month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery, return the first month that a staging refresh recomputes and the count of older top-up rows."""
    topups = read(spark, data_dir, TOPUPS).withColumns(
        {
            "from_month": dates.previous_month_key("load_date"),
            "month": dates.month_key("day_key"),
        }
    )
    return topups.groupBy("load_date", "from_month").agg(
        expr("count_if(month < from_month) AS older_rows")
    )


def last_sunday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery, return the cutoff of a weekly run started that day and the count of top-up rows on or before it."""
    topups = read(spark, data_dir, TOPUPS).withColumn(
        "cutoff", dates.last_sunday("load_date")
    )
    return topups.groupBy("load_date", "cutoff").agg(
        expr("count_if(day_key <= cutoff) AS rows_in_closed_weeks")
    )


# Steps that build the weekly input from staged rows.


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the MSISDN, week and amount of all staged recharges, pruning the other columns."""
    return Warehouse(spark, data_dir).read(RECHARGE_STAGE, "msisdn", "domingo", "monto")


def replace_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite one week of staged recharges in `output_dir` with the same week from `data_dir`, and return it."""
    table = get_output_warehouse(spark, output_dir).table(RECHARGE_STAGE)
    table.replace_slice(
        weeks.filter_cutoff(read(spark, data_dir, RECHARGE_STAGE), "domingo", cutoff),
        cutoff,
    )
    return table.read_slices([cutoff])


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar row that a run would currently write for each week with staged recharges."""
    return weeks.build_week_calendar(
        read(spark, data_dir, catalog.TOKENS), _read_staged_weeks(spark, data_dir)
    )


def days_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last Sunday of the three lookback bands for each week with staged recharges."""
    band_bounds = {}
    for band in BANDS:
        band_bounds[f"{band.name}_oldest"] = dates.days_before("fin", band.oldest)
        band_bounds[f"{band.name}_newest"] = dates.days_before("fin", band.newest)
    return _read_staged_weeks(spark, data_dir).withColumns(band_bounds)


def filter_cutoff(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Filter staged packs to the cutoff week."""
    return weeks.filter_cutoff(read(spark, data_dir, PACK_STAGE), "domingo", cutoff)


def filter_lookback(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Filter staged recharges to the twelve-week lookback window ending on the cutoff."""
    return weeks.filter_lookback(read(spark, data_dir, RECHARGE_STAGE), cutoff)


def join_lookback(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Join staged recharges in the lookback window to the cutoff's calendar row, adding the age of their week."""
    return weeks.join_lookback(
        *read_tables(spark, data_dir, RECHARGE_STAGE, CALENDAR), [cutoff]
    )


def join_week(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the staged packs that match the cutoff's calendar row."""
    return weeks.join_week(
        *read_tables(spark, data_dir, PACK_STAGE, CALENDAR), [cutoff]
    )


def mask_measure(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Add one amount column per band to the `join_lookback` rows, masking amounts outside that band."""
    masked_amounts = {
        f"monto_{band.name}": measures.mask_measure(band.covers("age"), "monto")
        for band in BANDS
    }
    return join_lookback(spark, data_dir, cutoff=cutoff).withColumns(masked_amounts)


def ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the average ticket (amount per recharge) to each staged recharge row."""
    stage = read(spark, data_dir, RECHARGE_STAGE)
    return stage.withColumn(
        "ticket", measures.average_ticket(expr("double(monto)"), "cantidad")
    )


def order_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pack totals per subscriber and staged week, sorted by week ascending."""
    rollup = packs.rollup_by_pack_type(
        read(spark, data_dir, PACK_STAGE), SUBSCRIBER_KEYS
    )
    return weeks.order_by_week(
        packs.aggregate_weekly_features(
            rollup, SUBSCRIBER_KEYS, packs.weekly_total_features()
        )
    )


# Feature groups, keyed by market and MSISDN.


def recharge_week_totals(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the week's total recharge count and amount."""
    return _build_recharge_feature_group(
        spark, data_dir, cutoff, recharge.week_total_features()
    )


def recharge_week_means(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the week's mean recharge count and amount per staged row."""
    return _build_recharge_feature_group(
        spark, data_dir, cutoff, recharge.week_mean_features()
    )


def recharge_weekday_counts(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Count the week's recharges by weekday."""
    return _build_recharge_feature_group(
        spark, data_dir, cutoff, recharge.weekday_count_features()
    )


def recharge_weekday_amounts(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Sum the week's recharge amounts by weekday."""
    return _build_recharge_feature_group(
        spark, data_dir, cutoff, recharge.weekday_amount_features()
    )


def recharge_last_day(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the latest recharge day in the twelve-week lookback window."""
    return _build_recharge_feature_group(spark, data_dir, cutoff, recharge.last_day())


def recharge_band_counts(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the mean recharge count per staged row in each band."""
    return _build_recharge_feature_group(
        spark, data_dir, cutoff, recharge.band_count_features()
    )


def recharge_band_amounts(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the mean amount per staged row in each band."""
    return _build_recharge_feature_group(
        spark, data_dir, cutoff, recharge.band_amount_features()
    )


def recharge_band_tickets(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the mean amount per recharge in each band."""
    return _build_recharge_feature_group(
        spark, data_dir, cutoff, recharge.band_ticket_features()
    )


def pack_type_rollup(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Aggregate the week's packs by type into count, amount in cents and latest purchase day."""
    rollup = packs.rollup_by_pack_type(
        join_week(spark, data_dir, cutoff=cutoff), SUBSCRIBER_KEYS
    )
    return rollup.withColumn(
        "cents", expr(measures.combine_cents_sql(lambda part: part))
    ).drop("billions")


def pack_week_totals(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the week's total pack count and amount."""
    return _build_pack_feature_group(
        spark, data_dir, cutoff, packs.weekly_total_features()
    )


def pack_week_means(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the mean count and amount per pack type purchased in the week."""
    return _build_pack_feature_group(
        spark, data_dir, cutoff, packs.weekly_mean_features()
    )


def pack_type_pivot(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Pivot the week's pack count and amount by the four main pack types."""
    return _build_pack_feature_group(
        spark, data_dir, cutoff, packs.type_pivot_features()
    )


def pack_last_day(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the latest pack purchase day in the week."""
    return _build_pack_feature_group(spark, data_dir, cutoff, packs.last_day_features())


def _restore_snapshot_file(
    spark: SparkSession, data_dir: str, day: date
) -> dict[date, str]:
    return inbox.find_snapshot_files(
        spark, restore_archived_snapshots(spark, data_dir, day)
    )


def _load_feed(
    spark: SparkSession, data_dir: str, feed: feeds.Feed, load_date: date
) -> DataFrame:
    target = get_output_warehouse(spark)
    delivery = inbox.find_delivery(
        spark, restore_archived_delivery(spark, data_dir, load_date), load_date, [feed]
    )
    staged = event_loads.refresh_event_stage(target, delivery)
    event_loads.load_feed(staged, target, feed, [load_date], Warehouse(spark, data_dir))
    return target.read(feed.table)


def _read_staged_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_recharges = read(spark, data_dir, RECHARGE_STAGE).filter(
        "day_key IS NOT NULL"
    )
    return daily_recharges.select(dates.week_end("day_key").alias("fin")).distinct()


def _build_recharge_feature_group(
    spark: SparkSession, data_dir: str, cutoff: date, features: recharge.Features
) -> DataFrame:
    stage, calendar = read_tables(spark, data_dir, RECHARGE_STAGE, CALENDAR)
    return recharge.recharge_features(
        stage, calendar, [cutoff], SUBSCRIBER_KEYS, features
    )


def _build_pack_feature_group(
    spark: SparkSession, data_dir: str, cutoff: date, features: recharge.Features
) -> DataFrame:
    stage, calendar = read_tables(spark, data_dir, PACK_STAGE, CALENDAR)
    return packs.pack_features(stage, calendar, [cutoff], SUBSCRIBER_KEYS, features)
