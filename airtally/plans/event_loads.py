"""Load the top-up, adjustment and low-balance files.

File names are the same every day, so a stale file that the sender failed to refresh looks like a new one. Events are
therefore deduplicated by id against the loaded history. Each write overwrites whole load date partitions, and those
partitions are excluded from the history, so reruns are idempotent.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from airtally.functions.audit import AuditContext
from airtally.operators.events import filter_new_events
from airtally.operators.joins import union_by_name
from airtally.plans.audit import (
    FILE_COLUMNS,
    LoadReport,
    compute_line_counts,
    append_load_audit,
)
from airtally.runtime import run_concurrently, step
from airtally.sources import catalog
from airtally.sources.delimited import IS_VALID, rejected_lines
from airtally.sources.feeds import FEEDS, Feed, parse_feed_lines
from airtally.sources.inbox import (
    FeedFile,
    find_backlog,
    find_delivery,
    scan_feed_files,
)
from airtally.sources.warehouse import Warehouse


def run_daily_load(
    delivery_dir: str,
    target: Warehouse,
    load_date: date,
    context: AuditContext,
    earlier: Warehouse | None = None,
) -> LoadReport:
    """Load the three files in `delivery_dir` as the delivery for `load_date`. A missing file is audited as empty."""
    feed_files = find_delivery(target.spark, delivery_dir, load_date)
    load_files(feed_files, [load_date], target, context, earlier)
    loaded_names = tuple(file.feed.file_name for file in feed_files)
    report = LoadReport(
        loaded_names,
        missing=tuple(
            feed.file_name for feed in FEEDS if feed.file_name not in loaded_names
        ),
    )
    report.log_missing(delivery_dir)
    return report


def run_catch_up(
    inbox: str,
    target: Warehouse,
    context: AuditContext,
    earlier: Warehouse | None = None,
) -> list[date]:
    """Load all pending deliveries in `inbox` in one pass, equivalent to daily loads, and return their load dates."""
    feed_files = find_backlog(target.spark, inbox)
    load_dates = sorted({file.load_date for file in feed_files})
    load_files(feed_files, load_dates, target, context, earlier)
    return load_dates


def load_files(
    found: Sequence[FeedFile],
    load_dates: Sequence[date],
    target: Warehouse,
    context: AuditContext,
    earlier: Warehouse | None = None,
) -> None:
    """Stage the given files, load their feeds and quarantine rejected lines, then audit every feed and load date.

    If a feed has no file for a date, its existing partition is left unchanged and its audit record has zero counts.
    """
    with step("stage"):
        staged = refresh_event_stage(target, found)
    if found:
        with step("load"):
            load_tasks = [
                partial(load_feed, staged, target, *feed_and_dates, earlier)
                for feed_and_dates in group_dates_by_feed(found).items()
            ]
            run_concurrently(
                target.spark,
                *load_tasks,
                partial(quarantine_feed_lines, staged, target, found),
            )
    if load_dates:
        with step("audit"):
            append_load_audit(
                target, _count_lines(staged, target, found, load_dates), context
            )


def refresh_event_stage(target: Warehouse, found: Sequence[FeedFile]) -> DataFrame:
    """Overwrite the staging table shared by all feeds with the parsed lines of the given files, and return them."""
    staging_table = target.table(catalog.STAGED_EVENTS)
    staging_table.overwrite(
        parse_feed_lines(scan_feed_files(target.spark, found)).withColumn(
            "block", spark_partition_id()
        )
    )
    return staging_table.read()


def load_feed(
    staged: DataFrame,
    target: Warehouse,
    feed: Feed,
    load_dates: Sequence[date],
    earlier: Warehouse | None = None,
) -> None:
    """Overwrite the `load_dates` partitions of a feed's table with its valid staged events not already loaded.

    Args:
        staged: The staged lines of all feeds.
        target: The warehouse containing the feed's table.
        feed: The feed to load.
        load_dates: The dates on which a file was delivered for this feed.
        earlier: An additional warehouse to deduplicate against, such as the one that `target` replaces.
    """
    table = target.table(feed.table)
    history_df = table.read_or_empty().filter(~col("load_date").isin(list(load_dates)))
    if earlier is not None and not earlier.is_at(target):
        history_df = history_df.unionByName(earlier.read(feed.table))
    new_events = filter_new_events(
        feed.from_common(staged).filter(IS_VALID), history_df
    )
    table.replace_slices(new_events, load_dates, cluster=len(load_dates) > 1)


def quarantine_feed_lines(
    staged: DataFrame, target: Warehouse, found: Sequence[FeedFile]
) -> None:
    """Overwrite the given files' quarantined lines, one partition per file because files may arrive separately."""
    rejected_df = rejected_lines(staged).selectExpr(
        "*", "concat(load_date, '_', file_name) AS delivered_file"
    )
    partition_values = [f"{file.load_date}_{file.feed.file_name}" for file in found]
    target.table(catalog.EVENT_QUARANTINE).replace_slices(rejected_df, partition_values)


def read_loaded_events(target: Warehouse, load_dates: Sequence[date]) -> DataFrame:
    """Read the events for `load_dates` from the three feed tables, using the common feed schema."""
    feed_dfs = (
        feed.to_common(target.table(feed.table).read_slices(load_dates))
        for feed in FEEDS
    )
    return catalog.FEED_EVENTS.conform(union_by_name(feed_dfs))


def group_dates_by_feed(found: Sequence[FeedFile]) -> dict[Feed, list[date]]:
    """Map each feed to the load dates on which it has a file."""
    dates_by_feed = {}
    for file in found:
        dates_by_feed.setdefault(file.feed, []).append(file.load_date)
    return dates_by_feed


def _count_lines(
    staged: DataFrame,
    target: Warehouse,
    found: Sequence[FeedFile],
    load_dates: Sequence[date],
) -> DataFrame:
    loaded_df = union_by_name(
        target.table(feed.table)
        .read_slices(group_dates_by_feed(found).get(feed, []))
        .select(lit(feed.file_name).alias("file_name"), "load_date")
        for feed in FEEDS
    )
    expected_files_sql = ", ".join(
        f"('{feed.file_name}', DATE '{day}')" for feed in FEEDS for day in load_dates
    )
    return compute_line_counts(
        staged,
        FILE_COLUMNS,
        loaded_df,
        files=target.spark.sql(f"VALUES {expected_files_sql}").toDF(*FILE_COLUMNS),
    )
