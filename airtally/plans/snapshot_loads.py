"""Load the daily subscriber snapshot file.

Each file is parsed once into the staging table, which feeds the snapshot, quarantine and audit tables. Each write
overwrites whole daily partitions, so reruns are idempotent.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.functions.audit import AuditContext
from airtally.functions.dates import SNAPSHOT_LAG_DAYS, file_name_of
from airtally.operators.weeks import create_dates_df
from airtally.plans.audit import LoadReport, compute_line_counts, append_load_audit
from airtally.runtime import run_concurrently, step
from airtally.scopes import SINGLE_MARKET
from airtally.sources import catalog
from airtally.sources.delimited import IS_VALID, rejected_lines
from airtally.sources.feeds import parse_snapshot_lines, snapshot_file_name
from airtally.sources.inbox import find_snapshot_files, scan_dated_files
from airtally.sources.warehouse import Warehouse


def stage_snapshot_files(
    target: Warehouse, paths_by_date: Mapping[date, str], drop: Sequence[date] = ()
) -> DataFrame:
    """Stage the given files, delete the staging partitions listed in `drop`, and return the newly staged lines."""
    staging_table = target.table(catalog.STAGED_SNAPSHOTS)
    staging_table.replace_slices(
        parse_snapshot_lines(scan_dated_files(target.spark, paths_by_date)),
        [*paths_by_date, *drop],
    )
    return staging_table.read_slices(paths_by_date)


def rotate_snapshot_stage(target: Warehouse, path: str, day: date) -> DataFrame:
    """Stage the file for `day`, drop only the previous day's partition, and return the newly staged lines."""
    return stage_snapshot_files(target, {day: path}, drop=[day - timedelta(1)])


def load_snapshot(staged: DataFrame, target: Warehouse, days: Sequence[date]) -> None:
    """Overwrite the `days` partitions of the single-market snapshot table, which has no market column."""
    target.for_scope(SINGLE_MARKET).table(catalog.SNAPSHOTS).replace_slices(
        staged.filter(IS_VALID), days
    )


def load_market_snapshot(
    staged: DataFrame, target: Warehouse, days: Sequence[date]
) -> None:
    """Overwrite the `days` partitions of the per-market snapshot table, which is partitioned by day and market."""
    target.table(catalog.SNAPSHOTS).replace_slices(staged.filter(IS_VALID), days)


def quarantine_snapshot_lines(
    staged: DataFrame, target: Warehouse, days: Sequence[date]
) -> None:
    """Overwrite the `days` partitions of the quarantine table with the malformed snapshot lines."""
    target.table(catalog.SNAPSHOT_QUARANTINE).replace_slices(
        _with_file_columns(rejected_lines(staged)), days
    )


def run_daily_load(
    inbox: str,
    target: Warehouse,
    run_date: date,
    context: AuditContext,
    lag_days: int = SNAPSHOT_LAG_DAYS,
) -> LoadReport:
    """Load the snapshot file dated `lag_days` before `run_date`. If it is missing, report it and write nothing."""
    day = run_date - timedelta(lag_days)
    path = find_snapshot_files(target.spark, inbox).get(day)
    if path is None:
        report = LoadReport(missing=(snapshot_file_name(day),))
        report.log_missing(inbox)
        return report
    with step("stage"):
        staged = rotate_snapshot_stage(target, path, day)
    _load_staged(staged, target, [day], context)
    return LoadReport(loaded=(snapshot_file_name(day),))


def run_backfill(inbox: str, target: Warehouse, context: AuditContext) -> list[date]:
    """Load all pending snapshot files in `inbox` in one pass, and return their snapshot dates."""
    paths_by_date = find_snapshot_files(target.spark, inbox)
    if paths_by_date:
        with step("stage"):
            staged = stage_snapshot_files(target, paths_by_date)
        _load_staged(staged, target, list(paths_by_date), context)
    return list(paths_by_date)


def _load_staged(
    staged: DataFrame, target: Warehouse, days: Sequence[date], context: AuditContext
) -> None:
    with step("load"):
        writers = (load_snapshot, load_market_snapshot, quarantine_snapshot_lines)
        run_concurrently(
            target.spark, *[partial(writer, staged, target, days) for writer in writers]
        )
    with step("audit"):
        loaded_df = target.table(catalog.SNAPSHOTS).read_slices(days)
        counts_df = compute_line_counts(
            staged,
            ["snapshot_date"],
            loaded_df,
            files=create_dates_df(target.spark, days, "snapshot_date"),
        )
        append_load_audit(target, _with_file_columns(counts_df), context)


def _with_file_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"file_name": file_name_of("snapshot_date"), "load_date": col("snapshot_date")}
    )
