"""Helpers that resolve a query's directory arguments to tables, warehouses and inboxes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtally.operators.weeks import filter_cutoff
from airtally.runtime import new_scratch_path
from airtally.scopes import Scope
from airtally.sources.catalog import EVENT_TABLES, FEED_LINES, SNAPSHOT_LINES
from airtally.sources.feeds import snapshot_file_name
from airtally.sources.inbox import (
    delivery_folder,
    restore_deliveries,
    restore_snapshot_files,
)
from airtally.sources.spec import TableSpec
from airtally.sources.warehouse import Warehouse


def read(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table from `data_dir`."""
    return Warehouse(spark, data_dir).read(spec)


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read multiple input tables, in the order of `specs`."""
    return [read(spark, data_dir, spec) for spec in specs]


def read_event_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four loaded event tables, keyed by table name."""
    return {spec.name: read(spark, data_dir, spec) for spec in EVENT_TABLES}


def get_output_warehouse(
    spark: SparkSession, output_dir: str | None = None, scope: Scope | None = None
) -> Warehouse:
    """Return the warehouse that a query writes to, restricted to `scope` if given."""
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark))
    return warehouse.for_scope(scope) if scope else warehouse


def restore_archived_snapshots(spark: SparkSession, data_dir: str, *days: date) -> str:
    """Restore the archived subscriber files for `days` (default: all), and return the inbox path."""
    inbox = new_scratch_path(spark)
    lines_df = read(spark, data_dir, SNAPSHOT_LINES)
    is_requested_file = col("file_name").isin([snapshot_file_name(day) for day in days])
    restore_snapshot_files(
        lines_df.filter(is_requested_file) if days else lines_df, inbox
    )
    return inbox


def restore_archived_deliveries(
    spark: SparkSession, data_dir: str, *load_dates: date
) -> str:
    """Restore the archived event deliveries for `load_dates` (default: all), and return the inbox path."""
    inbox = new_scratch_path(spark)
    lines_df = read(spark, data_dir, FEED_LINES)
    restore_deliveries(
        filter_cutoff(lines_df, "load_date", *load_dates) if load_dates else lines_df,
        inbox,
    )
    return inbox


def restore_archived_delivery(
    spark: SparkSession, data_dir: str, load_date: date
) -> str:
    """Restore the archived event files for `load_date`, and return their directory."""
    return delivery_folder(
        restore_archived_deliveries(spark, data_dir, load_date), load_date
    )
