"""Load a backlog of pending files and build the weekly tables in a single run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.functions.audit import AuditContext
from airtally.plans import control, event_loads, snapshot_loads, weekly
from airtally.runtime import step
from airtally.scopes import BY_MARKET
from airtally.sources import catalog, files
from airtally.sources.inbox import find_backlog
from airtally.sources.spec import TableSpec
from airtally.sources.warehouse import Warehouse


@dataclass(frozen=True, kw_only=True)
class _OverlayWarehouse(Warehouse):
    """A warehouse that overlays the date partitions loaded into `newer` on its own, to avoid copying history.

    `delivered` lists the dates just loaded into each table, because a file with no valid lines creates no partition.
    """

    newer: Warehouse
    delivered: Mapping[TableSpec, Sequence[date]]

    def read(self, spec: TableSpec, *columns: str) -> DataFrame:
        overlay_table = self.newer.table(spec)
        partition_values = [
            name.partition("=")[2]
            for name in files.children(self.spark, overlay_table.path)
            if "=" in name
        ]
        is_replaced = col(spec.partition_by[0]).isin(
            [*map(date.fromisoformat, partition_values), *self.delivered.get(spec, ())]
        )
        return (
            self.table(spec)
            .read()
            .filter(~is_replaced)
            .unionByName(overlay_table.read_or_empty())
            .selectExpr(*columns or "*")
        )


def load_and_run_weeks(
    source: Warehouse,
    target: Warehouse,
    snapshot_inbox: str,
    event_inbox: str,
    cutoffs: Sequence[date],
    context: AuditContext,
) -> None:
    """Load both inboxes into `target`, then run the per-market weeks on those rows plus the other dates in `source`.

    `source` and `target` may be the same warehouse. Every step overwrites whole dates or weeks, so the job is safe
    to rerun after an interruption.

    Raises:
        StepFailed: A step failed. If it was a load step, no weekly run has started.
    """
    with step("snapshots"):
        snapshot_dates = snapshot_loads.run_backfill(snapshot_inbox, target, context)
    with step("events"):
        pending_files = find_backlog(target.spark, event_inbox)
        event_loads.load_files(
            pending_files,
            sorted({file.load_date for file in pending_files}),
            target,
            context,
            source,
        )
    if not source.is_at(target):
        dates_by_table = {
            feed.table: dates
            for feed, dates in event_loads.group_dates_by_feed(pending_files).items()
        }
        dates_by_table[catalog.SNAPSHOTS] = snapshot_dates
        source = _OverlayWarehouse(
            source.spark, source.root, newer=target, delivered=dates_by_table
        )
    with step("weeks"):
        market_warehouse = target.for_scope(BY_MARKET)
        control.copy_control_tables(source, market_warehouse)
        weekly.run_weeks(source, market_warehouse, cutoffs)
