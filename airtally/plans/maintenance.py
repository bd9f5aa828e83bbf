"""Table maintenance jobs: deduplication, upserts, incremental refreshes and restatements."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airtally.functions.dates import month_key
from airtally.operators.corrections import (
    classify_duplicates,
    compare_published_and_restated,
    build_repair_report,
)
from airtally.operators.joins import null_safe_join, union_by_name
from airtally.operators.staging import recharge_stage
from airtally.operators.subscribers import to_master_rows, merge_master_rows
from airtally.periods import Period
from airtally.runtime import materialize, run_concurrently
from airtally.scopes import SUBSCRIBER_KEYS
from airtally.sources import catalog
from airtally.sources.spec import TableSpec
from airtally.sources.warehouse import Warehouse


def repair_event_history(source: Warehouse, target: Warehouse) -> DataFrame:
    """Deduplicate the four event tables into `target`, and return a report of the removed rows per load date.

    Removed rows are saved to a separate table, with identical rows collapsed into one and counted in `copies`. The
    `source` tables must stay unchanged until the report has been reviewed, so `target` must be a different warehouse.
    """
    if source.is_at(target):
        raise ValueError("the repaired tables cannot be written over their own input")

    def deduplicate_table(spec: TableSpec) -> tuple[DataFrame, DataFrame]:
        measure_col = "amount" if "amount" in spec.columns else "balance"
        classified_df = materialize(classify_duplicates(source.read(spec), measure_col))
        target.table(spec).overwrite(classified_df.filter("kept"), cluster=True)
        table_name = lit(spec.name).alias("table_name")
        removed_df = classified_df.filter("copies > 0")
        report_df = build_repair_report(classified_df, measure_col)
        return removed_df.select(table_name, "*"), report_df.select(table_name, "*")

    removed_dfs, report_dfs = zip(
        *run_concurrently(
            target.spark,
            *[partial(deduplicate_table, spec) for spec in catalog.EVENT_TABLES],
        )
    )
    target.table(catalog.REMOVED_EVENTS).overwrite(union_by_name(removed_dfs))
    return union_by_name(report_dfs)


def initialize_master(snapshots: DataFrame, target: Warehouse) -> None:
    """Build the subscriber master table from the loaded snapshots if it does not exist."""
    master_table = target.keyed_table(catalog.SUBSCRIBER_MASTER)
    if not master_table.exists():
        master_table.upsert(merge_master_rows(to_master_rows(snapshots)))


def upsert_master(snapshots: DataFrame, target: Warehouse) -> None:
    """Upsert newly delivered snapshot rows into the subscriber master table, leaving other subscribers unchanged."""
    master_table = target.keyed_table(catalog.SUBSCRIBER_MASTER)
    incoming_df = materialize(merge_master_rows(to_master_rows(snapshots)))
    existing_df = master_table.read(
        narrow=lambda df: null_safe_join(df, incoming_df, SUBSCRIBER_KEYS, "left_semi")
    )
    master_table.upsert(merge_master_rows(incoming_df.unionByName(existing_df)))


def initialize_accumulated_staging(
    topups: DataFrame, target: Warehouse, cutoff: date
) -> None:
    """If the accumulated staging table is empty, populate it with all days up to `cutoff`, as of that week's run."""
    table = target.table(catalog.ACCUMULATED_STAGING)
    if not table.read_or_empty().inputFiles():
        table.overwrite(_build_stage_as_of(topups, Period(date.min, cutoff), target))


def refresh_accumulated_staging(
    topups: DataFrame, target: Warehouse, cutoff: date
) -> None:
    """Recompute the days from the start of the previous month to `cutoff`. Older months are not rewritten."""
    table = target.table(catalog.ACCUMULATED_STAGING)
    period = Period(Period.month_before(cutoff).first, cutoff)
    month_keys = [f"{day:%Y%m}" for day in (period.first, period.last)]
    after_cutoff_df = table.read_slices(month_keys).filter(col("day_key") > cutoff)
    table.replace_slices(
        table.spec.conform(_build_stage_as_of(topups, period, target)).union(
            after_cutoff_df
        ),
        month_keys,
    )


def _build_stage_as_of(
    topups: DataFrame, period: Period, target: Warehouse
) -> DataFrame:
    loaded_by_monday = topups.filter(col("load_date") <= period.last + timedelta(1))
    return recharge_stage(loaded_by_monday, period, target.scope.keys).withColumn(
        "month_key", month_key("day_key")
    )


def restate_late_weeks(topups: DataFrame, target: Warehouse) -> DataFrame:
    """Restate the stored weekly recharge totals to include late-arriving top-ups, and return the corrections.

    Totals that are missing, or were stored while their week was still open, are first upserted with their published
    values. Corrections contain full totals rather than deltas, so applying them is idempotent.
    """
    table = target.keyed_table(catalog.WEEKLY_TOTALS)
    comparison_df = materialize(compare_published_and_restated(topups))
    corrections_df = comparison_df.filter("restated_count > published_count")

    def rename_total_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {f"{prefix}_count": "recharge_count", f"{prefix}_amount": "recharge_amount"}
        )

    stored_df = table.read().selectExpr(
        *table.spec.key, "recharge_count AS stored_count"
    )
    missing_or_stale_df = null_safe_join(
        comparison_df, stored_df, table.spec.key, "left"
    ).filter("published_count > coalesce(stored_count, 0)")
    table.upsert(rename_total_columns(missing_or_stale_df, "published"))
    table.upsert(rename_total_columns(corrections_df, "restated"))
    return corrections_df
