"""Control tables that coordinate jobs by tracking which runs have started and completed.

Parquet has no multi-table transactions. A job therefore deletes a week's completion token first and writes it last,
and readers trust only the weeks and months that have a token.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airtally.functions.dates import format_day_key
from airtally.operators.weeks import (
    WEEKLY_TOKEN,
    create_dates_df,
    filter_token,
    build_week_calendar,
)
from airtally.runtime import materialize
from airtally.sources.catalog import CALENDAR, TOKENS
from airtally.sources.spec import TableSpec
from airtally.sources.warehouse import Warehouse

# Sanity limit of about two centuries. A larger calendar is invalid and must not be collected or broadcast.
MAX_CALENDAR_WEEKS = 10_000


def copy_control_tables(
    source: Warehouse,
    target: Warehouse,
    specs: Sequence[TableSpec] = (TOKENS, CALENDAR),
) -> None:
    """Copy control table rows from `source` to `target`, leaving existing target rows unchanged.

    Weekly tokens are not copied for weeks already in the target calendar. Only the target's own runs can mark those
    weeks complete, so copying never restores a deleted token.
    """
    for spec in (TOKENS, CALENDAR):
        if spec in specs and source.table(spec).exists():
            source_df = source.read(spec)
            if spec is TOKENS and target.table(CALENDAR).exists():
                excluded_keys_df = (
                    target.read(CALENDAR)
                    .select(lit(WEEKLY_TOKEN), format_day_key("fin"))
                    .toDF(*TOKENS.key)
                )
                source_df = source_df.join(
                    excluded_keys_df, list(TOKENS.key), "left_anti"
                )
            target.table(spec).append_new(source_df)


def refresh_calendar(target: Warehouse, cutoffs: Sequence[date]) -> DataFrame:
    """Upsert and return the calendar rows for `cutoffs`, marking those weeks as started."""
    calendar_table = target.table(CALENDAR)
    weeks_df = build_week_calendar(
        target.table(TOKENS).read_or_empty(),
        create_dates_df(target.spark, cutoffs, "fin"),
    )
    calendar_table.replace_slices(weeks_df, cutoffs)
    return calendar_table.read_slices(cutoffs)


def get_calendar_cutoffs(calendar: DataFrame) -> list[date]:
    """Return the calendar's distinct cutoff dates (`fin`) in ascending order."""
    rows = calendar.select("fin").take(MAX_CALENDAR_WEEKS + 1)
    if len(rows) > MAX_CALENDAR_WEEKS:
        raise ValueError(f"the calendar has more than {MAX_CALENDAR_WEEKS} rows")
    return sorted({row.fin for row in rows})


def append_token(target: Warehouse, token: str, run_dates: Sequence[date]) -> None:
    """Append a completion token for each of `run_dates`, skipping those that already exist."""
    runs_df = create_dates_df(target.spark, run_dates, "day").withColumn(
        "process_key", format_day_key("day")
    )
    target.table(TOKENS).append_new(runs_df.withColumn("token", lit(token)))


def delete_token(target: Warehouse, token: str, run_dates: Sequence[date]) -> None:
    """Delete the completion tokens for `run_dates` before those runs' tables are rewritten."""
    table = target.table(TOKENS)
    existing_df = table.read_slices([token])
    should_delete = col("process_key").isin([f"{day:%Y%m%d}" for day in run_dates])
    if not existing_df.filter(should_delete).isEmpty():
        table.replace_slice(
            materialize(
                existing_df.filter(~should_delete | col("process_key").isNull())
            ),
            token,
        )


def has_token(target: Warehouse, token: str, run_date: date) -> bool:
    """Return whether a completion token exists for `run_date`."""
    tokens_df = filter_token(target.table(TOKENS).read_or_empty(), token)
    return not tokens_df.filter(
        col("process_key") == format_day_key(lit(run_date))
    ).isEmpty()
