"""Date expressions for day and month keys, week boundaries and snapshot file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_add,
    date_format,
    date_sub,
    lit,
    regexp_like,
    struct,
    try_to_date,
    when,
)

DAY_KEY_FORMAT = "yyyyMMdd"
MONTH_KEY_FORMAT = "yyyyMM"

# The upstream subscriber file is complete two days after its snapshot date.
SNAPSHOT_LAG_DAYS = 2


def parse_day_key(day_key: Column | str) -> Column:
    """Parse a yyyyMMdd key, returning null unless it is a valid date of exactly eight digits."""
    is_well_formed = regexp_like(day_key, lit(r"\A(?!0000)[0-9]{8}\z"))
    return when(is_well_formed, try_to_date(day_key, DAY_KEY_FORMAT))


def format_day_key(day: Column | str) -> Column:
    """Format a date as the yyyyMMdd key used in file names and run tokens."""
    return date_format(day, DAY_KEY_FORMAT)


def month_key(day: Column | str) -> Column:
    """Format a date as a yyyyMM key."""
    return date_format(day, MONTH_KEY_FORMAT)


def previous_month_key(day: Column | str) -> Column:
    """Return the yyyyMM key of the month before `day`."""
    return month_key(add_months(day, -1))


def days_before(day: Column | str, days: Column | str | int) -> Column:
    """Subtract `days` days from a date."""
    return date_sub(day, days)


def weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from Monday = 1 to Sunday = 7."""
    return F.weekday(day) + 1


def week_end(day: Column | str) -> Column:
    """Return the Sunday on or after `day`."""
    return date_add(day, 6 - F.weekday(day))


def last_sunday(day: Column | str) -> Column:
    """Return the Sunday strictly before `day`, which is the cutoff for a weekly run started that day."""
    return days_before(day, weekday(day))


def first_run_to_see(load_date: Column | str) -> Column:
    """Return the cutoff of the first weekly run that can read data loaded on `load_date`.

    Each week is processed on the following Monday.
    """
    return week_end(days_before(load_date, 1))


def file_name_of(snapshot_day: Column | str) -> Column:
    """Return the subscriber file name for a snapshot date."""
    return concat(lit("prepaid_"), format_day_key(snapshot_day), lit(".csv"))


def load_day_keys(
    run_date: Column | str, lag_days: Column | int | None = None
) -> Column:
    """Return a struct with the day keys and file names of the snapshots that a daily run loads and drops."""
    day = days_before(run_date, coalesce(lit(lag_days), lit(SNAPSHOT_LAG_DAYS)))
    day_by_action = {"load": day, "drop": days_before(day, 1)}
    key_cols = [
        format_day_key(day).alias(f"{action}_key")
        for action, day in day_by_action.items()
    ]
    return struct(
        *key_cols,
        *[
            file_name_of(day).alias(f"{action}_file")
            for action, day in day_by_action.items()
        ],
    )
