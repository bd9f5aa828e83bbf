"""Operators for the week calendar, run completion tokens, and joining staged rows to calendar weeks."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from airtally.functions.dates import days_before, format_day_key, parse_day_key, weekday
from airtally.periods import LOOKBACK_DAYS, SUNDAY, Period
from airtally.scopes import NUMBER_COLUMN

# Completion tokens written by weekly and monthly runs, and the status code of a valid calendar week.
WEEKLY_TOKEN = "ABTSEM"
MONTHLY_TOKEN = "ABTMEN"
VALID_WEEK_STATUS = "VA"


def create_dates_df(
    spark: SparkSession, days: Sequence[date], column: str
) -> DataFrame:
    """Create a DataFrame with a single date column from `days`."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return spark.sql(
        f"SELECT explode(CAST(array({date_literals}) AS ARRAY<DATE>)) AS {column}"
    )


def filter_token(tokens_df: DataFrame, token: str) -> DataFrame:
    """Return the run records that match `token` exactly."""
    return tokens_df.filter(col("token") == token)


def latest_token_date(tokens_df: DataFrame, token: str) -> DataFrame:
    """Return one row with `latest`, the most recent parseable date for `token`, or null if there is none."""
    return filter_token(tokens_df, token).agg(
        F.max(parse_day_key("process_key")).alias("latest")
    )


def build_week_calendar(tokens_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Build a calendar row for each `fin` in `cutoffs_df`.

    `last_monthly` is the latest monthly run at write time, so on a rerun it may be later than the week itself.
    """
    return cutoffs_df.select(
        days_before("fin", 6).alias("week_start"),
        "fin",
        latest_token_date(tokens_df, MONTHLY_TOKEN).scalar().alias("last_monthly"),
        lit(VALID_WEEK_STATUS).alias("status"),
    )


def find_unfinished_weeks(calendar: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Return the calendar's Sunday rows whose run started but has no completion token."""
    started_df = calendar.filter(weekday("fin") == SUNDAY).withColumn(
        "process_key", format_day_key("fin")
    )
    return started_df.join(
        filter_token(tokens_df, WEEKLY_TOKEN), "process_key", "left_anti"
    ).drop("process_key")


def filter_cutoff(df: DataFrame, column: str, *cutoffs: date) -> DataFrame:
    """Keep rows where `column` is one of the cutoffs."""
    date_literals = ", ".join(f"DATE '{cutoff}'" for cutoff in cutoffs)
    return df.filter(f"{column} IN ({date_literals})" if cutoffs else "false")


def filter_lookback(
    stage: DataFrame, *cutoffs: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep staged rows whose week ends between `days` days before the earliest cutoff and the latest cutoff."""
    return stage.filter(
        Period(min(cutoffs) - timedelta(days), max(cutoffs)).covers("domingo")
        if cutoffs
        else "false"
    )


def join_lookback(
    stage: DataFrame,
    calendar: DataFrame,
    cutoffs: Sequence[date],
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Join each staged row to every cutoff (`fin`) whose lookback contains it, adding its week's `age` in days.

    Only cutoffs present in the calendar are used. Each is exploded into its lookback dates, which turns a range
    join into a broadcast hash join with at most `days + 1` rows per cutoff. All dates are included, not just
    Sundays, because a row whose `domingo` is another weekday still counts towards the subscriber's last activity.
    """
    lookback_dates_df = (
        filter_cutoff(calendar, "fin", *cutoffs)
        .selectExpr("fin", f"explode(sequence(0, {days})) AS age")
        .withColumn("domingo", days_before("fin", "age"))
    )
    return filter_lookback(stage, *cutoffs, days=days).join(
        broadcast(lookback_dates_df), "domingo"
    )


def join_week(
    stage: DataFrame, calendar: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Keep staged rows in cutoff weeks present in the calendar, using a broadcast semi join of one row per cutoff."""
    weeks_df = filter_cutoff(calendar, "fin", *cutoffs).selectExpr("fin AS domingo")
    return filter_cutoff(stage, "domingo", *cutoffs).join(
        broadcast(weeks_df), "domingo", "left_semi"
    )


def order_by_week(features_df: DataFrame) -> DataFrame:
    """Sort by week, oldest first. Breaking ties by phone number also lets Spark split one week across many tasks."""
    return features_df.orderBy("domingo", NUMBER_COLUMN)
