"""Data quality checks on subscriber snapshot coverage and MSISDN formatting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_extract

from airtally.functions.keys import prepend_key_hash
from airtally.functions.measures import total
from airtally.operators.events import HAS_MSISDN
from airtally.operators.joins import union_by_name
from airtally.runtime import materialize
from airtally.scopes import MARKET_COLUMN, NUMBER_COLUMN, SUBSCRIBER_KEYS


def snapshot_coverage(
    snapshots: DataFrame, max_drop_percent: int, due_daily: bool = False
) -> DataFrame:
    """Compare each market's subscriber count on every snapshot day since its first with its last healthy day.

    A truncated file loads without an error, and the weekly population then silently falls back to older snapshots.
    `status` is `missing` if there are no subscribers, `short` if the count is more than `max_drop_percent` below the
    market's last `ok` day (`subscribers_before`), and `ok` otherwise. Every day of an outage is therefore flagged,
    however long it lasts. `disputed` counts subscribers listed as both active and inactive. If `due_daily` is set,
    calendar days with no rows for any market also count as snapshot days.
    """
    counts = materialize(
        snapshots.groupBy("snapshot_date", *SUBSCRIBER_KEYS)
        .agg(
            expr(f"{HAS_MSISDN} AND any(is_active) AND any(NOT is_active) AS disputed")
        )
        .groupBy("snapshot_date", MARKET_COLUMN)
        .agg(
            expr(f"count({NUMBER_COLUMN}) AS subscribers"),
            expr("count_if(disputed) AS disputed"),
        )
    )
    snapshot_dates_sql = (
        "sequence(min(snapshot_date), max(snapshot_date))"
        if due_daily
        else "collect_set(snapshot_date)"
    )
    expected_dates = (
        counts.groupBy(MARKET_COLUMN)
        .agg(F.min("snapshot_date").alias("first_day"))
        .withColumn("days", counts.selectExpr(snapshot_dates_sql).scalar())
        .selectExpr(
            MARKET_COLUMN,
            "explode(filter(days, day -> day >= first_day)) AS snapshot_date",
        )
    )
    # A day's status depends on the statuses of earlier days, so fold over each market's days in date order.
    status_sql = f"""CASE
        WHEN day.subscribers = 0 THEN 'missing'
        WHEN 100 * (so_far.healthy - day.subscribers) > {max_drop_percent} * so_far.healthy THEN 'short'
        ELSE 'ok'
    END"""
    daily_statuses_sql = f"""aggregate(
        days,
        struct(0L AS healthy, CAST(array() AS ARRAY<STRUCT<before: BIGINT, status: STRING>>) AS verdicts),
        (so_far, day) -> struct(
            if({status_sql} = 'ok', day.subscribers, so_far.healthy) AS healthy,
            array_append(so_far.verdicts, struct(so_far.healthy AS before, {status_sql} AS status)) AS verdicts
        )
    ).verdicts"""
    return (
        union_by_name([counts, expected_dates])
        .groupBy("snapshot_date", MARKET_COLUMN)
        .agg(
            total("subscribers").alias("subscribers"),
            total("disputed").alias("disputed"),
        )
        .groupBy(MARKET_COLUMN)
        .agg(
            expr(
                "sort_array(collect_list(struct(snapshot_date, subscribers, disputed))) AS days"
            )
        )
        .selectExpr(
            MARKET_COLUMN,
            f"inline(arrays_zip(days, {daily_statuses_sql})) AS (day, verdict)",
        )
        .selectExpr(
            "day.snapshot_date",
            MARKET_COLUMN,
            "day.subscribers",
            "verdict.before AS subscribers_before",
            "day.disputed",
            "verdict.status",
        )
    )


def number_format_variants(tables: Sequence[DataFrame]) -> DataFrame:
    """Return the less common formats of each MSISDN, with their row count and its most common format (`usual_spelling`).

    MSISDNs are compared as exact strings everywhere, so one that sometimes arrives with padding, a plus sign or
    leading zeros has its activity split across several subscribers. Share this report with the upstream feed owners.
    """
    normalized_msisdn = regexp_extract(NUMBER_COLUMN, r"\A *+[+]?+0*+([0-9]++) *+\z", 1)
    most_common_format = F.min(expr(f"struct(-rows AS rarity, {NUMBER_COLUMN})")).over(
        Window.partitionBy(*prepend_key_hash("digits"))
    )
    return (
        union_by_name(df.select(NUMBER_COLUMN) for df in tables)
        .groupBy(NUMBER_COLUMN)
        .agg(expr("count(*) AS rows"))
        .withColumn("digits", normalized_msisdn)
        .filter("digits != ''")
        .withColumn("usual", most_common_format)
        .filter(f"{NUMBER_COLUMN} != usual.{NUMBER_COLUMN}")
        .selectExpr(
            NUMBER_COLUMN,
            "rows",
            f"usual.{NUMBER_COLUMN} AS usual_spelling",
            "-usual.rarity AS usual_rows",
        )
    )
