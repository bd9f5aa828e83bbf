"""Reports on subscriber credit: low-balance alert response, pack attribution and balance reconciliation."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, last

from airtally.functions.keys import KEY_HASH, prepend_key_hash
from airtally.functions.measures import sum_money, total
from airtally.functions.times import seconds_between
from airtally.operators.events import (
    HAS_DAY_KEY,
    HAS_MSISDN,
    HAS_EVENT_TS,
    deduplicate_events,
    get_valid_payments,
    get_timed_payments,
)
from airtally.operators.joins import union_by_name
from airtally.operators.timeline import asof_join
from airtally.scopes import NUMBER_COLUMN, SUBSCRIBER_KEYS

_TIMED_EVENT_COLUMNS = ("event_id", NUMBER_COLUMN, "event_ts")


def low_balance_response(
    alerts: DataFrame, topups: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Join each alert to the MSISDN's next top-up within `tolerance`, if any. A top-up may match several alerts."""
    deduplicated_alerts = deduplicate_events(
        alerts, _TIMED_EVENT_COLUMNS, HAS_MSISDN, HAS_EVENT_TS
    )
    joined = asof_join(
        deduplicated_alerts,
        get_timed_payments(topups, [*_TIMED_EVENT_COLUMNS, "amount"]),
        [NUMBER_COLUMN],
        "forward",
        tolerance,
    )
    return joined.withColumn(
        "wait", seconds_between("event_ts", "match.event_ts")
    ).selectExpr(
        "event_id AS alert_id",
        NUMBER_COLUMN,
        "event_ts AS alert_ts",
        "match.event_id AS topup_id",
        "match.amount",
        "bigint(floor(wait)) AS wait_seconds",
    )


def pack_attribution(
    topups: DataFrame, packs: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return each top-up with totals for the packs bought within `tolerance` after it and before the next top-up."""
    recharges = get_timed_payments(topups, [*_TIMED_EVENT_COLUMNS, "amount"])
    purchases = asof_join(
        get_timed_payments(packs, [*_TIMED_EVENT_COLUMNS, "amount"]),
        recharges,
        [NUMBER_COLUMN],
        "backward",
        tolerance,
    )
    pack_totals = (
        purchases.filter("match IS NOT NULL")
        .groupBy(expr("match.event_id AS event_id"))
        .agg(
            expr("count(*) AS packs"),
            sum_money("amount").alias("pack_amount"),
            F.min(seconds_between("match.event_ts", "event_ts")).alias("wait"),
        )
    )
    return recharges.join(pack_totals, "event_id", "left").selectExpr(
        "event_id AS topup_id",
        NUMBER_COLUMN,
        "amount",
        "coalesce(packs, 0) AS packs",
        "coalesce(pack_amount, 0) AS pack_amount",
        "bigint(floor(wait)) AS first_pack_seconds",
    )


def balance_reconciliation(
    snapshots: DataFrame, topups: DataFrame, adjustments: DataFrame, packs: DataFrame
) -> DataFrame:
    """Reconcile each pair of consecutive subscriber balances against the transactions between them.

    The residual is `implied_usage`. A negative residual means credit that no transaction accounts for, and the row
    is flagged `unexplained`. Balances and transactions are unioned and aggregated to one row per subscriber and day,
    which keeps window partitions small for resellers and avoids a range join.
    """
    columns = [*SUBSCRIBER_KEYS, "day_key", "amount"]
    transactions = {
        "recharged": get_valid_payments(topups, columns),
        "adjusted": deduplicate_events(adjustments, columns, HAS_MSISDN, HAS_DAY_KEY),
        "pack_spend": get_valid_payments(packs, columns),
    }
    balances = snapshots.filter(f"{HAS_MSISDN} AND balance IS NOT NULL").selectExpr(
        *SUBSCRIBER_KEYS, "snapshot_date AS day_key", "balance"
    )
    subscriber_window = Window.partitionBy(KEY_HASH, *SUBSCRIBER_KEYS).orderBy(
        "day_key"
    )
    prior_days_window = subscriber_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_totals = (
        union_by_name(
            [
                balances,
                *[
                    df.withColumnRenamed("amount", name)
                    for name, df in transactions.items()
                ],
            ]
        )
        .groupBy(*prepend_key_hash(*SUBSCRIBER_KEYS), "day_key")
        .agg(
            F.max("balance").alias("balance"),
            *[F.sum(name).alias(name) for name in transactions],
        )
        .withColumns(
            {
                "from_date": F.max(expr("if(balance IS NULL, NULL, day_key)")).over(
                    prior_days_window
                ),
                "opening": last("balance", ignorenulls=True).over(prior_days_window),
            }
        )
    )
    return (
        daily_totals.filter("from_date IS NOT NULL")
        .groupBy(KEY_HASH, *SUBSCRIBER_KEYS, "from_date", "opening")
        .agg(
            F.max("day_key").alias("to_date"),
            F.max("balance").alias("closing"),
            *[total(name).alias(name) for name in transactions],
        )
        .filter("closing IS NOT NULL")
        .selectExpr(
            "*", "opening + recharged + adjusted - pack_spend - closing AS usage"
        )
        .selectExpr(
            *SUBSCRIBER_KEYS,
            "from_date",
            "to_date",
            "opening",
            "closing",
            *[f"double({name}) AS {name}" for name in transactions],
            "double(usage) AS implied_usage",
            "usage < 0 AS unexplained",
        )
    )
