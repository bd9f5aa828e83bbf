"""Adjustment, low-balance and snapshot features, and the subscriber base table that joins all sources."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from airtally.functions.activity import active_steps, activity_pattern, longest_run
from airtally.functions.dates import week_end
from airtally.functions.keys import prepend_key_hash
from airtally.functions.labels import normalize_label
from airtally.functions.measures import to_cents, sum_money, total
from airtally.operators.events import (
    HAS_DAY_KEY,
    HAS_MSISDN,
    deduplicate_events,
    get_valid_payments,
)
from airtally.operators.joins import null_safe_join, union_by_name
from airtally.periods import BANDS, LAPSE_DAYS, QUARTER_DAYS, Period
from airtally.scopes import SUBSCRIBER_KEYS


def build_adjustment_features(adjustments: DataFrame) -> DataFrame:
    """Aggregate credits, debits and the distinct reason count per subscriber and week, for all weeks."""
    columns = [*SUBSCRIBER_KEYS, "day_key", "amount", "reason"]
    return (
        deduplicate_events(adjustments, columns, HAS_MSISDN, HAS_DAY_KEY, "amount != 0")
        .withColumns(
            {"domingo": week_end("day_key"), "reason": normalize_label("reason")}
        )
        .groupBy(*SUBSCRIBER_KEYS, "domingo")
        .agg(
            F.expr("count_if(amount > 0) AS credit_count"),
            sum_money("amount", where="amount > 0").alias("credit_amount"),
            F.expr("count_if(amount < 0) AS debit_count"),
            sum_money("amount", where="amount < 0").alias("debit_amount"),
            total("amount").alias("net_amount"),
            F.expr("count(DISTINCT nullif(reason, '')) AS reasons"),
            F.expr("max(day_key) AS last_day"),
        )
    )


def build_low_balance_features(alerts: DataFrame, cutoff: date) -> DataFrame:
    """Compute alert counts for the week and the three bands up to `cutoff`, and the longest streak of alert days."""
    quarter = Period.ending(cutoff, QUARTER_DAYS)
    return (
        deduplicate_events(
            alerts, [*SUBSCRIBER_KEYS, "day_key", "balance"], HAS_MSISDN, days=quarter
        )
        .selectExpr("*", f"datediff(DATE '{cutoff}', day_key) DIV 7 * 7 AS week_age")
        .groupBy(*SUBSCRIBER_KEYS)
        .agg(
            F.expr("count_if(week_age = 0) AS alerts_week"),
            *[
                F.expr(f"count_if({band.covers('week_age')}) AS alerts_{band.name}")
                for band in BANDS
            ],
            activity_pattern("day_key", quarter).alias("pattern"),
            (avg(to_cents("balance")) / 100).alias("avg_balance"),
            F.expr("max(day_key) AS last_day"),
        )
        .withColumns(
            {
                "alert_days": active_steps("pattern"),
                "longest_run": longest_run("pattern"),
            }
        )
        .drop("pattern")
    )


def build_balance_features(snapshots: DataFrame, cutoff: date) -> DataFrame:
    """Compute balance statistics per subscriber for the week ending on `cutoff`.

    The daily balance is the maximum over that day's rows; days without a snapshot are not imputed. `balance_drop`
    sums the decreases between consecutive observed days, which is a lower bound on spend.
    """
    week = Period.ending(cutoff, 7)
    daily_balances_sql = ", ".join(
        f"max(if(snapshot_date = DATE '{day}', cents, NULL))" for day in week.days()
    )
    return (
        snapshots.filter(
            f"{HAS_MSISDN} AND balance IS NOT NULL AND {week.covers('snapshot_date')}"
        )
        .withColumn("cents", to_cents("balance"))
        .groupBy(*SUBSCRIBER_KEYS)
        .agg(F.expr(f"array({daily_balances_sql}) AS daily"))
        .selectExpr(*SUBSCRIBER_KEYS, "array_compact(daily) AS seen")
        .selectExpr(
            "*",
            "transform(seen, (cents, day) -> greatest(get(seen, day - 1) - cents, 0)) AS drops",
        )
        .selectExpr(
            *SUBSCRIBER_KEYS,
            "size(seen) AS days_seen",
            "size(filter(seen, cents -> cents <= 0)) AS days_empty",
            "array_min(seen) / 100 AS min_balance",
            "aggregate(seen, 0D, (sum, cents) -> sum + cents) / size(seen) / 100 AS avg_balance",
            "array_max(seen) / 100 AS max_balance",
            "element_at(seen, -1) / 100 AS last_balance",
            "aggregate(drops, 0D, (sum, cents) -> sum + cents) / 100 AS balance_drop",
        )
    )


def build_subscriber_base_table(
    snapshots: DataFrame,
    topups: DataFrame,
    packs: DataFrame,
    adjustments: DataFrame,
    alerts: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Build one row per subscriber active at `cutoff`, with their latest snapshot and four-week totals per feed."""
    active_subscribers = (
        snapshots.filter(f"{HAS_MSISDN} AND snapshot_date <= DATE '{cutoff}'")
        .groupBy(*prepend_key_hash(*SUBSCRIBER_KEYS))
        .agg(
            F.expr("max(struct(snapshot_date, is_active, balance, segment)) AS latest"),
            F.expr(f"datediff(DATE '{cutoff}', min(snapshot_date)) AS tenure_days"),
        )
        .filter("latest.is_active")
        .select(*SUBSCRIBER_KEYS, "latest.segment", "latest.balance", "tenure_days")
    )
    days = Period.ending(cutoff, LAPSE_DAYS)
    columns = [*SUBSCRIBER_KEYS, "amount"]
    events = union_by_name(
        [
            get_valid_payments(topups, [*columns, "day_key"], days).withColumnRenamed(
                "amount", "recharge"
            ),
            get_valid_payments(packs, columns, days).withColumnRenamed(
                "amount", "pack"
            ),
            deduplicate_events(
                adjustments, columns, HAS_MSISDN, days=days
            ).withColumnRenamed("amount", "adjustment"),
            deduplicate_events(
                alerts, SUBSCRIBER_KEYS, HAS_MSISDN, days=days
            ).withColumn("alert", lit(True)),
        ]
    )
    agg_exprs = {
        f"{event_type}_count": count(event_type)
        for event_type in ("recharge", "pack", "adjustment", "alert")
    }
    agg_exprs |= {
        f"{event_type}_amount": total(event_type).cast("double")
        for event_type in ("recharge", "pack", "adjustment")
    }
    activity = events.groupBy(*SUBSCRIBER_KEYS).agg(
        F.expr("max(day_key) AS last_recharge"),
        *[expr.alias(name) for name, expr in agg_exprs.items()],
    )
    return null_safe_join(active_subscribers, activity, SUBSCRIBER_KEYS, "left").fillna(
        0, subset=list(agg_exprs)
    )
