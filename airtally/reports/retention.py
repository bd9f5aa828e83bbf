"""Reports on subscriber acquisition, retention and churn per market.

Each report first aggregates to at most one row per subscriber and week, which keeps window partitions small even for
resellers, and then works on counts per market.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    first,
    greatest,
    lag,
    lead,
    lit,
    product,
    row_number,
)

from airtally.functions.dates import week_end
from airtally.functions.keys import prepend_key_hash
from airtally.functions.measures import sum_money, total
from airtally.operators.events import HAS_MSISDN, get_valid_payments
from airtally.operators.population import STATUS_CODE
from airtally.operators.spells import compute_recharge_spells
from airtally.periods import Period, require_sunday
from airtally.scopes import MARKET_COLUMN, SUBSCRIBER_KEYS


def survival_curve(topups: DataFrame, observed: Period) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the probability of no further recharge within `idle_days` days.

    Every recharge day starts a spell. Spells still open at the end of observation are right-censored and count as at
    risk for their observed duration. Dropping them would overstate retention.
    """
    ascending_window = Window.partitionBy(MARKET_COLUMN).orderBy("idle_days")
    descending_window = Window.partitionBy(MARKET_COLUMN).orderBy(desc("idle_days"))
    return (
        compute_recharge_spells(topups, observed, SUBSCRIBER_KEYS)
        .groupBy(MARKET_COLUMN, expr("length AS idle_days"))
        .agg(expr("count(*) AS spells"), expr("count_if(ended) AS recharged"))
        .select(
            MARKET_COLUMN,
            "idle_days",
            F.sum("spells").over(descending_window).alias("at_risk"),
            "recharged",
        )
        .filter("recharged > 0")
        .withColumn(
            "survival", product(expr("1 - recharged / at_risk")).over(ascending_window)
        )
    )


def cohort_retention(topups: DataFrame, observed: Period) -> DataFrame:
    """Compute weekly retention and recharge amounts for cohorts defined by the week of first recharge."""
    cohort_window = Window.partitionBy(MARKET_COLUMN, "cohort").orderBy("seen")
    weeks_observed_sql = f"int((datediff(DATE '{observed.last}', cohort) + 13) DIV 7)"
    active_weeks = (
        get_valid_payments(topups, [*SUBSCRIBER_KEYS, "day_key", "amount"], observed)
        .groupBy(*SUBSCRIBER_KEYS, week_end("day_key").alias("week"))
        .agg(sum_money("amount").alias("spent"))
        .withColumn(
            "cohort",
            F.min("week").over(Window.partitionBy(*prepend_key_hash(*SUBSCRIBER_KEYS))),
        )
        .groupBy(
            MARKET_COLUMN, "cohort", expr("int(datediff(week, cohort) DIV 7) AS seen")
        )
        .agg(expr("count(*) AS active"), sum_money("spent").alias("spent"))
        .withColumns(
            {
                "cohort_size": first("active").over(cohort_window),
                "next_seen": lead("seen").over(cohort_window),
            }
        )
    )
    # Explode each active week up to the next one to zero-fill the weeks without recharges.
    return active_weeks.selectExpr(
        "*",
        f"explode(sequence(seen, coalesce(next_seen, {weeks_observed_sql}) - 1)) AS weeks_since",
    ).selectExpr(
        MARKET_COLUMN,
        "cohort",
        "weeks_since",
        "cohort_size",
        "if(weeks_since = seen, active, 0) AS rechargers",
        "if(weeks_since = seen, spent, 0) AS amount",
        "if(weeks_since = seen, active, 0) / cohort_size AS retention",
    )


def population_flow(snapshots: DataFrame, period: Period) -> DataFrame:
    """Count active, new, reactivated and churned subscribers for each Sunday in `period`.

    A status holds until a snapshot changes it, so only transitions are counted and `active` is their running sum.
    This avoids generating subscriber rows for weeks without a change. All subscribers are treated as inactive before
    the first Sunday.
    """
    first_sunday = require_sunday(period.first)
    last_sunday = require_sunday(period.last)
    subscriber_window = Window.partitionBy(*prepend_key_hash(*SUBSCRIBER_KEYS)).orderBy(
        "week"
    )
    statuses = (
        snapshots.filter(HAS_MSISDN)
        .groupBy(
            *SUBSCRIBER_KEYS,
            greatest(week_end("snapshot_date"), lit(first_sunday)).alias("week"),
        )
        .agg(expr(f"max({STATUS_CODE}) & 1 AS is_active"))
        .withColumns(
            {
                "was_active": lag("is_active", default=0).over(subscriber_window),
                "times_active": F.sum("is_active").over(subscriber_window),
            }
        )
    )
    transitions = {
        "newcomers": "is_active > was_active AND times_active = 1",
        "returners": "is_active > was_active AND times_active > 1",
        "leavers": "is_active < was_active",
    }
    market_window = Window.partitionBy(MARKET_COLUMN).orderBy("week")
    transition_counts = (
        statuses.groupBy(MARKET_COLUMN, "week")
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in transitions.items()
            ]
        )
        .withColumn("opens_market", row_number().over(market_window) == 1)
    )
    # Explode each market's first row across all Sundays so that weeks without a snapshot are included.
    all_sundays_sql = (
        f"sequence(DATE '{first_sunday}', DATE '{last_sunday}', INTERVAL 7 DAYS)"
    )
    flows = (
        transition_counts.selectExpr(
            "*", f"explode(if(opens_market, {all_sundays_sql}, array(week))) AS domingo"
        )
        .filter(period.covers("domingo"))
        .groupBy(MARKET_COLUMN, "domingo")
        .agg(
            *[
                total(expr(f"if(domingo = week, {name}, 0)")).alias(name)
                for name in transitions
            ]
        )
    )
    active_count = F.sum(expr("newcomers + returners - leavers")).over(
        Window.partitionBy(MARKET_COLUMN).orderBy("domingo")
    )
    return flows.select(
        MARKET_COLUMN, "domingo", active_count.alias("active"), *transitions
    )
