"""Weekly panels for model training: per-subscriber features and labels as of each historical Sunday."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit

from airtally.functions.dates import first_run_to_see, week_end
from airtally.functions.measures import to_cents
from airtally.operators.events import get_valid_payments
from airtally.operators.joins import union_by_name
from airtally.operators.population import active_population
from airtally.periods import (
    BANDS,
    LAPSE_DAYS,
    LOOKBACK_DAYS,
    QUARTER_DAYS,
    Period,
    require_sunday,
)
from airtally.scopes import NUMBER_COLUMN, SINGLE_MARKET
from airtally.sizing import tune_partition_settings, repartition_by_size

# Columns that `build_weekly_panel` requires for each event type.
EVENT_COLUMNS = (NUMBER_COLUMN, "day_key", "load_date", "amount")

# SQL predicates on the weekly totals from which the panel columns are aggregated.
IS_RECHARGE = "kind = 'recharge'"
IS_KNOWN_AT_CUTOFF = "known_from <= domingo"
IS_PAST = "age >= 0"
IS_FUTURE = "age < 0"

HISTORY_FEATURES = (
    "recency_days",
    *[f"{measure}_{band.name}" for measure in ("count", "amount") for band in BANDS],
)


def event_count_sql(*conditions: str) -> str:
    """Return a SQL aggregate that counts the events matching all `conditions`."""
    return f"sum(if({' AND '.join(conditions)}, events, 0))"


def event_amount_sql(*conditions: str) -> str:
    """Return a SQL aggregate that sums the amounts of the events matching all `conditions`."""
    return f"sum(if({' AND '.join(conditions)}, cents, 0)) / 100"


def recency_days_sql(*conditions: str) -> str:
    """Return a SQL aggregate for the days since the last matching past event, or 84 if none in twelve weeks."""
    return f"min(if({' AND '.join((IS_PAST, *conditions))}, datediff(domingo, last_day), {QUARTER_DAYS}))"


def recharge_feature_exprs(*conditions: str) -> dict[str, str]:
    """Return the SQL aggregates for `HISTORY_FEATURES`, computed over the recharges matching all `conditions`."""
    agg_exprs = {"recency_days": recency_days_sql(IS_RECHARGE, *conditions)}
    agg_exprs |= {
        f"count_{band.name}": event_count_sql(
            IS_RECHARGE, band.covers("age"), *conditions
        )
        for band in BANDS
    }
    agg_exprs |= {
        f"amount_{band.name}": event_amount_sql(
            IS_RECHARGE, band.covers("age"), *conditions
        )
        for band in BANDS
    }
    return agg_exprs


def recharge_label_exprs() -> dict[str, str]:
    """Return the `no_recharge` label expression: no recharge in the 28 days after the Sunday, regardless of load date."""
    return {"no_recharge": f"{event_count_sql(IS_RECHARGE, IS_FUTURE)} = 0"}


def get_required_period(weeks: Period) -> Period:
    """Return the billing days needed for a panel over `weeks`: a twelve-week lookback and a four-week label window."""
    return Period(
        weeks.first - timedelta(QUARTER_DAYS - 1), weeks.last + timedelta(LAPSE_DAYS)
    )


def build_weekly_panel(
    snapshots: DataFrame,
    events_by_type: Mapping[str, DataFrame],
    weeks: Period,
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    """Build one row per Sunday (`domingo`) in `weeks` and MSISDN active on that date, ignoring markets.

    Events are pre-aggregated to weekly totals, which leaves few rows even for resellers. The totals are repartitioned
    by MSISDN before being exploded to the Sundays they contribute to (up to 16), so the exploded rows are not
    shuffled. Each active MSISDN is likewise shuffled as a single row, however many Sundays it is active on. A task
    holds all weeks for its MSISDNs, so the number of tasks scales with the combined size of snapshots and events.

    Args:
        snapshots: The loaded snapshots.
        events_by_type: Valid, deduplicated events with `EVENT_COLUMNS`, keyed by event type (`kind`).
        weeks: The period from the first Sunday to the last.
        agg_exprs: SQL aggregates by output column name, built with `event_count_sql`, `event_amount_sql` and
            `recency_days_sql`. Their conditions may reference `kind`, the week's `age` in days (negative after the
            Sunday) and `IS_KNOWN_AT_CUTOFF`.
    """
    first_sunday = require_sunday(weeks.first)
    last_sunday = require_sunday(weeks.last)
    weekly_totals = (
        union_by_name(
            df.withColumn("kind", lit(event_type))
            for event_type, df in events_by_type.items()
        )
        .groupBy(
            NUMBER_COLUMN,
            "kind",
            week_end("day_key").alias("week"),
            first_run_to_see("load_date").alias("known_from"),
        )
        .agg(
            F.expr("count(*) AS events"),
            F.sum(to_cents("amount")).alias("cents"),
            F.expr("max(day_key) AS last_day"),
        )
        .selectExpr(
            "*",
            f"greatest({-LAPSE_DAYS}, datediff(DATE '{first_sunday}', week)) AS least_age",
            f"least({LOOKBACK_DAYS}, datediff(DATE '{last_sunday}', week)) AS greatest_age",
        )
        .filter("least_age <= greatest_age")
    )
    active_subscribers = active_population(
        snapshots, weeks.sundays(), SINGLE_MARKET, nested=True
    ).selectExpr(
        NUMBER_COLUMN,
        "cutoffs",
        "0 AS least_age",
        "0 AS greatest_age",
        "true AS member",
    )
    return (
        repartition_by_size(
            tune_partition_settings(union_by_name([weekly_totals, active_subscribers])),
            NUMBER_COLUMN,
        )
        .withColumn("week", explode(coalesce("cutoffs", array("week"))))
        .selectExpr("*", "explode(sequence(least_age, greatest_age, 7)) AS age")
        .selectExpr("*", "date_add(week, age) AS domingo")
        .groupBy("domingo", NUMBER_COLUMN)
        .agg(
            F.expr("any(member) AS member"),
            *[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()],
        )
        .filter("member")
        .drop("member")
    )


def no_recharge_history(
    snapshots: DataFrame, topups: DataFrame, weeks: Period
) -> DataFrame:
    """Build point-in-time recharge features and the `no_recharge` label for each active subscriber and Sunday.

    Features use only top-ups loaded by that week's Monday run, so late-arriving data never changes them and the
    training data matches what the model would have seen in production.
    """
    recharges = get_valid_payments(topups, EVENT_COLUMNS, get_required_period(weeks))
    return build_weekly_panel(
        snapshots,
        {"recharge": recharges},
        weeks,
        recharge_feature_exprs(IS_KNOWN_AT_CUTOFF) | recharge_label_exprs(),
    )
