"""Campaign triggers for low-balance alerts that are not followed by a top-up within 24 hours."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import StreamingQuery

from airtally.operators.events import (
    HAS_MSISDN,
    HAS_EVENT_TS,
    IS_TIMED_PAYMENT,
    MAX_BROADCAST_IDS,
)
from airtally.operators.joins import NUM_SALT_BUCKETS, union_by_name
from airtally.runtime import run_concurrently
from airtally.scopes import NUMBER_COLUMN
from airtally.sizing import tune_partition_settings
from airtally.sources.catalog import MONEY_TYPE
from airtally.sources.feeds import LOW_BALANCE_FEED, TOPUP_FEED
from airtally.sources.keyed_table import (
    TOMBSTONE_COLUMN,
    collect_partition_ids,
    build_changeset,
    week_partition_sql,
)
from airtally.sources.spec import TableSpec
from airtally.sources.warehouse import Warehouse
from airtally.streaming.ledger import EventLedger
from airtally.streaming.runner import start

TRIGGERS = TableSpec(
    "unanswered_alerts",
    f"alert_id BIGINT, msisdn STRING, alert_ts TIMESTAMP_NTZ, balance {MONEY_TYPE}, deadline TIMESTAMP_NTZ",
    key=("alert_id",),
    part=week_partition_sql("alert_ts"),
)


def follow_unanswered_alerts(
    alerts: DataFrame, topups: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the alerts with no top-up for the same number in the next 24 hours. Read them with `get_due_triggers`.

    Each stream must arrive in `load_date` order, but either can run ahead of the other. New alerts are checked against
    the top-ups seen so far, and new top-ups delete the stored triggers they match.
    """
    table = target.keyed_table(TRIGGERS)
    ledgers = {
        feed: EventLedger.of(
            target, TRIGGERS.name, feed.table, [NUMBER_COLUMN, "event_ts", feed.measure]
        )
        for feed in (LOW_BALANCE_FEED, TOPUP_FEED)
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        dedup_tasks = [
            partial(ledger.admit, feed.from_common(batch_df), batch_id)
            for feed, ledger in ledgers.items()
        ]
        new_alerts_df, new_topups_df = run_concurrently(target.spark, *dedup_tasks)
        candidates_df = new_alerts_df.filter(
            f"{HAS_MSISDN} AND {HAS_EVENT_TS}"
        ).selectExpr(
            "event_id AS alert_id",
            NUMBER_COLUMN,
            "event_ts AS alert_ts",
            "balance",
            "event_ts + INTERVAL 24 HOURS AS deadline",
        )
        new_topups_df = new_topups_df.filter(IS_TIMED_PAYMENT)
        prior_topups_df = _filter_candidate_topups(
            ledgers[TOPUP_FEED].through(batch_id - 1).filter(IS_TIMED_PAYMENT),
            candidates_df,
        )
        partition_exprs = week_partition_sql("event_ts"), week_partition_sql(
            "event_ts - INTERVAL 24 HOURS"
        )
        existing_df = table.read(
            before=batch_id,
            parts=collect_partition_ids(new_topups_df, *partition_exprs),
        )
        # Delete stored triggers that have a matching top-up, and insert new triggers that have none.
        changes_df = _with_answered_flag(
            build_changeset(existing_df, candidates_df),
            union_by_name([prior_topups_df, new_topups_df]),
        )
        table.upsert(changes_df.filter(f"answered = {TOMBSTONE_COLUMN}"), batch_id)

    events_df = union_by_name(
        [LOW_BALANCE_FEED.to_common(alerts), TOPUP_FEED.to_common(topups)]
    )
    return start(events_df, write_batch, target, TRIGGERS.name, every)


def _filter_candidate_topups(
    topups: DataFrame, alerts: DataFrame, max_bitmap_words: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Prefilter `topups` to those that may match one of the `alerts`, without shuffling the top-ups.

    A single late alert can be weeks old, so a time filter alone would keep almost every row. Each (number, day) pair in
    an alert's window is hashed into a broadcast bitmap of at most `max_bitmap_words` longs. Hash collisions only cause
    false positives.
    """
    bit_index_sql = f"pmod(xxhash64({NUMBER_COLUMN}, CAST(event_ts AS DATE)), {64 * max_bitmap_words})"
    bitmap_df = (
        alerts.filter(col("alert_ts") <= topups.agg(F.max("event_ts")).scalar())
        .selectExpr(NUMBER_COLUMN, "explode(array(alert_ts, deadline)) AS event_ts")
        .groupBy(F.expr(f"{bit_index_sql} DIV 64 AS word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int({bit_index_sql} % 64))) AS bits"))
    )
    is_bit_set = F.expr(
        f"{bit_index_sql} DIV 64 = word AND getbit(bits, int({bit_index_sql} % 64)) = 1"
    )
    recent_topups_df = topups.filter(
        col("event_ts") >= alerts.agg(F.min("alert_ts")).scalar()
    )
    return recent_topups_df.join(broadcast(bitmap_df), is_bit_set, "left_semi")


def _with_answered_flag(triggers: DataFrame, topups: DataFrame) -> DataFrame:
    """Add an `answered` column indicating whether a top-up occurred between a trigger's alert and its deadline.

    The 24-hour window covers the rest of the alert's calendar day and the start of the next, so only the last top-up
    of that day and the first of the next matter. Each alert joins to a single row holding both, however many top-ups
    its number has. To handle skew, a number's alerts for each day are salted, and that row is replicated only for the
    salts in use. Top-ups, by far the larger side, are shuffled once, and the join reuses that partitioning.
    """
    daily_topups_df = topups.groupBy(
        col(NUMBER_COLUMN).alias("number"), F.expr("CAST(event_ts AS DATE) AS day")
    ).agg(F.expr("max(event_ts) AS last_ts"), F.expr("min(event_ts) AS first_ts"))
    join_keys = {
        "number": NUMBER_COLUMN,
        "alert_day": "CAST(alert_ts AS DATE)",
        "salt": f"pmod(xxhash64(alert_id), {NUM_SALT_BUCKETS})",
    }
    topup_bounds_df = (
        triggers.selectExpr(*[f"{expr} AS {name}" for name, expr in join_keys.items()])
        .distinct()
        .selectExpr("*", "explode(array(alert_day, alert_day + 1)) AS day")
        .join(daily_topups_df, ["number", "day"])
        .groupBy(*join_keys)
        .agg(
            F.expr("max(if(day = alert_day, last_ts, NULL)) AS last_that_day"),
            F.expr("min(if(day > alert_day, first_ts, NULL)) AS first_next_day"),
        )
    )
    join_condition = F.expr(
        " AND ".join(f"{expr} = {name}" for name, expr in join_keys.items())
    )
    return tune_partition_settings(
        triggers.join(topup_bounds_df, join_condition, "left"), growth=1
    ).selectExpr(
        *triggers.columns,
        "(last_that_day >= alert_ts OR first_next_day <= deadline) IS TRUE AS answered",
    )


def get_due_triggers(target: Warehouse, as_of: datetime) -> DataFrame:
    """Return the unanswered alerts whose deadline is at or before the local time `as_of`."""
    return (
        target.keyed_table(TRIGGERS)
        .read()
        .filter(f"deadline <= TIMESTAMP_NTZ '{as_of}'")
    )
