"""Tables updated incrementally from the top-up stream: daily staging, lapses and bursts.

Top-ups must arrive in `load_date` order. Each batch reads only the partitions affected by its new events and rewrites
only the changed rows; earlier events are never re-aggregated.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.measures import to_cents, sum_money
from airtally.functions.times import interval_literal
from airtally.operators.events import IS_PAYMENT, IS_TIMED_PAYMENT
from airtally.operators.joins import union_by_name
from airtally.operators.staging import add_week_columns
from airtally.operators.timeline import merge_sessions
from airtally.periods import LAPSE_DAYS, Period
from airtally.runtime import materialize, run_concurrently
from airtally.scopes import NUMBER_COLUMN, SUBSCRIBER_KEYS
from airtally.sources import catalog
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

BURST_GAP = timedelta(minutes=10)
BURST_SIZE = 3

LIVE_STAGING = TableSpec(
    "live_recharge_staging",
    catalog.RECHARGE_STAGING.schema,
    key=(*SUBSCRIBER_KEYS, "day_key"),
    part=week_partition_sql("day_key"),
)
LAPSES = TableSpec(
    "lapse_alerts",
    "msisdn STRING, last_recharge DATE, lapsed_on DATE, back_on DATE",
    key=(NUMBER_COLUMN, "last_recharge"),
    part=f"pmod(xxhash64({NUMBER_COLUMN}), 32)",
)
# Sessions are partitioned by week. The few that a top-up from another week could extend go in a dedicated partition.
_CROSS_WEEK_PARTITION = -1_000_000
_SESSION_BOUNDARY_WEEKS = [
    week_partition_sql(f"{bound} {interval_literal(BURST_GAP)}")
    for bound in ("first_ts -", "last_ts +")
]
_SESSION_PARTITION_EXPR = f"if({' = '.join(_SESSION_BOUNDARY_WEEKS)}, {week_partition_sql('first_ts')}, {_CROSS_WEEK_PARTITION})"
_SESSION_BASE_SCHEMA = (
    "msisdn STRING, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, recharges BIGINT"
)
SESSIONS = TableSpec(
    "topup_sessions",
    f"{_SESSION_BASE_SCHEMA}, cents DOUBLE",
    key=(NUMBER_COLUMN, "first_ts"),
    part=_SESSION_PARTITION_EXPR,
)
BURSTS = TableSpec(
    "topup_bursts",
    f"{_SESSION_BASE_SCHEMA}, amount DOUBLE",
    key=SESSIONS.key,
    part=week_partition_sql("first_ts"),
)


def follow_staging(
    topups: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain daily recharge totals by adding new top-ups to the stored totals.

    Only totals for the billing days in the batch are shuffled. Those days (at most one row per date) are broadcast.
    """
    table = target.keyed_table(LIVE_STAGING)
    key_columns = table.spec.key

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        recharges_df = events_df.filter(IS_PAYMENT).selectExpr(
            *key_columns, "1L AS cantidad", "amount AS monto", "true AS changed"
        )
        days_df = broadcast(recharges_df.select("day_key").distinct())
        partition_ids = collect_partition_ids(recharges_df, table.spec.part)
        existing_df = table.read(
            before=batch_id,
            parts=partition_ids,
            narrow=lambda df: df.join(days_df, "day_key", "left_semi"),
        )
        totals_df = (
            union_by_name([recharges_df, existing_df])
            .groupBy(*key_columns)
            .agg(
                F.sum("cantidad").alias("cantidad"),
                sum_money("monto").alias("monto"),
                expr("any(changed) AS changed"),
            )
        )
        table.upsert(add_week_columns(totals_df.filter("changed")), batch_id)

    return _start_deduplicated_stream(
        topups,
        [*SUBSCRIBER_KEYS, "day_key", "amount"],
        process_batch,
        target,
        LIVE_STAGING.name,
        every,
    )


def follow_lapses(
    topups: DataFrame, target: Warehouse, observed: Period, every: str | None = None
) -> StreamingQuery:
    """Maintain each phone number's idle periods longer than 28 days. Read them with `lapse_alerts`.

    The table also stores the open-ended periods before a number's first recharge and after its last. As a result, a
    new recharge day can only split the period that contains it, and the period after the last recharge becomes an
    alert once enough time has passed, without needing a timer.

    Args:
        topups: Streaming DataFrame of top-ups.
        target: Warehouse that holds the output table.
        observed: Billing days outside this period are treated as invalid and ignored.
        every: Trigger interval; see `runner.start`.
    """
    table = target.keyed_table(LAPSES)

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        days_df = events_df.filter(
            f"{IS_PAYMENT} AND {observed.covers('day_key')}"
        ).select(NUMBER_COLUMN, "day_key")
        msisdns_df = days_df.select(NUMBER_COLUMN).distinct()
        partition_ids = collect_partition_ids(days_df, LAPSES.part)
        existing_df = table.read(
            before=batch_id,
            parts=partition_ids,
            narrow=lambda df: df.join(msisdns_df, NUMBER_COLUMN, "left_semi"),
        )
        table.upsert(_split_idle_periods(existing_df, days_df), batch_id)

    return _start_deduplicated_stream(
        topups,
        [NUMBER_COLUMN, "day_key", "amount"],
        process_batch,
        target,
        LAPSES.name,
        every,
    )


def _split_idle_periods(idle_periods: DataFrame, days: DataFrame) -> DataFrame:
    """Split idle periods at new recharge days and return the changeset. A number has at most one entry per observed day."""
    in_period_sql = (
        "day -> coalesce(day > last_recharge, true) AND coalesce(day < back_on, true)"
    )
    subperiods_df = (
        days.groupBy(NUMBER_COLUMN)
        .agg(expr("sort_array(collect_set(day_key)) AS days"))
        .join(idle_periods, NUMBER_COLUMN, "left")
        .selectExpr(
            NUMBER_COLUMN,
            "last_recharge",
            "back_on",
            f"filter(days, {in_period_sql}) AS cuts",
        )
        .filter("size(cuts) > 0")
        .selectExpr(
            NUMBER_COLUMN,
            "concat(array(last_recharge), cuts) AS starts",
            "concat(cuts, array(back_on)) AS ends",
        )
        .selectExpr(
            NUMBER_COLUMN, "posexplode(arrays_zip(starts, ends)) AS (position, piece)"
        )
        .selectExpr(
            NUMBER_COLUMN,
            "position",
            "piece.starts AS last_recharge",
            "piece.ends AS back_on",
        )
        .selectExpr("*", f"date_add(last_recharge, {LAPSE_DAYS}) AS lapsed_on")
        .selectExpr("*", f"coalesce(back_on <= lapsed_on, false) AS {TOMBSTONE_COLUMN}")
    )
    # Only the first subperiod shares the stored period's key. Other short ones were never stored, so need no tombstone.
    return subperiods_df.filter(f"position = 0 OR NOT {TOMBSTONE_COLUMN}")


def lapse_alerts(target: Warehouse, as_of: date) -> DataFrame:
    """Return the lapses that occurred on or before `as_of`, with the date of the next recharge, if any."""
    return target.keyed_table(LAPSES).read().filter(col("lapsed_on") <= as_of)


def follow_bursts(
    topups: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain bursts: three or more top-ups for one phone number, each within ten minutes of the previous one.

    Smaller sessions are also stored, because a late top-up can extend a session into a burst or merge two sessions.
    """
    sessions_table = target.keyed_table(SESSIONS)
    bursts_table = target.keyed_table(BURSTS)

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        payments_df = events_df.filter(IS_TIMED_PAYMENT).withColumn(
            "cents", to_cents("amount")
        )
        time_ranges_df = payments_df.groupBy(col(NUMBER_COLUMN).alias("number")).agg(
            expr(f"min(event_ts) - {interval_literal(BURST_GAP)} AS since"),
            expr(f"max(event_ts) + {interval_literal(BURST_GAP)} AS until"),
        )
        # Sessions only grow, so if an old version of a session overlaps the time range, all newer versions do too.
        overlaps_range = expr(
            f"{NUMBER_COLUMN} = number AND last_ts >= since AND first_ts <= until"
        )
        existing_df = sessions_table.read(
            before=batch_id,
            parts={
                _CROSS_WEEK_PARTITION,
                *collect_partition_ids(payments_df, week_partition_sql("event_ts")),
            },
            narrow=lambda df: df.join(time_ranges_df, overlaps_range, "left_semi"),
        )
        new_sessions_df = payments_df.selectExpr(
            NUMBER_COLUMN,
            "event_ts AS first_ts",
            "event_ts AS last_ts",
            "1L AS recharges",
            "cents",
        )
        merged_df = merge_sessions(
            union_by_name([new_sessions_df, existing_df]),
            [NUMBER_COLUMN],
            BURST_GAP,
            ["recharges", "cents"],
        )
        changes_df = materialize(build_changeset(existing_df, merged_df))
        bursts_df = changes_df.filter(f"recharges >= {BURST_SIZE}").selectExpr(
            "*", "cents / 100 AS amount"
        )
        run_concurrently(
            target.spark,
            partial(sessions_table.upsert, changes_df, batch_id),
            partial(bursts_table.upsert, bursts_df, batch_id),
        )

    return _start_deduplicated_stream(
        topups,
        [NUMBER_COLUMN, "event_ts", "amount"],
        process_batch,
        target,
        BURSTS.name,
        every,
    )


def _start_deduplicated_stream(
    topups: DataFrame,
    columns: Sequence[str],
    process_batch: Callable[[DataFrame, int], None],
    target: Warehouse,
    name: str,
    every: str | None,
) -> StreamingQuery:
    ledger = EventLedger.of(target, name, catalog.TOPUPS, columns)
    return start(
        topups,
        lambda batch_df, batch_id: process_batch(
            ledger.admit(batch_df, batch_id), batch_id
        ),
        target,
        name,
        every,
    )
