"""Deduplication and validation of loaded event tables.

The tables store every delivery as received, so an event may appear several times, possibly with different values.
The earliest-loaded row is authoritative: if it is invalid, no later duplicate replaces it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, shiftright

from airtally.operators.joins import union_by_name
from airtally.periods import Period
from airtally.scopes import MARKET_COLUMN, NUMBER_COLUMN
from airtally.sizing import tune_partition_settings

HAS_MSISDN = "msisdn IS NOT NULL"
HAS_DAY_KEY = "day_key IS NOT NULL"
HAS_EVENT_TS = "event_ts IS NOT NULL"
IS_PAYMENT = f"{HAS_MSISDN} AND {HAS_DAY_KEY} AND amount > 0"
IS_TIMED_PAYMENT = f"{HAS_MSISDN} AND {HAS_EVENT_TS} AND amount > 0"

MAX_BROADCAST_IDS = 1_000_000


def deduplicate_events(
    events: DataFrame,
    columns: Sequence[str],
    *conditions: str,
    days: Period | None = None,
    order: str = "load_date",
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Return `columns` from each event's earliest-loaded row, if that row satisfies all SQL `conditions`.

    Filtering first would let a later duplicate replace an invalid row, so invalid rows also go through the single
    shuffle. Each task shuffles only its first row per event, regardless of the number of duplicates. Both sides of
    the shuffle sort their rows, so the number of tasks is tuned to the table size.

    Args:
        events: A loaded event table.
        columns: The columns to return.
        conditions: SQL predicates that a valid event must satisfy.
        days: Keep only events whose `day_key` falls in this period.
        order: SQL expression that gives the load order of an event's rows.
        greatest: Tie-breaker columns for rows loaded together, sorted descending with nulls last.
    """
    events = tune_partition_settings(events)
    if days is not None:
        conditions = (*conditions, days.covers("day_key"))
        events = filter_to_value_range(
            events, events.filter(days.covers("day_key")), "event_id"
        )
    is_valid = " AND ".join(f"({condition})" for condition in conditions) or "true"
    row_number = F.row_number().over(
        Window.partitionBy("event_id").orderBy(expr(order), *map(desc, greatest))
    )
    return (
        events.withColumn("place", row_number)
        .filter(f"place = 1 AND {is_valid}")
        .selectExpr(*columns)
    )


def get_valid_payments(
    events: DataFrame, columns: Sequence[str], days: Period | None = None
) -> DataFrame:
    """Return deduplicated top-ups or pack purchases that have an MSISDN, a billing day and a positive amount.

    A file may contain conflicting rows for one event. Ties go to the greatest row so that the result is deterministic.
    """
    tie_breakers = [
        "amount",
        "day_key",
        NUMBER_COLUMN,
        *[name for name in columns if name == MARKET_COLUMN],
    ]
    return deduplicate_events(
        events, columns, IS_PAYMENT, days=days, greatest=tie_breakers
    )


def get_timed_payments(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like `get_valid_payments`, but require an event timestamp instead of a billing day."""
    return deduplicate_events(events, columns, IS_TIMED_PAYMENT)


def filter_to_value_range(
    df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Keep the rows of `df` whose `column` lies between its minimum and maximum in `reference_df`.

    Rows outside that range cannot match `reference_df`. Event IDs increase roughly with time and the bounds are
    pushed down to the Parquet scan, so most of a long history is neither read nor shuffled. Unordered IDs only make
    data skipping less effective.
    """
    # Spark would merge separate min and max subqueries into a struct, whose fields it cannot push down to the scan.
    # These two subqueries are not merged but still share a single pass over `reference_df`.
    bounds = reference_df.selectExpr(
        f"posexplode(array(min({column}), max({column}))) AS (side, bound)"
    )
    lower_bound, upper_bound = (
        bounds.filter(f"side = {side}").select("bound").scalar() for side in (0, 1)
    )
    return df.filter(col(column).between(lower_bound, upper_bound))


def prefilter_by_event_ids(
    history: DataFrame,
    incoming_df: DataFrame,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Keep the rows of `history` whose `event_id` may occur in `incoming_df`, without shuffling `history`.

    A single late event can widen a delivery's ID range by weeks, so the range filter is followed by a broadcast semi
    join on the incoming IDs. If there are too many IDs to broadcast, the range is split into as many buckets as can
    be broadcast, and every bucket containing an incoming ID is kept.
    """
    row_count, min_id, max_id = incoming_df.selectExpr(
        "count(*)", "min(event_id)", "max(event_id)"
    ).first()
    if min_id is None:
        return history.limit(0)
    shift_bits = (
        0
        if row_count <= max_broadcast_ids
        else ((max_id - min_id) // max_broadcast_ids).bit_length()
    )
    bucket = shiftright("event_id", shift_bits)
    incoming_buckets = broadcast(incoming_df.select(bucket.alias("stretch")).distinct())
    return history.filter(col("event_id").between(min_id, max_id)).join(
        incoming_buckets, bucket == col("stretch"), "semi"
    )


def filter_new_events(incoming_df: DataFrame, history: DataFrame) -> DataFrame:
    """Keep the new incoming rows. Each event is loaded from only one delivery, so a stale file adds nothing.

    An event that exists in `history` under another load date is dropped. An event missing from `history` is loaded
    from the earliest delivery that contains it. Duplicates within that delivery are preserved.

    Those duplicates cannot be aggregated, so the join is salted to avoid skew: the `block` column of `incoming_df`
    identifies the file block each row was read from and is part of the join key.
    """
    incoming_keys = incoming_df.select("event_id", "load_date", "block").distinct()
    occurrences = union_by_name(
        [
            incoming_keys.selectExpr("event_id", "load_date AS delivered_on"),
            prefilter_by_event_ids(history, incoming_df).selectExpr(
                "event_id", "load_date AS loaded_on"
            ),
        ]
    )
    accepted_date_sql = (
        "CASE WHEN count(loaded_on) = 0 THEN min(delivered_on) "
        "WHEN min(loaded_on) = max(loaded_on) AND min(loaded_on) >= min(delivered_on) THEN min(loaded_on) END"
    )
    accepted_keys = occurrences.groupBy("event_id").agg(
        expr(f"{accepted_date_sql} AS load_date")
    )
    return incoming_df.join(
        incoming_keys.join(accepted_keys, ["event_id", "load_date"], "left_semi"),
        incoming_keys.columns,
        "left_semi",
    )
