"""Skew-resistant operators on time-ordered subscriber events, for data where one reseller has a third of all events.

A window partitioned by subscriber would send all of that reseller's events to one task. Instead, events are
partitioned by subscriber and time bucket (`slot`), and only one or two boundary rows per bucket are used to link
the buckets. Inputs must have a non-null `event_ts` and a non-null `event_id` to break ties.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    first,
    isnull,
    lag,
    last,
    lead,
    struct,
    when,
)

from airtally.functions.keys import KEY_HASH, prepend_key_hash
from airtally.functions.times import interval_literal, time_bucket
from airtally.operators.joins import union_by_name

# Even an MSISDN with events every minute produces at most about a million narrow boundary rows per year.
TIME_BUCKET = timedelta(minutes=1)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    direction: Literal["forward", "backward"],
    tolerance: timedelta,
    bucket_size: timedelta = TIME_BUCKET,
) -> DataFrame:
    """As-of join each left row to the nearest right row in time with the same keys, returned as `match`.

    Args:
        left: Rows to match. Each is returned exactly once.
        right: Candidate rows. `match` is a struct of their non-key columns, or null if there is no match.
        keys: Equi-join key columns.
        direction: "forward" takes the first candidate at or after the left row's time, breaking ties by lowest
            `event_id`; "backward" takes the last one at or before it, breaking ties by highest `event_id`.
        tolerance: Maximum allowed time difference, inclusive.
        bucket_size: Width of the time buckets that partition each key's events. It does not affect the result.
    """
    payload_sql = ", ".join(name for name in right.columns if name not in keys)
    timeline_df = union_by_name(
        [
            left.selectExpr("*", "true AS is_row"),
            right.selectExpr(
                *keys, "event_ts", f"struct({payload_sql}) AS match", "false AS is_row"
            ),
        ]
    ).withColumn("slot", time_bucket("event_ts", bucket_size))

    # Sort opposite to the search direction, so the nearest candidate is always the last non-null `match` so far.
    sort_order = desc if direction == "forward" else asc
    bucket_window = Window.partitionBy(*prepend_key_hash(*keys, "slot"))
    ordered_window = bucket_window.orderBy(
        sort_order("event_ts"), "is_row", sort_order("match.event_id")
    )
    last_match = last("match", ignorenulls=True)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_df = timeline_df.withColumns(
        {
            "match": last_match.over(running_window),
            "slot_has_rows": F.max("is_row").over(running_window),
            "ends_slot": isnull(lead("slot").over(ordered_window)),
        }
    ).filter("is_row OR ends_slot")

    # Propagate matches across buckets via each bucket's last row; all other rows stay partitioned by bucket.
    boundary_window = Window.partitionBy(
        *prepend_key_hash(*keys, expr("if(ends_slot, NULL, slot)"))
    ).orderBy(sort_order("slot"))
    previous_match = last_match.over(
        boundary_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    propagated_df = filled_df.withColumn(
        "inherited", when(col("ends_slot"), previous_match)
    ).filter("slot_has_rows")

    # Rows with no match in their own bucket fall back to the match propagated from preceding buckets.
    fallback_match = first("inherited", ignorenulls=True).over(bucket_window)
    return (
        propagated_df.withColumn("match", coalesce("match", fallback_match))
        .filter("is_row")
        .selectExpr(
            *left.columns,
            f"if(abs(match.event_ts - event_ts) <= {interval_literal(tolerance)}, match, NULL) AS match",
        )
    )


def with_previous_event(
    events_df: DataFrame, keys: Sequence[str], bucket_size: timedelta = TIME_BUCKET
) -> DataFrame:
    """Add `previous`, a struct of the non-key columns of the key's preceding event, or null for its first event."""
    payload = struct(*[name for name in events_df.columns if name not in keys])
    bucket_window = Window.partitionBy(*prepend_key_hash(*keys, "slot")).orderBy(
        "event_ts", "event_id"
    )
    boundary_window = Window.partitionBy(
        *prepend_key_hash(*keys, "inner_slot")
    ).orderBy("event_ts", "event_id")
    return (
        events_df.withColumn("slot", time_bucket("event_ts", bucket_size))
        .withColumns(
            {
                "previous": lag(payload).over(bucket_window),
                "next_slot": lead("slot").over(bucket_window),
            }
        )
        .selectExpr(
            "*", "if(previous IS NULL OR next_slot IS NULL, NULL, slot) AS inner_slot"
        )
        .select(
            *events_df.columns,
            coalesce("previous", lag(payload).over(boundary_window)).alias("previous"),
        )
    )


def merge_sessions(
    intervals_df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Sequence[str],
) -> DataFrame:
    """Merge intervals (`first_ts`, `last_ts`) at most `gap` apart into sessions, summing their `measures`.

    A single event is a zero-length interval, so existing sessions can be merged with late events the same way.
    Intervals that start in the same bucket of width `gap` always share a session, so they are pre-aggregated before
    the shuffle and the window sees at most one row per key and bucket.
    """
    agg_exprs = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    agg_exprs += [F.sum(measure).alias(measure) for measure in measures]
    key_window = Window.partitionBy(KEY_HASH, *keys).orderBy("first_ts")
    is_new_session = expr(f"if(first_ts <= reached + {interval_literal(gap)}, 0, 1)")
    return (
        intervals_df.groupBy(
            *prepend_key_hash(*keys), time_bucket("first_ts", gap).alias("slot")
        )
        .agg(*agg_exprs)
        .withColumn(
            "reached",
            F.max("last_ts").over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("session", F.sum(is_new_session).over(key_window))
        .groupBy(KEY_HASH, *keys, "session")
        .agg(*agg_exprs)
        .drop(KEY_HASH, "session")
    )
