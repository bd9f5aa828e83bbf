"""Derive each subscriber's current master record and status history from snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, lag, lead, row_number

from airtally.functions.keys import KEY_HASH, prepend_key_hash
from airtally.operators.events import HAS_MSISDN
from airtally.scopes import SUBSCRIBER_KEYS

# Resolve a subscriber's conflicting rows on one date by taking the max over these columns in order, with nulls lowest.
_TIEBREAK_COLUMNS = "is_active, balance, segment"


def to_master_rows(snapshots_df: DataFrame) -> DataFrame:
    """Convert each snapshot row with an MSISDN to a master record first and last seen on the snapshot date."""
    return snapshots_df.filter(HAS_MSISDN).selectExpr(
        *SUBSCRIBER_KEYS,
        "snapshot_date AS first_seen",
        "snapshot_date AS last_seen",
        "segment",
        "balance",
        "is_active",
    )


def merge_master_rows(master_df: DataFrame) -> DataFrame:
    """Merge master records into one row per subscriber, with first and last seen dates and the latest attributes.

    The merge is idempotent and order-independent, so files can be processed in any order and reprocessed safely.
    """
    return (
        master_df.groupBy(*prepend_key_hash(*SUBSCRIBER_KEYS))
        .agg(
            expr("min(first_seen) AS first_seen"),
            expr(f"max(struct(last_seen, {_TIEBREAK_COLUMNS})) AS latest"),
        )
        .selectExpr(*SUBSCRIBER_KEYS, "first_seen", "latest.*")
    )


def build_status_history(snapshots_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each subscriber's segment and active flag.

    `valid_to` is the next period's `valid_from`, or null for the current period, so there are no overlaps or gaps.
    `snapshots` counts the snapshot dates in the period. Rows are deduplicated by subscriber and date before windowing.
    """
    subscriber_window = Window.partitionBy(KEY_HASH, *SUBSCRIBER_KEYS).orderBy(
        "snapshot_date"
    )
    unbounded_window = subscriber_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_status_df = (
        snapshots_df.filter(HAS_MSISDN)
        .groupBy(*prepend_key_hash(*SUBSCRIBER_KEYS), "snapshot_date")
        .agg(expr(f"max(struct({_TIEBREAK_COLUMNS})) AS counted"))
        .selectExpr(
            "* EXCEPT (counted)", "struct(counted.segment, counted.is_active) AS status"
        )
        .withColumns(
            {
                "previous_status": lag("status").over(subscriber_window),
                "day_number": row_number().over(subscriber_window),
                "days_seen": count("*").over(unbounded_window),
            }
        )
    )
    return (
        daily_status_df.filter("status IS DISTINCT FROM previous_status")
        .withColumns(
            {
                "valid_to": lead("snapshot_date").over(subscriber_window),
                "next_start": lead("day_number").over(subscriber_window),
            }
        )
        .selectExpr(
            *SUBSCRIBER_KEYS,
            "snapshot_date AS valid_from",
            "valid_to",
            "status.*",
            "coalesce(next_start, days_seen + 1) - day_number AS snapshots",
        )
    )
