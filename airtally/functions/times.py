"""Expressions for local event timestamps, all independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def interval_literal(length: timedelta) -> str:
    """Format a duration as a SQL INTERVAL literal."""
    return f"INTERVAL '{length.total_seconds():.6f}' SECOND"


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds between two TIMESTAMP_NTZ expressions."""
    return expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def time_bucket(timestamp: str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a TIMESTAMP_NTZ. `width` is truncated to whole seconds."""
    elapsed_seconds = (
        f"CAST({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT)"
    )
    return expr(f"{elapsed_seconds} DIV {int(width.total_seconds())}")
