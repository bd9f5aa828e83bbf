"""Streaming ingestion of the three event feeds."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from airtally.operators.joins import union_by_name
from airtally.runtime import run_concurrently
from airtally.sources import catalog
from airtally.sources.delimited import IS_VALID, rejected_lines
from airtally.sources.feeds import FEEDS, Feed, parse_feed_lines
from airtally.sources.warehouse import Warehouse
from airtally.streaming.ledger import EventLedger, make_batch_partitioned_spec
from airtally.streaming.runner import start

STREAM_NAME = "ingested"
QUARANTINE = make_batch_partitioned_spec(
    catalog.REJECTED_LINES, f"{STREAM_NAME}_quarantine"
)


def follow_feed_lines(
    lines: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Parse incoming lines, append each feed's new events to its table and quarantine rejected lines.

    `lines` streams from the line archive or, via `inbox.stream_deliveries`, directly from the CSV files. Deliveries
    must arrive in `load_date` order. Events are deduplicated, keeping the first valid line for each.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered_df = batch_df.withColumn("read_order", monotonically_increasing_id())
        parsed_df = parse_feed_lines(numbered_df).drop("line_text").persist()

        def ingest_feed(feed: Feed) -> None:
            valid_df = feed.from_common(parsed_df).filter(IS_VALID)
            _get_event_ledger(target, feed).admit(
                valid_df, batch_id, order="(load_date, line_id, read_order)"
            )

        write_quarantine = partial(
            target.table(QUARANTINE).replace_slice, rejected_lines(parsed_df), batch_id
        )
        try:
            run_concurrently(
                target.spark,
                write_quarantine,
                *[partial(ingest_feed, feed) for feed in FEEDS],
            )
        finally:
            parsed_df.unpersist()

    return start(lines, write_batch, target, STREAM_NAME, every)


def read_ingested_events(target: Warehouse) -> DataFrame:
    """Return all events ingested so far, in the feeds' common schema."""
    feed_dfs = (
        feed.to_common(_get_event_ledger(target, feed).table.read_or_empty())
        for feed in FEEDS
    )
    return catalog.FEED_EVENTS.conform(union_by_name(feed_dfs))


def _get_event_ledger(target: Warehouse, feed: Feed) -> EventLedger:
    return EventLedger.of(target, STREAM_NAME, feed.table)
