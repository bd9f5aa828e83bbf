"""Structured Streaming jobs. Each returns the table that its stream maintains.

With an `output_dir`, a stream reads the table directories in `data_dir`, resuming from its checkpoint. It stops once
all available data is processed, or keeps running at the trigger interval `every`, such as "10 minutes". Without an
`output_dir` the job runs in replay mode: the stored history is replayed into a temporary directory in a few batches,
and the stream is restarted before each batch.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airtally.periods import Period
from airtally.queries.defaults import CUTOFF, OBSERVED
from airtally.queries.folders import get_output_warehouse
from airtally.sources.catalog import (
    FEED_LINES,
    LOW_BALANCE,
    PACK_STAGE,
    RECHARGE_STAGE,
    SNAPSHOTS,
    TOPUPS,
)
from airtally.sources.inbox import stream_deliveries
from airtally.sources.spec import TableSpec
from airtally.sources.warehouse import Warehouse
from airtally.streaming import aggregates, ingest, recharges, triggers
from airtally.streaming.runner import ReplayConfig, replay

_LOAD_DATE_ASC = ReplayConfig("load_date")
# Streams that accept out-of-order data are replayed newest first, which is the worst case.
_SNAPSHOT_DATE_DESC = ReplayConfig("snapshot_date", newest_first=True)
_DAY_KEY_DESC = ReplayConfig("day_key", newest_first=True)


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest and deduplicate the events of the three feeds as they arrive.

    If `inbox` is set, the stream reads the CSV files in its `load_date=YYYY-MM-DD` directories instead of the raw
    line archive.
    """
    if inbox:
        target = get_output_warehouse(spark, output_dir)
        ingest.follow_feed_lines(
            stream_deliveries(spark, inbox), target, every
        ).awaitTermination()
    else:
        target = _run_stream(
            spark, data_dir, output_dir, every, ingest.follow_feed_lines, [FEED_LINES]
        )
    return ingest.read_ingested_events(target)


def stream_recharge_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the daily recharge totals from the top-up stream, handling late and duplicate events."""
    target = _run_stream(
        spark, data_dir, output_dir, every, recharges.follow_staging, [TOPUPS]
    )
    return target.keyed_table(recharges.LIVE_STAGING).read()


def stream_lapse_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    observed: Period = OBSERVED,
    as_of: date | None = None,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert when an MSISDN reaches four weeks without a recharge, and record when it recharges again.

    Top-ups dated outside `observed` are dropped permanently, so a long-running stream needs a period that extends
    into the future. Returns the lapses completed by `as_of`, which defaults to the period's last day.
    """
    target = _run_stream(
        spark,
        data_dir,
        output_dir,
        every,
        partial(recharges.follow_lapses, observed=observed),
        [TOPUPS],
    )
    return recharges.lapse_alerts(target, as_of or observed.last)


def stream_topup_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect bursts of top-ups on one MSISDN within minutes, which suggest retries, resale or fraud."""
    target = _run_stream(
        spark, data_dir, output_dir, every, recharges.follow_bursts, [TOPUPS]
    )
    return target.keyed_table(recharges.BURSTS).read()


def stream_unanswered_low_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day: date = OBSERVED.last,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit a trigger for each low-balance alert whose 24-hour window expired with no top-up by end of `last_day`."""
    target = _run_stream(
        spark,
        data_dir,
        output_dir,
        every,
        triggers.follow_unanswered_alerts,
        [LOW_BALANCE, TOPUPS],
    )
    return triggers.get_due_triggers(
        target, datetime.combine(last_day + timedelta(1), time.min)
    )


def stream_active_population(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each subscriber's current active status from snapshots, which may arrive out of order."""
    target = _run_stream(
        spark,
        data_dir,
        output_dir,
        every,
        aggregates.follow_status,
        [SNAPSHOTS],
        _SNAPSHOT_DATE_DESC,
    )
    return target.keyed_table(aggregates.LIVE_STATUS).read()


def stream_recharge_features(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the open week's 28 recharge features as staged rows arrive. Stops if a source file is rewritten."""
    source = Warehouse(spark, data_dir).table(RECHARGE_STAGE)
    start_query = partial(
        aggregates.follow_recharge_features,
        cutoff=cutoff,
        source=source if output_dir else None,
    )
    target = _run_stream(
        spark, data_dir, output_dir, every, start_query, [RECHARGE_STAGE], _DAY_KEY_DESC
    )
    return target.keyed_table(aggregates.live_recharge_features(cutoff)).read()


def stream_pack_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the 13 pack features of every week current while staged rows stream in. A rewritten file stops it."""
    source = Warehouse(spark, data_dir).table(PACK_STAGE)
    start_query = partial(
        aggregates.follow_pack_features, source=source if output_dir else None
    )
    target = _run_stream(
        spark, data_dir, output_dir, every, start_query, [PACK_STAGE], _DAY_KEY_DESC
    )
    return target.keyed_table(aggregates.LIVE_PACK_FEATURES).read()


def _run_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    every: str | None,
    follow: Callable[..., StreamingQuery],
    inputs: Sequence[TableSpec],
    rehearsal: ReplayConfig = _LOAD_DATE_ASC,
) -> Warehouse:
    tables = [Warehouse(spark, data_dir).table(spec) for spec in inputs]
    target = get_output_warehouse(spark, output_dir)
    if output_dir:
        follow(
            *[table.stream() for table in tables], target=target, every=every
        ).awaitTermination()
    else:
        replay(
            partial(follow, target=target),
            [table.read() for table in tables],
            rehearsal,
        )
    return target
