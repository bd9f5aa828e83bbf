"""Micro-batch tests for the streams: late events, arrival order, and failures between a batch's write and commit."""

import threading
from datetime import date, datetime
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airtally.periods import Period
from airtally.queries import sql, streams
from airtally.queries.registry import discover_queries
from airtally.runtime import run_concurrently
from airtally.sources import catalog
from airtally.sources.inbox import stream_deliveries
from airtally.streaming import aggregates, ingest, recharges, runner, triggers
from tests.support import (
    make_arrow_table,
    assert_rows,
    assert_same_rows,
    fail,
    frame,
    collect_sorted_rows,
    run_sql,
)

STREAMS = discover_queries(streams)


class LandingZone:
    """A directory that tests write Parquet files to, with a streaming DataFrame that reads it."""

    def __init__(self, warehouse, spec):
        table = warehouse.table(spec)
        self.folder = Path(table.path)
        self.spec = spec
        self.numbers = count()
        self.folder.mkdir(parents=True)
        self.stream = table.stream()

    def drop(self, rows):
        pq.write_table(
            make_arrow_table(self.spec.schema, rows),
            self.folder / f"{next(self.numbers)}.parquet",
        )


@pytest.fixture
def landing(source):
    return partial(LandingZone, source)


@pytest.fixture(scope="module")
def interrupted_runs(spark, awkward_dir):
    """Fail and restart each stream right after its second batch is written; return its result and written batch IDs."""
    thread_state = threading.local()

    def start_and_restart(stream_df, write_batch, *args):
        written_batch_ids = thread_state.written

        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            written_batch_ids.append(batch_id)
            if written_batch_ids == [0, 1]:
                fail()

        try:
            query = runner.start(stream_df, write_then_fail, *args)
            query.awaitTermination()
        except StreamingQueryException:
            query = runner.start(stream_df, write_then_fail, *args)
        return query

    def run_stream(name):
        thread_state.written = []
        return name, (STREAMS[name](spark, awkward_dir), thread_state.written)

    with pytest.MonkeyPatch.context() as patch:
        for module in (aggregates, ingest, recharges, triggers):
            patch.setattr(module, "start", start_and_restart)
        return dict(
            run_concurrently(spark, *[partial(run_stream, name) for name in STREAMS])
        )


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_after_failure_is_idempotent(interrupted_runs, awkward_dir, name):
    result_df, written_batch_ids = interrupted_runs[name]
    assert written_batch_ids == [0, 1, 1, 2]
    assert_same_rows(result_df, run_sql(awkward_dir, sql.get_statement(name)))


def test_late_snapshot_does_not_overwrite_newer_status(landing, target):
    snapshots = landing(catalog.SNAPSHOTS)
    for rows, expected_status in (
        ("- A - - - 2024-04-14", "- A 2024-04-14 false -"),
        ("- A - - true 2024-04-07", "- A 2024-04-14 false 2024-04-07"),
        ("- A - - true 2024-04-14", "- A 2024-04-14 true 2024-04-14"),
    ):
        snapshots.drop(rows)
        aggregates.follow_status(snapshots.stream, target).awaitTermination()
        assert_rows(target.keyed_table(aggregates.LIVE_STATUS).read(), expected_status)


def test_late_topups_update_and_retract_lapse_alerts(landing, target):
    topups = landing(catalog.TOPUPS)
    observation_period = Period(date(2023, 1, 1), date(2024, 3, 31))
    for event_id, (day, expected_alerts) in enumerate(
        [
            ("2024-01-01", "A 2024-01-01 2024-01-29 -"),
            ("2024-03-10", "A 2024-01-01 2024-01-29 2024-03-10"),
            ("2024-01-29", "A 2024-01-29 2024-02-26 2024-03-10"),
            ("2024-02-20", ""),
            ("2023-12-03", "A 2023-12-03 2023-12-31 2024-01-01"),
        ],
        start=1,
    ):
        topups.drop(f"{event_id} 1 A {day} 5 - 2024-04-0{event_id}")
        recharges.follow_lapses(
            topups.stream, target, observation_period
        ).awaitTermination()
        assert_rows(
            recharges.lapse_alerts(target, observation_period.last), expected_alerts
        )


def test_late_topup_merges_two_bursts(landing, target):
    topups = landing(catalog.TOPUPS)
    for day, minutes, expected in (
        (2, (0, 5, 10, 30, 31, 32), [(0, 10, 3), (30, 32, 3)]),
        (9, (20, 5), [(0, 32, 7)]),
    ):
        topups.drop(
            "\n".join(
                f"{minute} 1 A - 5 2024-04-01T10:{minute:02} 2024-04-0{day}"
                for minute in minutes
            )
        )
        recharges.follow_bursts(topups.stream, target).awaitTermination()
        bursts = collect_sorted_rows(
            target.keyed_table(recharges.BURSTS).read(),
            "first_ts",
            "last_ts",
            "recharges",
        )
        assert [
            (first_ts.minute, last_ts.minute, size)
            for first_ts, last_ts, size in bursts
        ] == expected


def test_topup_resolves_alert_regardless_of_arrival_order(landing, target):
    alerts = landing(catalog.LOW_BALANCE)
    topups = landing(catalog.TOPUPS)

    def run_and_collect_due_triggers():
        triggers.follow_unanswered_alerts(
            alerts.stream, topups.stream, target
        ).awaitTermination()
        return collect_sorted_rows(
            triggers.get_due_triggers(target, datetime(2024, 4, 2, 10)), "msisdn"
        )

    topups.drop("1 1 early - 5 2024-04-01T10:00 2024-04-02")
    assert run_and_collect_due_triggers() == []
    msisdns = ("early", "late", "never")
    alerts.drop(
        "\n".join(
            f"{i} 1 {msisdn} - 0 2024-04-01T10:00 2024-04-03"
            for i, msisdn in enumerate(msisdns)
        )
    )
    assert run_and_collect_due_triggers() == [("late",), ("never",)]
    topups.drop(
        "2 1 late - 5 2024-04-02T10:00 2024-06-01\n3 1 never - 5 2024-04-02T10:00:01 2024-06-01"
    )
    assert run_and_collect_due_triggers() == [("never",)]
    assert triggers.get_due_triggers(target, datetime(2024, 4, 2, 9, 59)).isEmpty()


def test_running_ingest_picks_up_new_csv_files_and_quarantines_malformed_lines(
    spark, tmp_path, target
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = ingest.follow_feed_lines(
        stream_deliveries(spark, str(inbox)), target, every="100 milliseconds"
    )
    try:
        # The first day's line is intentionally malformed.
        for day, text in (
            ("2024-05-21", "7,1,A,,N/A,\n"),
            ("2024-05-22", "7,1,A,,5,\n7,1,A,,4,\n7,1,A,,6,\n"),
        ):
            (tmp_path / day).mkdir()
            (tmp_path / day / "topup.csv").write_text(text)
            (tmp_path / day).rename(inbox / f"load_date={day}")
            query.processAllAvailable()
    finally:
        query.stop()
    resumed_df = streams.stream_feed_ingest(
        spark, str(tmp_path), inbox=str(inbox), output_dir=target.root
    )
    assert_rows(resumed_df, "topup 7 1 A - 5 - - 2024-05-22")
    assert_rows(
        target.read(ingest.QUARANTINE), "topup.csv 2024-05-21 7,1,A,,N/A, amount 0"
    )


def test_stream_reads_table_written_by_daily_loads(spark, source, target):
    topups = source.table(catalog.TOPUPS)
    first_load = "1 1 A 2024-04-01 5 - 2024-04-02"
    second_load = "1 1 A 2024-04-01 9 - 2024-04-03\n2 1 A 2024-04-01 2 - 2024-04-03"
    for rows, day in ((first_load, 2), (second_load, 3), (first_load, 2)):
        topups.replace_slice(frame(spark, topups.spec.schema, rows), date(2024, 4, day))
        staging_df = streams.stream_recharge_staging(
            spark, source.root, output_dir=target.root
        )
    assert_rows(staging_df, "1 A 2024-04-07 1 2024-04-01 2 7")


def test_stream_processes_single_file_table_exactly_once(spark, awkward_dir, target):
    expected = run_sql(awkward_dir, sql.get_statement("stream_pack_features"))
    for _ in range(2):
        assert_same_rows(
            streams.stream_pack_features(spark, awkward_dir, output_dir=target.root),
            expected,
        )


@pytest.mark.parametrize(
    ("name", "spec", "row"),
    [
        (
            "stream_recharge_features",
            catalog.RECHARGE_STAGE,
            "1 A 2024-04-14 2 2024-04-09 1 5",
        ),
        (
            "stream_pack_features",
            catalog.PACK_STAGE,
            "1 A 2024-04-14 2024-04-09 DATA 1 5",
        ),
    ],
)
def test_overwritten_week_fails_feature_stream_before_double_counting(
    spark, source, target, name, spec, row
):
    week = date(2024, 4, 14)
    run_stream = partial(STREAMS[name], spark, source.root, output_dir=target.root)
    sink_spec = (
        aggregates.LIVE_PACK_FEATURES
        if spec is catalog.PACK_STAGE
        else aggregates.live_recharge_features(week)
    )
    source.table(spec).replace_slice(frame(spark, spec.schema, row), week)
    rows_before = collect_sorted_rows(run_stream())
    source.table(spec).replace_slice(frame(spark, spec.schema, row), week)
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="was replaced after it had been counted"
        ):
            run_stream()
    assert (
        len(rows_before) == 1
        and collect_sorted_rows(target.keyed_table(sink_spec).read()) == rows_before
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_recharge_staging",
        "stream_lapse_alerts",
        "stream_topup_bursts",
        "stream_unanswered_low_balance",
    ],
)
def test_small_batch_does_not_read_or_rewrite_unaffected_partitions(
    spark, landing, source, target, name
):
    topups = landing(catalog.TOPUPS)
    alerts = landing(catalog.LOW_BALANCE)

    def run_batch(event_id, msisdn, day):
        topups.drop(f"{event_id} 1 {msisdn} {day} 5 {day}T10:00 {day}")
        alerts.drop(f"{event_id} 1 {msisdn} {day} 0 {day}T11:00 {day}")
        STREAMS[name](spark, source.root, output_dir=target.root)
        return set(Path(target.root).glob("*.versions/part=*/*/*.parquet"))

    old_files = run_batch(1, "A", "2024-01-10")
    # Corrupt the existing files so that the next batch fails if it reads any of them.
    for file in old_files:
        file.write_bytes(b"not Parquet")
    new_files = run_batch(2, "B", "2024-04-10") - old_files
    assert old_files and new_files
    assert {file.parents[1] for file in old_files}.isdisjoint(
        file.parents[1] for file in new_files
    )


def test_burst_spanning_week_boundary_is_not_split(landing, target):
    topups = landing(catalog.TOPUPS)
    batches = (
        ["04-07T23:30", "04-07T23:38", "04-07T23:46"],
        ["04-08T00:04", "04-08T00:12"],
        ["04-07T23:55"],
    )
    for day, timestamps in enumerate(batches, start=10):
        topups.drop(
            "\n".join(
                f"{day}{i} 1 A - 5 2024-{ts} 2024-04-{day}"
                for i, ts in enumerate(timestamps)
            )
        )
        recharges.follow_bursts(topups.stream, target).awaitTermination()
    assert_rows(
        target.keyed_table(recharges.BURSTS).read(),
        "A 2024-04-07T23:30 2024-04-08T00:12 6 30",
    )
