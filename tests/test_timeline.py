"""Check the time-bucketed operators against naive per-subscriber reference implementations."""

import random
from datetime import datetime, timedelta

import pytest

from airtally.operators.timeline import merge_sessions, asof_join, with_previous_event
from tests.support import frame, collect_sorted_rows

SCHEMA = "event_id BIGINT, msisdn STRING, event_ts TIMESTAMP_NTZ"
BUCKET_WIDTHS = [timedelta(seconds=1), timedelta(hours=1), timedelta(days=400)]


def generate_random_events(seed, count):
    """Generate events on a ten-minute grid around the Unix epoch, some a microsecond off, skewed toward one MSISDN."""
    rng = random.Random(seed)

    def random_timestamp():
        offset = timedelta(
            minutes=10 * rng.randrange(150), microseconds=rng.choice([0, 0, 1])
        )
        return datetime(1969, 12, 31, 12) + offset

    msisdns = ["busy", "busy", "busy", "quiet", f"only in {seed}", None]
    return [
        (event_id, rng.choice(msisdns), random_timestamp())
        for event_id in rng.sample(range(1000), count)
    ]


@pytest.mark.parametrize("slot", BUCKET_WIDTHS)
@pytest.mark.parametrize("direction, sign", [("forward", 1), ("backward", -1)])
def test_asof_join_matches_nearest_event(spark, direction, sign, slot):
    left_rows = generate_random_events(1, 200)
    right_rows = generate_random_events(2, 60)
    tolerance = timedelta(minutes=130)
    expected = []
    for event_id, msisdn, event_ts in sorted(left_rows):
        candidates = [
            ((other[2] - event_ts) * sign, other[0] * sign)
            for other in right_rows
            if other[1] == msisdn
        ]
        candidates = [
            candidate
            for candidate in candidates
            if timedelta(0) <= candidate[0] <= tolerance
        ]
        expected.append((event_id, min(candidates)[1] * sign if candidates else None))
    left_df = frame(spark, SCHEMA, left_rows)
    right_df = frame(spark, SCHEMA, right_rows)
    joined_df = asof_join(left_df, right_df, ["msisdn"], direction, tolerance, slot)
    assert (
        collect_sorted_rows(joined_df.selectExpr("event_id", "match.event_id AS match"))
        == expected
    )


@pytest.mark.parametrize("slot", BUCKET_WIDTHS)
def test_with_previous_event(spark, slot):
    events = generate_random_events(3, 300)
    last_id_by_msisdn = {}
    expected = []
    for event_id, msisdn, _ in sorted(events, key=lambda event: (event[2], event[0])):
        expected.append((event_id, last_id_by_msisdn.get(msisdn)))
        last_id_by_msisdn[msisdn] = event_id
    result_df = with_previous_event(frame(spark, SCHEMA, events), ["msisdn"], slot)
    assert collect_sorted_rows(
        result_df.selectExpr("event_id", "previous.event_id AS previous")
    ) == sorted(expected)


def test_incremental_session_merge_matches_single_pass(spark):
    events = generate_random_events(4, 250)
    gap = timedelta(minutes=10)
    sessions_by_msisdn = {}
    for _, msisdn, event_ts in sorted(events, key=lambda event: event[2]):
        sessions = sessions_by_msisdn.setdefault(msisdn, [])
        if not sessions or event_ts - sessions[-1][-1] > gap:
            sessions.append([])
        sessions[-1].append(event_ts)
    expected = {
        (msisdn, times[0], times[-1], len(times))
        for msisdn, sessions in sessions_by_msisdn.items()
        for times in sessions
    }

    def to_intervals(rows):
        return frame(spark, SCHEMA, rows).selectExpr(
            "msisdn", "event_ts AS first_ts", "event_ts AS last_ts", "1L AS n"
        )

    def merge(df):
        return merge_sessions(df, ["msisdn"], gap, ["n"])

    assert set(collect_sorted_rows(merge(to_intervals(events)))) == expected
    assert (
        set(
            collect_sorted_rows(
                merge(
                    merge(to_intervals(events[:170])).union(to_intervals(events[170:]))
                )
            )
        )
        == expected
    )
