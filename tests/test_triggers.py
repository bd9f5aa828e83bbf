"""Tests for how much data each micro-batch of the low-balance stream shuffles."""

import re
from datetime import datetime

import pytest

from airtally.sources import catalog
from airtally.sources.keyed_table import KeyedTable
from airtally.streaming import triggers
from tests.support import frame, collect_sorted_rows
from tests.test_streams import LandingZone


@pytest.mark.parametrize(("words", "most_rows"), [(1_000_000, 4), (1, 600)])
def test_late_alert_does_not_select_all_subsequent_topups(spark, words, most_rows):
    topups_df = spark.range(6000).selectExpr(
        "string(id % 100) AS msisdn",
        "timestampadd(DAY, id DIV 100, TIMESTAMP_NTZ '2024-03-01 10:00') AS event_ts",
    )
    alerts_df = frame(
        spark,
        "msisdn STRING, alert_ts TIMESTAMP_NTZ, deadline TIMESTAMP_NTZ",
        "7 2024-03-01T10:00 2024-03-02T10:00\n8 2024-04-29T10:00 2024-04-30T10:00",
    )
    candidates = set(
        collect_sorted_rows(
            triggers._filter_candidate_topups(topups_df, alerts_df, words)
        )
    )
    assert {
        ("7", datetime(2024, 3, 1, 10)),
        ("7", datetime(2024, 3, 2, 10)),
        ("8", datetime(2024, 4, 29, 10)),
    } <= candidates
    assert len(candidates) <= most_rows


def test_batch_shuffles_topups_once_to_raise_and_retract_triggers(
    source, target, monkeypatch, capsys
):
    alerts = LandingZone(source, catalog.LOW_BALANCE)
    topups = LandingZone(source, catalog.TOPUPS)
    original_upsert = KeyedTable.upsert

    def explain_and_upsert(table, changes, version):
        changes.explain()
        original_upsert(table, changes, version)

    monkeypatch.setattr(KeyedTable, "upsert", explain_and_upsert)
    for day, alert_msisdns, topup_msisdn in ((2, "AB", "C"), (3, "CD", "A")):
        alerts.drop(
            "\n".join(
                f"{ord(msisdn)} 1 {msisdn} - 0 2024-04-01T10:00 2024-04-0{day}"
                for msisdn in alert_msisdns
            )
        )
        topups.drop(f"{day} 1 {topup_msisdn} - 5 2024-04-02T09:00 2024-04-0{day}")
        triggers.follow_unanswered_alerts(
            alerts.stream, topups.stream, target
        ).awaitTermination()
        assert (
            len(
                re.findall(
                    r"Exchange hashpartitioning\(msisdn#\d+, _groupingexp",
                    capsys.readouterr().out,
                )
            )
            == 1
        )
    assert collect_sorted_rows(
        triggers.get_due_triggers(target, datetime(2024, 5, 1)), "msisdn"
    ) == [("B",), ("D",)]
