"""Test the daily loads against CSV files on disk. All numbers and corrupted lines are synthetic."""

from datetime import date

import pytest

from airtally.functions.audit import AuditContext
from airtally.plans import event_loads, snapshot_loads, weekly
from airtally.queries import folders
from airtally.queries.weekly import files_to_features_job
from airtally.runtime import StepFailed
from airtally.scopes import BY_MARKET, SINGLE_MARKET
from airtally.sources import catalog, files
from airtally.sources.feeds import ADJUSTMENT_FEED, SNAPSHOT_LAYOUT
from tests.support import assert_rows, fail, collect_sorted_rows, write_input

AUDIT_CONTEXT = AuditContext(run_id="run-1")
MAY_21, MAY_22, MAY_23, MAY_24 = (date(2024, 5, day) for day in (21, 22, 23, 24))
AUDIT_COUNTS = (
    "file_name",
    "skipped_lines",
    "data_lines",
    "malformed_lines",
    "rejected_lines",
    "loaded_rows",
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "in box"


def write_feed_file(path, *lines, line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())


def make_event_line(event_id, amount="5"):
    return f"{event_id},1,555,2024-05-20,{amount},2024-05-20 10:00:00"


def get_loaded_ids(target):
    return collect_sorted_rows(
        event_loads.read_loaded_events(target, [MAY_21, MAY_22, MAY_23]),
        "feed",
        "load_date",
        "event_id",
    )


def test_snapshot_load_accounts_for_every_line_and_is_idempotent(inbox, target):
    header = SNAPSHOT_LAYOUT.header
    lines = [
        "\ufeff" + header,
        "1,007,BÁSICO,1.50,true",
        "",
        header,
        ",8,,,",
        ",8,,,",
        "1,9,MASS,N/A,true",
    ]
    write_feed_file(inbox / "prepaid_20240522.csv", *lines, line_end="\r\n")
    write_feed_file(inbox / "prepaid_20240522.csv.tmp", "1,666,MASS,1,true")
    for _ in range(2):
        assert snapshot_loads.run_daily_load(
            str(inbox), target, MAY_24, AUDIT_CONTEXT
        ).loaded == ("prepaid_20240522.csv",)
    assert_rows(
        target.read(catalog.SNAPSHOTS).drop("snapshot_date"),
        "1 007 BÁSICO 1.5 true\n- 8 - - -\n- 8 - - -",
    )
    single_market_df = target.for_scope(SINGLE_MARKET).read(catalog.SNAPSHOTS)
    assert collect_sorted_rows(single_market_df) == collect_sorted_rows(
        target.read(catalog.SNAPSHOTS).drop("lnofbsn_id")
    )
    assert_rows(
        target.read(catalog.SNAPSHOT_QUARANTINE),
        "prepaid_20240522.csv 2024-05-22 1,9,MASS,N/A,true balance",
    )
    assert_rows(
        target.read(catalog.LOAD_AUDIT, *AUDIT_COUNTS), "prepaid_20240522.csv 3 4 1 1 3"
    )


def test_staging_drops_only_previous_day_and_corrected_file_overwrites_its_partition(
    inbox, target
):
    for day in ("0317", "0521", "0522"):
        write_feed_file(
            inbox / f"prepaid_2024{day}.csv", "1,1,MASS,1,true", "2,2,MASS,1,true"
        )
    assert snapshot_loads.run_backfill(str(inbox), target, AUDIT_CONTEXT) == [
        date(2024, 3, 17),
        MAY_21,
        MAY_22,
    ]
    write_feed_file(inbox / "prepaid_20240522.csv", "1,3,MASS,1,true")
    snapshot_loads.run_daily_load(str(inbox), target, MAY_23, AUDIT_CONTEXT, lag_days=1)
    assert_rows(
        target.read(catalog.STAGED_SNAPSHOTS, "snapshot_date").distinct(),
        "2024-03-17\n2024-05-22",
    )
    assert_rows(
        target.read(catalog.SNAPSHOTS, "snapshot_date", "msisdn"),
        "2024-03-17 1\n2024-03-17 2\n2024-05-21 1\n2024-05-21 2\n2024-05-22 3",
    )


def test_missing_snapshot_is_reported_and_loads_nothing(inbox, target, caplog):
    write_feed_file(inbox / "prepaid_20240521.csv", "1,1,MASS,1,true")
    report = snapshot_loads.run_daily_load(str(inbox), target, MAY_24, AUDIT_CONTEXT)
    assert "prepaid_20240522.csv is missing" in caplog.text
    assert (
        not target.table(catalog.SNAPSHOTS).exists()
        and not target.table(catalog.LOAD_AUDIT).exists()
    )
    with pytest.raises(FileNotFoundError, match="prepaid_20240522.csv"):
        report.require_all()


def test_snapshot_is_audited_only_after_both_loads_succeed(inbox, target, monkeypatch):
    write_feed_file(inbox / "prepaid_20240522.csv", "1,1,MASS,1,true")
    with monkeypatch.context() as patch, pytest.raises(StepFailed, match="load"):
        patch.setattr(snapshot_loads, "load_market_snapshot", fail)
        snapshot_loads.run_daily_load(str(inbox), target, MAY_24, AUDIT_CONTEXT)
    assert not target.table(catalog.LOAD_AUDIT).exists()
    snapshot_loads.run_daily_load(str(inbox), target, MAY_24, AUDIT_CONTEXT)
    tables = [target.read(catalog.LOAD_AUDIT), target.read(catalog.SNAPSHOTS)]
    tables.append(target.for_scope(SINGLE_MARKET).read(catalog.SNAPSHOTS))
    assert [table.count() for table in tables] == [1, 1, 1]


def test_empty_files_and_missing_feed_files_are_audited(inbox, target):
    write_feed_file(inbox / "prepaid_20240522.csv")
    write_feed_file(inbox / "topup.csv")
    snapshot_loads.run_daily_load(str(inbox), target, MAY_24, AUDIT_CONTEXT)
    event_loads.run_daily_load(str(inbox), target, MAY_24, AUDIT_CONTEXT)
    file_names = (
        "prepaid_20240522.csv",
        "topup.csv",
        "adjustment.csv",
        "low_balance.csv",
    )
    assert_rows(
        target.read(catalog.LOAD_AUDIT, *AUDIT_COUNTS),
        "\n".join(f"{name} 0 0 0 0 0" for name in file_names),
    )


def test_empty_delivery_and_file_found_on_retry_are_both_audited(inbox, target):
    event_loads.run_daily_load(str(inbox), target, MAY_21, AUDIT_CONTEXT)
    write_feed_file(inbox / "topup.csv", make_event_line(1))
    event_loads.run_daily_load(str(inbox), target, MAY_21, AUDIT_CONTEXT)
    audit_df = target.read(catalog.LOAD_AUDIT, "file_name", "loaded_rows")
    assert_rows(
        audit_df, "topup.csv 0\nadjustment.csv 0\nlow_balance.csv 0\ntopup.csv 1"
    )


def test_carriage_return_inside_field_is_preserved(inbox, target):
    write_feed_file(
        inbox / "prepaid_20240522.csv", "1,7,MA\rSS,1,true", line_end="\r\n"
    )
    write_feed_file(inbox / "adjustment.csv", make_event_line(1) + ',"two\rlines"')
    snapshot_loads.run_daily_load(str(inbox), target, MAY_24, AUDIT_CONTEXT)
    event_loads.run_daily_load(str(inbox), target, MAY_24, AUDIT_CONTEXT)
    assert collect_sorted_rows(
        target.read(catalog.SNAPSHOTS, "segment", "is_active")
    ) == [("MA\rSS", True)]
    assert collect_sorted_rows(target.read(catalog.ADJUSTMENTS, "reason")) == [
        ("two\rlines",)
    ]


def test_restores_only_files_for_requested_dates(spark, awkward_dir):
    def list_visible_entries(directory):
        return [
            name for name in files.children(spark, directory) if name[0] not in "._"
        ]

    assert list_visible_entries(
        folders.restore_archived_snapshots(spark, awkward_dir, MAY_22)
    ) == ["prepaid_20240522.csv"]
    deliveries_dir = folders.restore_archived_deliveries(
        spark, awkward_dir, MAY_21, MAY_23
    )
    assert list_visible_entries(deliveries_dir) == [
        "load_date=2024-05-21",
        "load_date=2024-05-23",
    ]


def test_event_load_is_idempotent_and_stale_file_adds_no_events(inbox, target):
    write_feed_file(
        inbox / "topup.csv",
        make_event_line(1),
        make_event_line(1),
        make_event_line(2),
        make_event_line(""),
        make_event_line(3, "N/A"),
    )
    write_feed_file(inbox / "low_balance.csv", make_event_line(1))
    for load_date in (MAY_21, MAY_21, MAY_22):
        assert event_loads.run_daily_load(
            str(inbox), target, load_date, AUDIT_CONTEXT
        ).missing == ("adjustment.csv",)
    assert get_loaded_ids(target) == [
        ("low_balance", MAY_21, 1),
        *[("topup", MAY_21, event_id) for event_id in (1, 1, 2)],
    ]
    assert_rows(
        target.read(catalog.LOAD_AUDIT, "load_date", *AUDIT_COUNTS).filter(
            "file_name = 'topup.csv'"
        ),
        "2024-05-21 topup.csv 0 5 1 2 3\n2024-05-22 topup.csv 0 5 1 2 0",
    )
    quarantined_df = target.table(catalog.EVENT_QUARANTINE).read_slices(
        ["2024-05-21_topup.csv"]
    )
    assert collect_sorted_rows(quarantined_df, "cause", "line_text") == [
        ("amount", make_event_line(3, "N/A")),
        ("event_id", make_event_line("")),
    ]


def test_late_arriving_file_does_not_overwrite_other_feeds(inbox, target):
    write_feed_file(inbox / "morning" / "topup.csv", make_event_line(1), "cut off")
    write_feed_file(
        inbox / "evening" / "low_balance.csv", make_event_line(1), "cut off too"
    )
    for subdir in ("morning", "evening"):
        event_loads.run_daily_load(str(inbox / subdir), target, MAY_21, AUDIT_CONTEXT)
    assert get_loaded_ids(target) == [("low_balance", MAY_21, 1), ("topup", MAY_21, 1)]
    assert collect_sorted_rows(target.read(catalog.EVENT_QUARANTINE), "line_text") == [
        ("cut off",),
        ("cut off too",),
    ]


def test_restart_after_failure_between_feeds_does_not_lose_or_duplicate_events(
    inbox, target, monkeypatch
):
    write_feed_file(inbox / "topup.csv", make_event_line(1))
    write_feed_file(inbox / "adjustment.csv", make_event_line(1) + ",GOODWILL")
    original_load_feed = event_loads.load_feed

    def fail_on_adjustment_feed(staged_df, warehouse, feed, *args):
        return (
            fail()
            if feed is ADJUSTMENT_FEED
            else original_load_feed(staged_df, warehouse, feed, *args)
        )

    with monkeypatch.context() as patch, pytest.raises(StepFailed):
        patch.setattr(event_loads, "load_feed", fail_on_adjustment_feed)
        event_loads.run_daily_load(str(inbox), target, MAY_21, AUDIT_CONTEXT)
    assert (
        get_loaded_ids(target) == [("topup", MAY_21, 1)]
        and not target.table(catalog.LOAD_AUDIT).exists()
    )
    event_loads.run_daily_load(str(inbox), target, MAY_21, AUDIT_CONTEXT)
    assert get_loaded_ids(target) == [("adjustment", MAY_21, 1), ("topup", MAY_21, 1)]


def test_catch_up_loads_each_event_from_its_first_valid_delivery(inbox, target):
    deliveries = {
        MAY_21: [make_event_line(1), make_event_line(2, "N/A")],
        MAY_22: [make_event_line(1), make_event_line(2)],
        MAY_23: [make_event_line(2), make_event_line(3)],
    }
    for day, lines in deliveries.items():
        write_feed_file(inbox / f"load_date={day}" / "topup.csv", *lines)
    write_feed_file(inbox / "load_date=2024-05-32" / "topup.csv", make_event_line(4))
    for _ in range(2):
        assert event_loads.run_catch_up(str(inbox), target, AUDIT_CONTEXT) == list(
            deliveries
        )
        assert get_loaded_ids(target) == [
            ("topup", MAY_21, 1),
            ("topup", MAY_22, 2),
            ("topup", MAY_23, 3),
        ]


def test_weekly_job_runs_on_daily_load_output(inbox, target):
    write_feed_file(
        inbox / "prepaid_20240522.csv", "1,555,MASS,1,true", ",556,MASS,1,true"
    )
    write_feed_file(inbox / "topup.csv", make_event_line(1), make_event_line(2, "2.50"))
    write_input(target.root, catalog.PACK_PURCHASES, "")
    snapshot_loads.run_daily_load(str(inbox), target, MAY_24, AUDIT_CONTEXT)
    event_loads.run_daily_load(
        str(inbox), target, MAY_21, AUDIT_CONTEXT, earlier=target
    )
    market_warehouse = target.for_scope(BY_MARKET)
    cutoff = date(2024, 5, 26)
    weekly.run_weeks(target, market_warehouse, [cutoff])
    overview_df = weekly.read_week_overview(market_warehouse, cutoff).select(
        "lnofbsn_id", "msisdn", "in_population", "monto_lu"
    )
    assert_rows(overview_df, "1 555 true 7.5\n- 556 true -")


def test_files_to_features_includes_existing_rows_and_requires_both_loads(
    spark, inbox, source, target, monkeypatch
):
    for spec in catalog.EVENT_TABLES:
        write_input(source.root, spec, "")
    write_input(
        source.root,
        catalog.TOPUPS,
        "1 1 555 2024-05-20 1 - 2024-05-20\n9 1 555 2024-05-20 900 - 2024-05-21",
    )
    write_input(
        source.root,
        catalog.SNAPSHOTS,
        "1 old - - true 2024-05-19\n1 replaced - - true 2024-05-22",
    )
    write_feed_file(inbox / "prepaid_20240522.csv", "1,555,MASS,1,true")
    write_feed_file(
        inbox / "load_date=2024-05-21" / "topup.csv",
        make_event_line(1, "70"),
        make_event_line(2, "20"),
        make_event_line(2, "30"),
        make_event_line(2, ""),
    )
    path_kwargs = {
        "snapshot_inbox": str(inbox),
        "event_inbox": str(inbox),
        "output_dir": target.root,
    }
    market_warehouse = target.for_scope(BY_MARKET)

    with monkeypatch.context() as patch, pytest.raises(StepFailed, match="events"):
        patch.setattr(event_loads, "load_feed", fail)
        files_to_features_job(
            spark, source.root, cutoffs=[date(2024, 5, 26)], **path_kwargs
        )
    assert not market_warehouse.table(catalog.CALENDAR).exists()
    for _ in range(2):
        weekly_df = files_to_features_job(
            spark, source.root, cutoffs=[date(2024, 5, 26)], **path_kwargs
        )
        assert_rows(
            weekly_df.select("msisdn", "in_population", "cantidad", "monto"),
            "555 true 2 31\nold true - -",
        )
    assert_rows(market_warehouse.read(catalog.TOKENS), "ABTSEM 20240526")
