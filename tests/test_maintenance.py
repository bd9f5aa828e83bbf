from datetime import date

import pytest

from airtally.plans import maintenance
from airtally.sources import catalog
from airtally.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    assert_same_rows,
    frame,
    collect_sorted_rows,
    write_input,
)


def test_repair_splits_rows_into_kept_and_removed_and_is_idempotent(
    spark, source, target, tmp_path
):
    for spec in catalog.EVENT_TABLES:
        write_input(source.root, spec, "")
    original = "1 1 A 2024-04-01 5 - 2024-04-02"
    amended = "1 1 A 2024-04-01 6 - 2024-04-03"
    write_input(
        source.root,
        catalog.TOPUPS,
        "\n".join([original, original, amended, amended, "2 - - - - - 2024-04-03"]),
    )

    report = maintenance.repair_event_history(source, target)
    assert_rows(report, "topups 2024-04-02 2 1 1 0 5\ntopups 2024-04-03 3 1 2 2 12")
    removed_df = target.read(catalog.REMOVED_EVENTS).selectExpr(
        "*", "explode(sequence(1, copies))"
    )
    assert_same_rows(
        target.read(catalog.TOPUPS).union(catalog.TOPUPS.conform(removed_df)),
        source.read(catalog.TOPUPS),
    )
    second_report = maintenance.repair_event_history(
        target, Warehouse(spark, str(tmp_path / "again"))
    )
    assert collect_sorted_rows(second_report, "rows_kept", "rows_removed") == [
        (1, 0),
        (1, 0),
    ]


def test_repair_raises_when_target_is_source(spark, source):
    with pytest.raises(ValueError, match="own input"):
        maintenance.repair_event_history(
            source, Warehouse(spark, f"file://{source.root}/")
        )


def test_subscriber_master_is_independent_of_upsert_order(spark, tmp_path):
    snapshots = [
        frame(spark, catalog.SNAPSHOTS.schema, rows)
        for rows in (
            "- A OLD 9 true 2024-05-01\n1 B MASS 1 true 2024-05-01",
            "- A LOW 5 false 2024-05-02\n- A - - true 2024-05-02\n1 - MASS 1 true 2024-05-02",
        )
    ]
    for name, (first_df, second_df) in {
        "in order": snapshots,
        "reversed": snapshots[::-1],
    }.items():
        target = Warehouse(spark, str(tmp_path / name))
        maintenance.initialize_master(first_df, target)
        maintenance.upsert_master(second_df, target)
        maintenance.initialize_master(first_df, target)
        maintenance.upsert_master(first_df, target)
        master_df = target.keyed_table(catalog.SUBSCRIBER_MASTER).read()
        assert_rows(
            master_df,
            "- A 2024-05-01 2024-05-02 - - true\n1 B 2024-05-01 2024-05-01 MASS 1 true",
        )


def test_staging_refresh_overwrites_only_days_in_refresh_window(spark, target):
    topups = frame(
        spark,
        catalog.TOPUPS.schema,
        """
        1 1 A 2024-02-29 1  - 2024-03-01
        2 1 A 2024-02-29 2  - 2024-04-10
        3 1 A 2024-03-01 4  - 2024-04-10
        4 1 A 2024-04-14 8  - 2024-04-15
        5 1 A 2024-04-14 16 - 2024-04-16
        """,
    )
    table = target.table(catalog.ACCUMULATED_STAGING)
    maintenance.initialize_accumulated_staging(topups, target, date(2024, 4, 7))
    february_files = table.read_slices(["202402"]).inputFiles()
    for _ in range(2):
        maintenance.refresh_accumulated_staging(topups, target, date(2024, 4, 14))
        assert_rows(
            table.read("day_key", "monto"), "2024-02-29 1\n2024-03-01 4\n2024-04-14 8"
        )
    maintenance.refresh_accumulated_staging(topups, target, date(2024, 4, 7))
    assert_rows(table.read("day_key", "monto"), "2024-02-29 1\n2024-04-14 8")
    assert table.read_slices(["202402"]).inputFiles() == february_files


def test_restatement_after_midweek_run_is_correct_and_idempotent(spark, target):
    topups = frame(
        spark,
        catalog.TOPUPS.schema,
        """
        1 1 A 2024-04-14 1 - 2024-04-15
        1 1 A 2024-04-14 1 - 2024-04-20
        2 1 A 2024-04-08 2 - 2024-04-16
        3 - B 2024-04-08 4 - 2024-04-30
        4 1 C 2024-04-08 3 - 2024-04-09
        5 1 C 2024-04-12 5 - 2024-04-13
        """,
    )
    assert maintenance.restate_late_weeks(
        topups.filter("load_date <= '2024-04-10'"), target
    ).isEmpty()
    for _ in range(2):
        corrections_df = maintenance.restate_late_weeks(topups, target)
        assert_rows(
            corrections_df,
            "1 2024-04-14 A 1 1 2 3 2024-04-16\n- 2024-04-14 B 0 0 1 4 2024-04-30",
        )
        totals_df = target.keyed_table(catalog.WEEKLY_TOTALS).read()
        assert_rows(
            totals_df, "1 2024-04-14 A 2 3\n- 2024-04-14 B 1 4\n1 2024-04-14 C 2 8"
        )
