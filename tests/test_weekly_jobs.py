"""Tests for the output tables of the weekly and monthly jobs after a run, a rerun, a failure and a restart."""

from datetime import date

import pytest

from airtally.plans import control, monthly, weekly
from airtally.queries import weekly as queries
from airtally.runtime import StepFailed
from airtally.scopes import BY_MARKET, SINGLE_MARKET
from airtally.sources import catalog
from tests.support import assert_rows, fail, collect_sorted_rows, write_input

EARLIER = date(2024, 4, 7)
CUTOFF = date(2024, 4, 14)
WEEKLY_TABLES = (catalog.POPULATION, catalog.RECHARGE_FEATURES, catalog.PACK_FEATURES)
INPUT_ROWS = {
    catalog.SNAPSHOTS: "1 A MASS 1 true 2024-03-17\n1 A MASS 1 true 2024-04-07\n2 B MASS 1 true 2024-04-14",
    catalog.TOPUPS: "1 1 A 2024-04-02 5 - 2024-04-03\n2 1 A 2024-04-09 7 - 2024-04-10",
    catalog.PACK_PURCHASES: "1 1 A 2024-04-02 data 2 - 2024-04-03\n2 1 C 2024-04-09 VOICE 3 - 2024-04-10",
}


@pytest.fixture
def loaded(source):
    for spec, rows in INPUT_ROWS.items():
        write_input(source.root, spec, rows)
    return source


@pytest.fixture
def markets(target):
    return target.for_scope(BY_MARKET)


def read_output_tables(warehouse):
    return [
        collect_sorted_rows(warehouse.read(spec))
        for spec in (*WEEKLY_TABLES, catalog.CALENDAR, catalog.TOKENS)
    ]


def test_non_sunday_cutoff_is_rejected_before_any_write(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="must be a Sunday"):
        queries.weekly_job(
            spark, awkward_dir, cutoff=date(2024, 4, 15), output_dir=str(tmp_path)
        )
    assert not any(tmp_path.iterdir())


def test_sunday_run_builds_previous_week_and_rerun_is_idempotent(spark, loaded, target):
    warehouse = target.for_scope(SINGLE_MARKET)
    queries.weekly_job(spark, loaded.root, run_date=CUTOFF, output_dir=target.root)
    first_run_output = read_output_tables(warehouse)
    queries.weekly_job(spark, loaded.root, cutoff=EARLIER, output_dir=target.root)
    assert read_output_tables(warehouse) == first_run_output
    assert_rows(warehouse.read(catalog.TOKENS), "ABTSEM 20240407")


def test_rerun_with_empty_input_clears_only_its_own_week(loaded, markets):
    weekly.run_weeks(loaded, markets, [EARLIER, CUTOFF])
    assert_rows(
        weekly.compute_control_totals(markets, [CUTOFF]),
        "2024-04-14 2 1 1  1 7  1 3  1",
    )
    for spec in INPUT_ROWS:
        write_input(loaded.root, spec, "")
    weekly.run_weeks(loaded, markets, [CUTOFF])
    assert_rows(
        weekly.compute_control_totals(markets, [EARLIER, CUTOFF]),
        "2024-04-07 1 1 1  1 5  1 2  1\n2024-04-14 0 0 0  0 0  0 0  1",
    )


def test_failed_week_has_no_token_and_catch_up_reruns_only_that_week(
    loaded, markets, monkeypatch
):
    weekly.run_weeks(loaded, markets, [EARLIER])
    finished_files = [
        markets.table(spec).read_slices([EARLIER]).inputFiles()
        for spec in WEEKLY_TABLES
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StepFailed, match="pack features"
    ):
        patch.setattr(weekly, "refresh_pack_features", fail)
        weekly.run_weeks(loaded, markets, [CUTOFF])
    assert not control.has_token(markets, "ABTSEM", CUTOFF)

    assert weekly.run_unfinished_weeks(loaded, markets) == [CUTOFF]
    assert_rows(
        weekly.compute_control_totals(markets, [CUTOFF]),
        "2024-04-14 2 1 1  1 7  1 3  1",
    )
    assert [
        markets.table(spec).read_slices([EARLIER]).inputFiles()
        for spec in WEEKLY_TABLES
    ] == finished_files
    assert weekly.run_unfinished_weeks(loaded, markets) == []


def test_failed_rerun_leaves_no_token_even_if_source_has_one(
    spark, loaded, target, monkeypatch
):
    write_input(
        loaded.root,
        catalog.TOKENS,
        "ABTSEM 20240414\nABTSEM 20240414\nABTSEM 20240407\nABTSEM -\nX 20240414",
    )
    warehouse = target.for_scope(SINGLE_MARKET)
    other_tokens = "ABTSEM 20240407\nABTSEM -\nX 20240414"
    with monkeypatch.context() as patch, pytest.raises(
        StepFailed, match="pack features"
    ):
        patch.setattr(weekly, "refresh_pack_features", fail)
        queries.weekly_job(spark, loaded.root, cutoff=CUTOFF, output_dir=target.root)
    assert_rows(warehouse.read(catalog.TOKENS), other_tokens)

    control_totals_df = queries.weekly_catch_up(
        spark, loaded.root, single_market=True, output_dir=target.root
    )
    assert_rows(control_totals_df, "2024-04-14 2 1 1  1 7  1 3  1")
    assert_rows(warehouse.read(catalog.TOKENS), f"{other_tokens}\nABTSEM 20240414")


def test_month_rollover_affects_only_later_single_market_weeks(
    spark, loaded, target, markets
):
    write_input(loaded.root, catalog.TOKENS, "ABTMEN 20240430")
    for _ in range(2):
        queries.month_turn_job(
            spark, loaded.root, run_date=date(2024, 6, 3), output_dir=target.root
        )
    calendar_df = queries.week_calendar_refresh(
        spark, loaded.root, cutoff=date(2024, 6, 9), output_dir=target.root
    )
    assert_rows(
        calendar_df,
        "2024-05-27 2024-06-02 2024-05-31 VA\n2024-06-03 2024-06-09 2024-05-31 VA",
    )
    assert_rows(
        target.for_scope(SINGLE_MARKET).read(catalog.TOKENS),
        "ABTMEN 20240430\nABTMEN 20240531",
    )
    assert not markets.table(catalog.TOKENS).exists()


def test_chain_stops_at_failed_step_and_completes_on_restart(
    loaded, markets, monkeypatch
):
    for step_name, function_name in (
        ("week", "refresh_population"),
        ("trend", "refresh_trend"),
    ):
        with monkeypatch.context() as patch, pytest.raises(StepFailed) as exc_info:
            patch.setattr(weekly, function_name, fail)
            weekly.run_chain(loaded, markets, CUTOFF)
        assert exc_info.value.step_name == step_name
        assert (
            not markets.table(catalog.TREND).exists()
            and not markets.table(catalog.WINDOW).exists()
        )
    weekly.run_chain(loaded, markets, CUTOFF)
    assert_rows(
        weekly.read_chain_overview(markets, CUTOFF),
        "1 A  2 12 2  1 2 1  2 12 false\n1 C  0 0 0  1 3 1  - - -",
    )
    assert_rows(markets.read(catalog.TOKENS), "ABTSEM 20240414")


def test_calendar_records_closed_month(loaded, markets):
    for _ in range(2):
        assert monthly.close_month(loaded, markets, date(2024, 5, 3)) == "202404"
    assert_rows(
        markets.read(catalog.MONTHLY_TOTALS),
        "1 202404 A 2 12 2 1 2\n1 202404 C 0 0 0 1 3",
    )
    assert_rows(markets.read(catalog.TOKENS), "ABTMEN 20240430")
    assert_rows(
        control.refresh_calendar(markets, [CUTOFF]),
        "2024-04-08 2024-04-14 2024-04-30 VA",
    )


def test_recopying_control_tables_preserves_rows_written_by_job(source, markets):
    write_input(source.root, catalog.CALENDAR, "2024-04-08 2024-04-14 - OLD")
    write_input(source.root, catalog.TOKENS, "ABTMEN 20240331\nABTMEN -")
    control.copy_control_tables(source, markets)
    control.refresh_calendar(markets, [CUTOFF])
    control.copy_control_tables(source, markets)
    assert_rows(markets.read(catalog.CALENDAR), "2024-04-08 2024-04-14 2024-03-31 VA")
    assert_rows(markets.read(catalog.TOKENS), "ABTMEN 20240331\nABTMEN -")


def test_backfill_returns_weeks_in_order_and_clears_weeks_without_rows(
    spark, source, target
):
    write_input(
        source.root,
        catalog.CALENDAR,
        "2024-04-08 2024-04-14 - VA\n2024-04-01 2024-04-07 - VA",
    )
    newer_row = "1 A 2024-04-14 2024-04-09 DATA 1 3"
    older_row = "1 B 2024-04-07 2024-04-02 DATA 1 2"
    for rows, expected_weeks in (
        (f"{newer_row}\n{older_row}", [EARLIER, CUTOFF]),
        (newer_row, [CUTOFF]),
    ):
        write_input(source.root, catalog.PACK_STAGE, rows)
        features_df = queries.pack_features_backfill(
            spark, source.root, output_dir=target.root
        )
        assert [row.domingo for row in features_df.collect()] == expected_weeks
