"""Tests for the weekly feature definitions, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from airtally.operators.packs import pack_features
from airtally.operators.population import active_population
from airtally.operators.recharge import recharge_features
from airtally.operators.weeks import (
    create_dates_df,
    filter_cutoff,
    find_unfinished_weeks,
    build_week_calendar,
)
from airtally.scopes import BY_MARKET, SINGLE_MARKET
from airtally.sources import catalog
from airtally.sources.warehouse import Warehouse
from tests.support import assert_rows, assert_same_rows, frame, collect_sorted_rows

CUTOFF = date(2024, 4, 14)

# A has rows on every lookback window boundary and just outside the twelve-week range. B has no activity in the cutoff
# week, C has a zero count, D a null amount, E a week that ends between two windows, and F no rows recent enough.
RECHARGES = """
    1 A 2024-04-14 1 2024-04-08 2 10
    1 A 2024-04-14 7 2024-04-14 1 20
    1 A 2024-03-24 3 2024-03-20 3 30
    1 A 2024-03-17 5 2024-03-15 4 100
    1 A 2024-02-25 2 2024-02-20 2 10
    1 A 2024-02-18 4 2024-02-15 1 7
    1 A 2024-01-28 1 2024-01-22 3 9
    1 A 2024-01-21 7 2024-01-21 9 900
    1 A 2024-04-21 1 2024-04-15 9 900
    2 A 2024-04-14 1 2024-04-08 1 6
    1 B 2024-03-10 6 2024-03-09 2 8
    1 C 2024-04-14 2 2024-04-09 0 5
    1 D 2024-04-14 3 2024-04-10 1 -
    1 E 2024-03-21 4 2024-03-21 1 50
    1 F 2024-01-21 1 2024-01-15 1 1
"""
PACKS = """
    1 A 2024-04-14 2024-04-08 DATA         1 10
    1 A 2024-04-14 2024-04-10 DATA         2 20
    1 A 2024-04-14 2024-04-09 VOICE        1 6
    1 A 2024-04-14 2024-04-12 SMS          2 3
    1 A 2024-04-07 2024-04-05 DATA         9 900
    2 A 2024-04-14 2024-04-13 DATA         3 15
    1 B 2024-04-14 2024-04-11 VOICEDATA    1 8
    1 B 2024-04-14 2024-04-11 VOICESMSDATA 1 12
    1 B 2024-04-14 2024-04-14 -            1 4
    1 C 2024-04-07 2024-04-01 VOICE        1 5
"""


@pytest.fixture
def calendar(spark):
    return create_dates_df(spark, [date(2024, 4, 7), CUTOFF], "fin")


def test_recharge_features_by_market(spark, calendar):
    staging_df = frame(spark, catalog.RECHARGE_STAGE.schema, RECHARGES)
    features_df = recharge_features(staging_df, calendar, [CUTOFF], BY_MARKET.keys)
    assert_rows(
        catalog.RECHARGE_FEATURES.without("domingo").conform(features_df),
        """
        1 A  3 30 1.5 15  2 0 0 0 0 0 1  10 0 0 0 0 0 20  2024-04-14  2 20 11.66666666667  3 55 15  2 8 5
        2 A  1  6 1    6  1 0 0 0 0 0 0   6 0 0 0 0 0  0  2024-04-08  1  6  6              -  -  -  - - -
        1 B  -  - -    -  0 0 0 0 0 0 0   0 0 0 0 0 0  0  2024-03-09  -  -  -              2  8  4  - - -
        1 C  0  5 0    5  0 0 0 0 0 0 0   0 5 0 0 0 0  0  2024-04-09  0  5  -              -  -  -  - - -
        1 D  1  - 1    -  0 0 1 0 0 0 0   0 0 - 0 0 0  0  2024-04-10  1  -  -              -  -  -  - - -
        1 E  -  - -    -  0 0 0 0 0 0 0   0 0 0 0 0 0  0  2024-03-21  -  -  -              -  -  -  - - -
        """,
    )


def test_single_market_recharge_features_aggregate_msisdn_across_markets(
    spark, calendar
):
    staging_df = frame(spark, catalog.RECHARGE_STAGE.schema, RECHARGES)
    features_df = recharge_features(
        staging_df, calendar, [CUTOFF], SINGLE_MARKET.keys
    ).filter("msisdn = 'A'")
    assert_rows(
        catalog.RECHARGE_FEATURES.without("lnofbsn_id")
        .without("domingo")
        .conform(features_df),
        "A  4 36 1.3333333333 12  3 0 0 0 0 0 1  16 0 0 0 0 0 20  2024-04-14  1.75 16.5 10.25  3 55 15  2 8 5",
    )


def test_pack_averages_are_computed_over_pack_types(spark, calendar):
    staging_df = frame(spark, catalog.PACK_STAGE.schema, PACKS)
    spec = catalog.PACK_FEATURES.without("domingo")
    assert_rows(
        spec.conform(pack_features(staging_df, calendar, [CUTOFF], BY_MARKET.keys)),
        """
        1 A  6 39 2 13  3 30  1 6  - -  -  -  2024-04-12
        2 A  3 15 3 15  3 15  - -  - -  -  -  2024-04-13
        1 B  3 24 1  8  -  -  - -  1 8  1 12  2024-04-14
        """,
    )
    assert_rows(
        spec.without("lnofbsn_id").conform(
            pack_features(staging_df, calendar, [CUTOFF], SINGLE_MARKET.keys)
        ),
        """
        A  9 54 3 18  6 45  1 6  - -  -  -  2024-04-13
        B  3 24 1  8  -  -  - -  1 8  1 12  2024-04-14
        """,
    )


@pytest.mark.parametrize("cutoffs", [[CUTOFF], [date(2024, 4, 7), CUTOFF]])
def test_large_recharge_and_reversal_preserve_decimal_precision(
    spark, calendar, cutoffs
):
    rows = """
        1 A 2024-04-14 1 2024-04-08 1 9999999999999999.99
        1 A 2024-04-14 1 2024-04-08 1 0.50
        1 A 2024-04-14 1 2024-04-08 1 -9999999999999999.74
        1 B 2024-04-14 2 2024-04-09 1 3000000000.25
        1 B 2024-04-14 1 2024-04-08 1 -0.75
    """
    features_df = recharge_features(
        frame(spark, catalog.RECHARGE_STAGE.schema, rows),
        calendar,
        cutoffs,
        BY_MARKET.keys,
    )
    assert collect_sorted_rows(
        features_df,
        "msisdn",
        "monto",
        "avg_monto",
        f"monto_{catalog.WEEKDAY_SUFFIXES[0]}",
    ) == [
        ("A", 0.75, 0.25, 0.75),
        ("B", 2999999999.5, 1499999999.75, -0.75),
    ]


def test_large_pack_amounts_cancel_exactly_across_types(spark, calendar):
    rows = """
        1 A 2024-04-14 2024-04-08 DATA  1 9999999999999999.99
        1 A 2024-04-14 2024-04-08 DATA  1 0.50
        1 A 2024-04-14 2024-04-09 VOICE 1 -9999999999999999.99
    """
    features_df = pack_features(
        frame(spark, catalog.PACK_STAGE.schema, rows),
        calendar,
        [CUTOFF],
        BY_MARKET.keys,
    )
    assert collect_sorted_rows(features_df, "pack_monto", "pack_avg_monto") == [
        (0.5, 0.25)
    ]


FEATURE_TABLES = [
    (recharge_features, catalog.RECHARGE_STAGE),
    (pack_features, catalog.PACK_STAGE),
]


@pytest.mark.parametrize("build, spec", FEATURE_TABLES)
def test_week_missing_from_calendar_has_no_features(
    spark, awkward_dir, calendar, build, spec
):
    assert build(
        Warehouse(spark, awkward_dir).read(spec),
        calendar,
        [date(2024, 3, 17)],
        BY_MARKET.keys,
    ).isEmpty()


@pytest.mark.parametrize("build, spec", FEATURE_TABLES)
def test_multi_week_build_matches_single_week_builds(
    spark, awkward_dir, calendar, build, spec
):
    staging_df = Warehouse(spark, awkward_dir).read(spec)
    cutoffs = [date(2024, 4, 7), CUTOFF]
    multi_week_df = build(staging_df, calendar, cutoffs, BY_MARKET.keys)
    for cutoff in cutoffs:
        assert_same_rows(
            filter_cutoff(multi_week_df, "domingo", cutoff),
            build(staging_df, calendar, [cutoff], BY_MARKET.keys),
        )


def test_population_uses_latest_snapshot_per_subscriber(spark):
    snapshots_df = frame(
        spark,
        "lnofbsn_id INT, msisdn STRING, is_active BOOLEAN, snapshot_date DATE",
        """
        1 left      true  2024-04-07
        1 left      false 2024-04-13
        1 left      true  2024-04-15
        1 disputed  false 2024-04-14
        1 disputed  true  2024-04-14
        1 unknown   -     2024-04-14
        - vanished  true  2024-03-31
        1 moved     true  2024-04-07
        2 moved     false 2024-04-14
        1 -         true  2024-04-14
        """,
    )
    by_market_df = active_population(snapshots_df, [CUTOFF], BY_MARKET)
    assert collect_sorted_rows(by_market_df, "lnofbsn_id", "msisdn") == [
        (None, "vanished"),
        (1, "disputed"),
        (1, "moved"),
    ]
    assert_rows(
        active_population(snapshots_df, [date(2024, 3, 31), CUTOFF], SINGLE_MARKET),
        "vanished 2024-03-31\ndisputed 2024-04-14",
    )


@pytest.mark.parametrize(
    "tokens, last_monthly",
    [
        ("ABTMEN 20240229\nABTMEN 20240331\nABTSEM 20240407", "2024-03-31"),
        ("ABTMEN 20240331\nABTMEN 20240430", "2024-04-30"),
        ("ABTMEN 20240331\nABTMEN 20249999\nABTMEN -\nabtmen 20240430", "2024-03-31"),
        ("ABTSEM 20240407", "-"),
        ("", "-"),
    ],
)
def test_calendar_row_records_latest_monthly_run(spark, tokens, last_monthly):
    calendar_df = build_week_calendar(
        frame(spark, catalog.TOKENS.schema, tokens),
        create_dates_df(spark, [CUTOFF], "fin"),
    )
    assert_rows(calendar_df, f"2024-04-08 2024-04-14 {last_monthly} VA")


def test_unfinished_weeks_are_calendar_sundays_without_weekly_token(spark):
    calendar_df = create_dates_df(
        spark, [date(2024, 3, 31), date(2024, 4, 7), date(2024, 4, 10), CUTOFF], "fin"
    )
    tokens_df = frame(
        spark, catalog.TOKENS.schema, "ABTMEN 20240331\nABTSEM 20240407\nABTSEM -"
    )
    assert_rows(find_unfinished_weeks(calendar_df, tokens_df), "2024-03-31\n2024-04-14")
