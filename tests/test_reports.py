"""Check reports against hand-computed cases. General results are compared with reference SQL elsewhere."""

import math
from datetime import date

from airtally.models.idle_drift import forecast_states
from airtally.operators.training_table import build_labelled_features
from airtally.periods import Period
from airtally.reports import (
    deliveries,
    feature_checks,
    money_trail,
    retention,
    revenue,
    subscriber_checks,
)
from airtally.scopes import BY_MARKET
from airtally.sources.catalog import (
    ADJUSTMENTS,
    FEED_LINES,
    LOW_BALANCE,
    PACK_PURCHASES,
    SNAPSHOTS,
    TOPUPS,
)
from tests.support import assert_rows, frame, collect_sorted_rows

MAX_DECIMAL_AMOUNT = "9999999999999999.99"


def test_ranking_keeps_cent_precision_at_max_amount(spark):
    rows = [
        f"1 1 A 2024-04-09 {MAX_DECIMAL_AMOUNT}",
        f"2 1 B 2024-04-09 {MAX_DECIMAL_AMOUNT}",
        "3 1 B 2024-04-09 0.01",
    ]
    topups = frame(
        spark, TOPUPS.schema, "\n".join(f"{row} - 2024-04-10" for row in rows)
    )
    assert_rows(revenue.top_rechargers(topups, places=1).select("msisdn"), "B")
    assert_rows(
        revenue.rfm_scores(topups, date(2024, 4, 14)).select("msisdn", "amount_score"),
        "A 1\nB 3",
    )


def test_reconciliation_detects_one_cent_discrepancy_with_max_amount_reversal(spark):
    snapshots = frame(
        spark, SNAPSHOTS.schema, "1 A - 5 true 2024-04-07\n1 A - 5.01 true 2024-04-14"
    )
    topups = frame(
        spark,
        TOPUPS.schema,
        f"1 1 A 2024-04-08 {MAX_DECIMAL_AMOUNT} - 2024-04-10\n2 1 A 2024-04-07 9 - 2024-04-10",
    )
    reversal = frame(
        spark,
        ADJUSTMENTS.schema,
        f"1 1 A 2024-04-14 -{MAX_DECIMAL_AMOUNT} - - 2024-04-15",
    )
    result = money_trail.balance_reconciliation(
        snapshots, topups, reversal, PACK_PURCHASES.empty(spark)
    )
    assert_rows(result.select("implied_usage", "unexplained"), "-0.01 true")


def test_censored_intervals_are_at_risk_only_while_observed(spark):
    days_by_msisdn = {"A": (1, 3, 9), "B": (6,)}
    rows = [
        f"{day} 1 {msisdn} 2024-04-0{day} 5 - 2024-04-10"
        for msisdn, days in days_by_msisdn.items()
        for day in days
    ]
    observation_period = Period(date(2024, 4, 1), date(2024, 4, 9))
    curve = retention.survival_curve(
        frame(spark, TOPUPS.schema, "\n".join(rows)), observation_period
    )
    assert_rows(curve, "1 2 3 1 0.6666666667\n1 6 1 1 0")


def test_coverage_flags_truncated_snapshot_and_missing_market(spark):
    snapshots = frame(
        spark,
        "lnofbsn_id INT, msisdn STRING, is_active BOOLEAN, snapshot_date DATE",
        """
        1 A true  2024-04-07
        1 B true  2024-04-07
        - C true  2024-04-07
        1 A true  2024-04-14
        1 A false 2024-04-14
        """,
    )
    assert_rows(
        subscriber_checks.snapshot_coverage(snapshots, max_drop_percent=10),
        """
        2024-04-07 1 2 0 0 ok
        2024-04-07 - 1 0 0 ok
        2024-04-14 1 1 2 1 short
        2024-04-14 - 0 1 0 missing
        """,
    )


def test_correlation_is_null_when_feature_varies_only_by_rounding_error(spark):
    rows = [(0.1 + 0.2, 1.0, None), (0.3, 2.0, 1.0), (0.3, 3.0, 5.0)]
    correlations = feature_checks.feature_correlations(
        frame(spark, "a DOUBLE, b DOUBLE, c DOUBLE", rows)
    )
    assert_rows(correlations, "a b 3 -\na c 2 -\nb c 2 1")


def events(spark, *rows, spec=TOPUPS):
    """Build an events DataFrame from rows listing the columns from market to amount.

    Event IDs are sequential, the load date is fixed and the remaining columns are null.
    """
    nulls = "- -" if spec is ADJUSTMENTS else "-"
    return frame(
        spark,
        spec.schema,
        "\n".join(
            f"{event_id} {row} {nulls} 2024-05-20" for event_id, row in enumerate(rows)
        ),
    )


def test_coverage_flags_every_day_of_multi_day_outage_or_truncation(spark):
    counts_by_market = {
        1: [100, 10, 10, 10, 95, 0, 90],
        2: [5, 0, 0, 0, 5, 0, 5],
        3: [0, 0, 0, 0, 7, 0, 0],
    }
    rows = [
        (market, str(i), None, None, True, date(2024, 4, day))
        for market, daily_counts in counts_by_market.items()
        for day, subscriber_count in enumerate(daily_counts, start=1)
        for i in range(subscriber_count)
    ]
    coverage = subscriber_checks.snapshot_coverage(
        frame(spark, SNAPSHOTS.schema, rows), 10, due_daily=True
    )
    coverage_rows = collect_sorted_rows(
        coverage, "lnofbsn_id", "snapshot_date", "status", "subscribers_before"
    )
    daily_statuses = [
        [
            f"{status}/{baseline}"
            for row_market, _, status, baseline in coverage_rows
            if row_market == market
        ]
        for market in counts_by_market
    ]
    assert list(map(" ".join, daily_statuses)) == [
        "ok/0 short/100 short/100 short/100 ok/100 missing/95 ok/95",
        "ok/0 missing/5 missing/5 missing/5 ok/5 missing/5 ok/5",
        "ok/0 missing/7 missing/7",
    ]


def test_population_flow_tracks_join_churn_and_return_and_carries_status_forward(spark):
    rows = [
        "A - - true 2024-03-01",
        "A - - false 2024-04-10",
        "A - - true 2024-04-28",
        "B - - true 2024-04-14",
    ]
    snapshots = frame(spark, SNAPSHOTS.schema, "\n".join(f"1 {row}" for row in rows))
    flow = retention.population_flow(
        snapshots, Period(date(2024, 4, 7), date(2024, 4, 28))
    )
    assert_rows(
        flow,
        "1 2024-04-07 1 1 0 0\n1 2024-04-14 1 1 0 1\n1 2024-04-21 1 0 0 0\n1 2024-04-28 2 0 1 0",
    )


def test_cohort_retention_includes_idle_weeks(spark):
    rows = [
        "1 A 2024-04-01 5",
        "1 B 2024-04-07 2",
        "1 A 2024-04-15 3",
        "1 A 2024-04-16 1",
        "1 C 2024-04-08 9",
    ]
    topups = events(spark, *rows)
    assert_rows(
        retention.cohort_retention(topups, Period(date(2024, 4, 1), date(2024, 4, 21))),
        """
        1 2024-04-07 0 2 2 7 1
        1 2024-04-07 1 2 0 0 0
        1 2024-04-07 2 2 1 4 0.5
        1 2024-04-14 0 1 1 9 1
        1 2024-04-14 1 1 0 0 0
        """,
    )


def test_state_forecast_uses_observed_transition_probabilities(spark):
    # One of two subscribers recharged again a week later. No transition from the one-idle-week state is observed yet.
    topups = events(spark, "1 A 2024-04-01 5", "1 B 2024-04-02 5", "1 A 2024-04-09 5")
    forecast = forecast_states(
        topups, Period(date(2024, 4, 1), date(2024, 4, 14)), weeks_ahead=2
    )
    assert forecast.count() == 15
    assert_rows(
        forecast.filter("subscribers > 0"),
        "1 0 0 1\n1 0 1 1\n1 1 0 0.5\n1 1 1 1.5\n1 2 0 0.25\n1 2 1 1.75",
    )


def test_psi_is_zero_for_same_distribution_and_large_for_shift_to_top_decile(spark):
    values_by_day = {7: range(10), 14: range(10), 21: [99] * 10}
    rows = [
        (date(2024, 4, day), value)
        for day, values in values_by_day.items()
        for value in values
    ]
    baseline_share = 1.5 / 15
    top_bin_share = 10.5 / 15
    empty_bin_share = 0.5 / 15
    psi = (top_bin_share - baseline_share) * math.log(
        top_bin_share / baseline_share
    ) + 9 * (empty_bin_share - baseline_share) * math.log(
        empty_bin_share / baseline_share
    )
    drift = feature_checks.feature_drift(
        frame(spark, "domingo DATE, x INT", rows), ["x"], date(2024, 4, 7)
    )
    assert_rows(drift, f"x 2024-04-14 10 0\nx 2024-04-21 10 {psi}")


def test_segment_revenue_uses_segment_as_of_recharge_date(spark):
    snapshots = frame(
        spark,
        SNAPSHOTS.schema,
        "1 A MASS - true 2024-04-02\n1 A GOLD - true 2024-04-05",
    )
    topups = events(
        spark,
        "1 A 2024-04-01 1",
        "1 A 2024-04-02 2",
        "1 A 2024-04-04 4",
        "1 A 2024-04-05 8",
    )
    assert_rows(
        revenue.segment_revenue(topups, snapshots),
        "1 2024-04-07 false - 1 1 1\n1 2024-04-07 true MASS 2 6 1\n1 2024-04-07 true GOLD 1 8 1",
    )


def test_msisdn_in_two_markets_counts_once_in_dashboard_totals(spark):
    dashboard = revenue.market_dashboard(
        events(
            spark,
            "1 A 2024-04-01 4",
            "1 A 2024-04-02 2",
            "2 A 2024-04-03 9",
            "2 B 2024-04-03 -1",
        ),
        events(spark, "2 B 2024-04-07 DATA 3", spec=PACK_PURCHASES),
        events(spark, "1 A 2024-04-04 5", "1 C 2024-04-04 -7", spec=ADJUSTMENTS),
        events(spark, "2 A 2024-04-05 0", spec=LOW_BALANCE),
    )
    assert_rows(
        dashboard,
        "2024-04-07 false 1 2 6 3 1 0 0 -2 0\n2024-04-07 false 2 1 9 9 1 1 3 0 1\n2024-04-07 true - 3 15 5 1 1 3 -2 1",
    )


def test_file_is_stale_when_previous_delivery_contains_all_its_lines(spark):
    lines_by_day = {1: "ab", 3: "baa", 4: "ac", 5: "b"}
    rows = [
        (0, date(2024, 5, day), "topup.csv", line)
        for day, lines in lines_by_day.items()
        for line in lines
    ]
    report = deliveries.stale_deliveries(frame(spark, FEED_LINES.schema, rows))
    assert_rows(
        report.filter("file_name = 'topup.csv'").drop("file_name"),
        """
        2024-05-01 2 0 fresh
        2024-05-02 0 0 missing
        2024-05-03 3 3 stale
        2024-05-04 2 1 fresh
        2024-05-05 1 0 fresh
        """,
    )


def test_training_rows_have_weekly_features_and_labels_from_next_28_days(spark):
    snapshots = frame(
        spark, SNAPSHOTS.schema, "1 A - - true 2024-04-07\n1 B - - true 2024-04-14"
    )
    topups = events(
        spark, "1 A 2024-04-07 5", "1 A 2024-05-06 7", "1 not-listed 2024-04-07 1"
    )
    packs = events(spark, "1 B 2024-04-08 data 2", spec=PACK_PURCHASES)
    training_df = build_labelled_features(
        snapshots, topups, packs, Period(date(2024, 4, 7), date(2024, 4, 14)), BY_MARKET
    )
    assert_rows(
        training_df.select(
            "domingo",
            "msisdn",
            "monto",
            "ultima",
            "pack_monto_data",
            "next_amount",
            "no_recharge",
        ),
        "2024-04-07 A 5 2024-04-07 - 0 true\n2024-04-14 A - 2024-04-07 - 7 false\n2024-04-14 B - - 2 0 true",
    )


def test_msisdn_variants_map_to_most_frequent_format(spark):
    tables = [
        frame(spark, "msisdn STRING", list(zip(msisdns)))
        for msisdns in (["07", "+7", "8", "x7"], ["07", "7 "])
    ]
    assert collect_sorted_rows(subscriber_checks.number_format_variants(tables)) == [
        ("+7", 1, "07", 2),
        ("7 ", 1, "07", 2),
    ]


def test_predictive_power_ranks_nulls_lowest_and_counts_ties_as_half(spark):
    rows = "- 1 - true\n0.3 1 - true\n- 1 - false\n0.30000000001 1 - false\n5 1 - false"
    features_df = frame(
        spark, "x DOUBLE, constant INT, unused INT, no_recharge BOOLEAN", rows
    )
    result = feature_checks.predictive_power(features_df, ["x", "constant", "unused"])
    assert_rows(
        result, f"x 5 2 2 1 {(2.5 + 1.5) / 6}\nconstant 5 2 0 0 0.5\nunused 5 2 5 2 0.5"
    )
