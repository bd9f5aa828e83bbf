"""Check that sketch estimates stay within their documented error bounds of the exact results."""

import math
from collections import Counter

import pytest

from airtally.queries import reports, sql
from airtally.reports.sketches import heavy_hitters
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return f"{data_root}/sf0.1" if request.param == "sample" else awkward_dir


def test_rolling_rechargers_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        f"""
        WITH weekly AS (SELECT DISTINCT lnofbsn_id, domingo, msisdn FROM ({sql.get_statement("counted_topups")}))
        SELECT w.lnofbsn_id, w.domingo, count(DISTINCT msisdn) FILTER (e.domingo = w.domingo) AS one,
            count(DISTINCT msisdn) FILTER (e.domingo > w.domingo - 28) AS four, count(DISTINCT msisdn) AS twelve
        FROM (SELECT DISTINCT lnofbsn_id, domingo FROM weekly) w
        JOIN weekly e ON e.lnofbsn_id IS NOT DISTINCT FROM w.lnofbsn_id AND w.domingo - e.domingo BETWEEN 0 AND 77
        GROUP BY ALL
        """,
    )
    for actual, expected in zip(
        collect_sorted_rows(reports.approx_rolling_rechargers(spark, data_dir)),
        collect_sorted_rows(exact_counts),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_ticket_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    select_sql = "SELECT lnofbsn_id, domingo, list(amount::DOUBLE ORDER BY amount)"
    exact_rows = collect_sorted_rows(
        run_sql(
            data_dir,
            f"{select_sql} FROM ({sql.get_statement('counted_topups')}) GROUP BY ALL",
        )
    )
    for actual, (*group_key, sorted_amounts) in zip(
        collect_sorted_rows(reports.approx_ticket_quantiles(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == (*group_key, len(sorted_amounts))
        assert list(actual[3:]) == sorted(actual[3:])
        for quantile, estimate in zip((0.25, 0.5, 0.9, 0.99), actual[3:], strict=True):
            min_rank = math.floor((quantile - 0.005) * len(sorted_amounts))
            max_rank = math.ceil((quantile + 0.005) * len(sorted_amounts))
            assert estimate in sorted_amounts[max(min_rank, 1) - 1 : max_rank]


def assert_heavy_hitters_within_bounds(result_df, exact_counts):
    totals = Counter()
    for (table, _), row_count in exact_counts.items():
        totals[table] += row_count
    estimates = {
        (table, msisdn): (estimate, total)
        for table, msisdn, estimate, total in collect_sorted_rows(result_df)
    }
    assert estimates.keys() >= {
        key
        for key, row_count in exact_counts.items()
        if row_count >= 0.005 * totals[key[0]]
    }
    for key, (estimate, total) in estimates.items():
        assert total == totals[key[0]]
        assert exact_counts[key] >= 0.003 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    counts_sql = f"SELECT table_name, msisdn, count(*) FROM ({sql.get_statement('all_event_rows')}) WHERE msisdn IS NOT NULL"
    exact_counts = {
        (table, msisdn): row_count
        for table, msisdn, row_count in collect_sorted_rows(
            run_sql(data_dir, f"{counts_sql} GROUP BY ALL")
        )
    }
    assert_heavy_hitters_within_bounds(
        reports.approx_heavy_numbers(spark, data_dir), exact_counts
    )


def test_heavy_hitter_is_retained_when_followed_by_many_unique_keys(spark):
    msisdn_expr = "CASE WHEN id < 1000 THEN 'heavy' WHEN id >= 199401 THEN 'light' ELSE string(id) END AS msisdn"
    result = heavy_hitters(
        {"flood": spark.range(200_000, numPartitions=4).selectExpr(msisdn_expr)}
    )
    exact_counts = {"heavy": 1000, "light": 599} | {
        str(i): 1 for i in range(1000, 199401)
    }
    assert_heavy_hitters_within_bounds(
        result,
        {("flood", msisdn): row_count for msisdn, row_count in exact_counts.items()},
    )
