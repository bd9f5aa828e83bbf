import json
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airtally.functions import activity, dates
from airtally.functions.audit import (
    AuditContext,
    build_audit_json,
    format_audit_timestamp,
)
from airtally.functions.labels import normalize_label, pack_family
from airtally.functions.measures import (
    to_cents,
    mask_measure,
    split_money,
    average_ticket,
)
from airtally.functions.times import seconds_between, time_bucket
from airtally.periods import Period, require_sunday, last_sunday_before
from tests.support import assert_rows, frame, collect_sorted_rows


def test_week_expressions_match_python_calendar(spark):
    days = (
        Period(date(2023, 12, 20), date(2024, 3, 15)).days()
        + Period(date(1969, 12, 25), date(1970, 1, 6)).days()
    )
    week_functions = (
        dates.weekday,
        dates.week_end,
        dates.last_sunday,
        dates.first_run_to_see,
    )
    result = frame(spark, "day DATE", [(day,) for day in days]).select(
        "day", *[func("day") for func in week_functions]
    )
    for day, weekday, week_end, last_sunday, first_run in collect_sorted_rows(result):
        assert weekday == day.isoweekday()
        assert [week_end] == Period(day, day + timedelta(6)).sundays()
        assert (
            [last_sunday]
            == [last_sunday_before(day)]
            == Period(day - timedelta(7), day - timedelta(1)).sundays()
        )
        assert first_run == (last_sunday if weekday == 1 else week_end)


def test_parse_day_key_accepts_only_valid_eight_digit_dates(spark):
    invalid_keys = [
        "20230229",
        "2024041",
        "202404140",
        " 20240414",
        "20240414\n",
        "2024-04-14",
        "00000101",
        "",
        None,
    ]
    keys_df = frame(
        spark, "key STRING", [(key,) for key in ["20240229", *invalid_keys]]
    )
    parsed = dict(
        collect_sorted_rows(keys_df.select("key", dates.parse_day_key("key")))
    )
    assert parsed == {"20240229": date(2024, 2, 29)} | dict.fromkeys(invalid_keys)


def test_month_keys(spark):
    days_df = frame(spark, "day DATE", "2024-03-31\n2024-01-07\n-")
    result = days_df.select(
        dates.month_key("day").alias("this"),
        dates.previous_month_key("day").alias("previous"),
    )
    assert_rows(result, "202403 202402\n202401 202312\n- -")


def test_load_day_keys_default_to_two_day_lag(spark):
    runs_df = frame(
        spark, "day DATE, lag INT", "2024-03-02 -\n2024-03-02 0\n2024-01-03 5"
    )
    keys_df = runs_df.select(
        dates.load_day_keys("day", col("lag")).alias("keys")
    ).select("keys.*")
    assert_rows(
        keys_df,
        """
        20240229 20240228 prepaid_20240229.csv prepaid_20240228.csv
        20240302 20240301 prepaid_20240302.csv prepaid_20240301.csv
        20231229 20231228 prepaid_20231229.csv prepaid_20231228.csv
        """,
    )


def test_periods():
    assert Period.ending(date(2024, 4, 14), 84) == Period(
        date(2024, 1, 22), date(2024, 4, 14)
    )
    assert Period.following(date(2024, 3, 17), 28) == Period(
        date(2024, 3, 18), date(2024, 4, 14)
    )
    assert Period.month_before(date(2024, 3, 31)) == Period(
        date(2024, 2, 1), date(2024, 2, 29)
    )
    assert Period.month_before(date(2024, 1, 1)) == Period(
        date(2023, 12, 1), date(2023, 12, 31)
    )
    with pytest.raises(ValueError, match="cannot start"):
        Period(date(2024, 1, 2), date(2024, 1, 1))
    with pytest.raises(ValueError, match="is a Monday"):
        require_sunday(date(2024, 4, 15))


def test_mask_measure_and_average_ticket(spark):
    df = frame(spark, "n BIGINT, paid DOUBLE", "2 5\n0 5\n- 5\n2 -")
    result = df.select(
        average_ticket("paid", "n").alias("ticket"),
        mask_measure("n > 0", "paid").alias("or_null"),
        mask_measure("n > 0", "paid", 0).alias("or_zero"),
    )
    assert_rows(result, "2.5 5 5\n- - 0\n- - 0\n- - -")


@pytest.mark.parametrize("kind", ["DECIMAL(18,2)", "DOUBLE"])
def test_money_splits_into_billions_and_cents(spark, kind):
    amounts_df = spark.sql(
        f"SELECT CAST(col1 AS {kind}) AS amount FROM VALUES (0.29), (-3000000000.25), (NULL)"
    )
    parts_df = amounts_df.withColumns(split_money("amount")).select("billions", "cents")
    assert {tuple(row) for row in parts_df.collect()} == {
        (0, 29),
        (-3, -25),
        (None, None),
    }


def test_sum_of_cents_is_exact(spark):
    amounts_df = frame(
        spark,
        "amount DECIMAL(18,2)",
        "0.10\n0.20\n1.15\n9999999999999.99\n-9999999999999.98",
    )
    assert amounts_df.agg(F.sum(to_cents("amount"))).first()[0] == 146


def test_normalize_label_and_pack_family(spark):
    labels_df = frame(
        spark, "label STRING", [(" música ",), ("data",), ("DATA\t",), ("  ",), (None,)]
    )
    assert set(
        collect_sorted_rows(
            labels_df.select(normalize_label("label"), pack_family("label"))
        )
    ) == {
        ("MÚSICA", "OTHER"),
        ("DATA", "DATA"),
        ("DATA\t", "OTHER"),
        ("", "OTHER"),
        (None, "OTHER"),
    }


def test_time_differences_use_wall_clock_time_across_dst_transition(spark):
    times_df = frame(
        spark,
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
        "2024-03-10T01:59:59.5 2024-03-10T03:00:00",
    )
    hour_diff = time_bucket("b", timedelta(hours=1)) - time_bucket(
        "a", timedelta(hours=1)
    )
    assert tuple(times_df.select(seconds_between("a", "b"), hour_diff).first()) == (
        3600.5,
        2,
    )


def test_audit_timestamp_uses_calendar_year_and_wall_clock_time(spark):
    times_df = frame(
        spark, "at TIMESTAMP_NTZ", "2024-12-30T08:00:00\n2024-03-10T02:30:00.75\n-"
    )
    formatted_df = times_df.select(format_audit_timestamp(col("at")).alias("stamp"))
    assert_rows(formatted_df, "30-Dec-2024-08:00:00\n10-Mar-2024-02:30:00\n-")


def test_audit_message_is_valid_json_with_special_characters(spark):
    context = AuditContext(
        datetime(2024, 12, 30, 8), run_id='a "quoted"\nid', channel="año"
    )
    message = json.loads(
        spark.range(1).select(build_audit_json(lit("topup.csv"), context)).first()[0]
    )
    inputs = message.pop("inputs")
    assert message == {"version": 1, "correlationId": "1", "clientTimeZone": "UTC"}
    assert len(inputs) == 14 and all(
        isinstance(value, str) for value in inputs.values()
    )
    assert (inputs["productType"], inputs["runId"], inputs["channelId"]) == (
        "topup.csv",
        context.run_id,
        "año",
    )
    assert list(inputs.values()).count("30-Dec-2024-08:00:00") == 4


@pytest.mark.parametrize("days, step_days", [(1, 1), (64, 1), (200, 1), (500, 7)])
def test_activity_pattern_metrics_match_python_reference(spark, days, step_days):
    period = Period.ending(date(2024, 4, 14), days)
    rng = random.Random(days)
    days_by_key = {
        str(key): rng.choices(period.days(), k=rng.choice([1, 3, 50, 2000]))
        for key in range(12)
    }
    df = frame(
        spark,
        "key STRING, day DATE",
        [
            (key, day)
            for key, active_days in days_by_key.items()
            for day in [*active_days, None]
        ],
    )
    patterns_df = df.groupBy("key").agg(
        activity.activity_pattern("day", period, step_days).alias("pattern")
    )
    metric_functions = (
        activity.active_steps,
        activity.idle_steps,
        activity.gaps,
        activity.longest_run,
    )
    for key, *metrics in patterns_df.select(
        "key", *[func("pattern") for func in metric_functions]
    ).collect():
        steps = sorted(
            {(period.last - day).days // step_days for day in days_by_key[key]}
        )
        run_lengths = Counter(step - position for position, step in enumerate(steps))
        assert metrics == [
            len(steps),
            steps[0],
            [b - a for a, b in pairwise(steps)],
            max(run_lengths.values()),
        ]
