"""Check the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airtally.operators.events import (
    prefilter_by_event_ids,
    filter_new_events,
    get_valid_payments,
    filter_to_value_range,
)
from airtally.operators.population import active_population
from airtally.operators.recharge import recharge_features
from airtally.periods import Period
from airtally.queries import reports
from airtally.queries.registry import discover_queries
from airtally.scopes import BY_MARKET, SUBSCRIBER_KEYS
from airtally.sources import catalog
from airtally.sources.feeds import parse_feed_lines
from airtally.sources.warehouse import Warehouse

CUTOFF = date(2024, 4, 14)
SUNDAYS = Period.ending(CUTOFF, 70).sundays()


@pytest.fixture
def sample(spark, data_root):
    return Warehouse(spark, f"{data_root}/sf0.001")


@pytest.fixture
def final_plan(spark, capsys):
    """Yield a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        # Match only the unindented header: subqueries have their own, indented initial plans.
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield get_final_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def count_shuffles(plan):
    return len(re.findall(r"[+:]- Exchange ", plan))


def test_weekly_recharge_features_shuffle_once_and_prune_to_twelve_partitions(
    sample, target, final_plan
):
    stage = target.table(catalog.RECHARGE_STAGE)
    stage.overwrite(sample.read(catalog.RECHARGE_STAGE))
    plan = final_plan(
        recharge_features(
            stage.read(), sample.read(catalog.CALENDAR), [CUTOFF], SUBSCRIBER_KEYS
        )
    )
    assert (
        count_shuffles(plan) == 1 and "BroadcastHashJoin" in plan and "Sort" not in plan
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2024-01-28[^\]]*<= 2024-04-14", plan
    )


def test_backfill_fans_out_rows_only_after_last_shuffle(sample, final_plan):
    stage = sample.read(catalog.RECHARGE_STAGE)
    calendar = sample.read(catalog.CALENDAR)
    features = recharge_features(stage, calendar, SUNDAYS, SUBSCRIBER_KEYS)
    plan_above_join, join_node, _ = final_plan(features).partition("BroadcastHashJoin")
    assert join_node and count_shuffles(plan_above_join) == 0


def test_multi_week_population_uses_single_column_pruned_scan(sample, final_plan):
    plan = final_plan(
        active_population(sample.read(catalog.SNAPSHOTS), SUNDAYS, BY_MARKET)
    )
    assert (
        count_shuffles(plan) == 1 and plan.count("FileScan") == 1 and "Sort" not in plan
    )
    assert "balance" not in plan and "segment" not in plan


def test_events_are_partially_deduplicated_before_shuffle(sample, final_plan):
    plan = final_plan(get_valid_payments(sample.read(catalog.TOPUPS), ["msisdn"]))
    assert (
        count_shuffles(plan) == 1
        and re.search("WindowGroupLimit .*, 1, Partial", plan)
        and "event_ts" not in plan
    )


def test_id_range_pushdown_skips_events_outside_range(spark, tmp_path):
    pq.write_table(pa.table({"event_id": range(1000)}), tmp_path / "old.parquet")
    pq.write_table(pa.table({"event_id": range(1000, 2000)}), tmp_path / "new.parquet")
    # Deliberately corrupt the old file's data pages; the footer with the ID statistics stays readable.
    with open(tmp_path / "old.parquet", "r+b") as old_file:
        old_file.write(b"PAR1" + bytes(1000))
    history = spark.read.parquet(str(tmp_path))
    assert (
        filter_to_value_range(
            history, spark.range(1500, 1600).toDF("event_id"), "event_id"
        ).count()
        == 100
    )
    with pytest.raises(Exception, match="old.parquet"):
        filter_to_value_range(
            history, spark.range(999, 1600).toDF("event_id"), "event_id"
        ).count()


@pytest.mark.parametrize(
    ("max_broadcast_ids", "most_rows"), [(10_000, 1001), (500, 1600)]
)
def test_prefilter_stays_selective_with_one_late_event(
    spark, max_broadcast_ids, most_rows
):
    history = spark.range(100_000).toDF("event_id")
    incoming = history.where("event_id = 7 OR event_id >= 99000")
    candidates = prefilter_by_event_ids(history, incoming, max_broadcast_ids)
    assert incoming.subtract(candidates).isEmpty() and candidates.count() <= most_rows


def test_history_is_prefiltered_before_shuffle_with_auto_broadcast_disabled(
    spark, data_root, final_plan
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history = Warehouse(session, f"{data_root}/sf0.001").read(catalog.TOPUPS)
    ids = session.range(0, 10**12, 10**11)
    incoming = ids.selectExpr(
        "id AS event_id", "DATE '2024-06-01' AS load_date", "0 AS block"
    )
    plan_above_scan, scan_node, _ = final_plan(
        filter_new_events(incoming, history)
    ).partition("FileScan")
    assert scan_node and re.search(
        "BroadcastHashJoin .*LeftSemi", plan_above_scan.rpartition("Exchange")[2]
    )


def test_feed_lines_are_scanned_and_split_once_despite_downstream_filters(
    sample, final_plan
):
    valid_df = parse_feed_lines(sample.read(catalog.FEED_LINES)).where(
        "outcome = 'valid' AND amount > 0"
    )
    plan = final_plan(valid_df.groupBy("feed").count())
    assert plan.count("FileScan") == 1 and plan.count("split(line_text") == 1


@pytest.mark.parametrize("name", discover_queries(reports))
def test_reports_avoid_python_udfs_repeated_scans_and_single_partition_shuffles(
    spark, sample, final_plan, name
):
    plan = final_plan(discover_queries(reports)[name](spark, sample.root))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)
    # Only a period's ID range lookup may rescan a table and shuffle to a single partition (one row per upstream task).
    scans = re.findall(
        r"Location: [^\]]*/(\w+)\.parquet\].*ReadSchema: struct<(.*)>", plan
    )
    tables = [
        table for table, columns in scans if columns != "event_id:bigint,day_key:date"
    ]
    assert tables or "ExistingRDD" in plan
    assert len(tables) == len(set(tables))
    id_range_pattern = (
        r"keys=\[\], functions=\[partial_min\(event_id\S*, partial_max\(event_id"
    )
    assert all(
        re.search(id_range_pattern, child_node)
        for child_node in re.findall("- Exchange SinglePartition.*\n(.*)", plan)
    )


@pytest.mark.parametrize(
    "report", [reports.recharge_trend_shift, reports.recharge_value_scores]
)
def test_market_summaries_are_broadcast_joined_to_subscribers(
    spark, sample, final_plan, report
):
    last_join = re.search(r"\w+Join .*", final_plan(report(spark, sample.root)))[0]
    assert last_join.startswith("BroadcastHashJoin") and "BuildRight" in last_join


def test_ranking_shuffles_only_top_n_rows_per_task(spark, sample, final_plan):
    assert re.search(
        "WindowGroupLimit .*, 10, Partial",
        final_plan(reports.top_rechargers(spark, sample.root)),
    )
