"""Check that larger inputs increase task count, not task size. Size targets are scaled down for the small tables."""

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airtally import sizing
from airtally.operators.events import deduplicate_events
from airtally.operators.history import recharge_label_exprs, build_weekly_panel
from airtally.queries import sql
from airtally.queries.defaults import HISTORY_WEEKS
from airtally.queries.registry import QUERIES
from tests.support import assert_same_rows, run_sql

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def session(spark):
    """Return a session that runs every stage in a single task by default."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    return session


def create_parquet_events(session, output_dir, row_count):
    path = output_dir / f"{row_count}.parquet"
    pq.write_table(
        pa.table({"event_id": range(row_count), "load_date": range(row_count)}),
        path,
        row_group_size=500,
    )
    return session.read.parquet(str(path))


def get_max_partition_rows(df):
    return (
        df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .agg({"count": "max"})
        .first()[0]
    )


@pytest.mark.parametrize("count", [10_000, 40_000])
def test_deduplication_partition_size_stays_bounded_as_table_grows(
    session, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(sizing, "SCAN_BYTES", 32 << 10)
    monkeypatch.setattr(sizing, "SHUFFLE_BYTES", 32 << 10)
    events = create_parquet_events(session, tmp_path, count)
    deduplicated = deduplicate_events(events, ["event_id"])
    assert deduplicated.count() == count
    assert (
        get_max_partition_rows(events) <= 4000
        and get_max_partition_rows(deduplicated) <= 4000
    )


def test_small_table_leaves_session_conf_unchanged(session, tmp_path):
    events = create_parquet_events(session, tmp_path, 1000)
    original_conf = session.conf.getAll
    sizing.tune_partition_settings(events)
    assert session.conf.getAll == original_conf


def test_preserves_settings_that_already_give_smaller_partitions(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "SHUFFLE_BYTES", 1 << 10)
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1m")
    session.conf.set("spark.sql.shuffle.partitions", 500)
    sizing.tune_partition_settings(create_parquet_events(session, tmp_path, 1000))
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "1m"
    assert (
        session.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )


@pytest.mark.parametrize(
    ("name", "table", "parts"),
    [
        ("top_rechargers", "topups", 8),
        ("recharge_features_backfill", "recharge_stage", 1),
        ("late_week_restatement", "topups", 8),
        ("no_recharge_backtest", "topups", 6),
        ("next_pack_type", "pack_purchases", 8),
        ("recharge_cohort_retention", "topups", 8),
        ("feature_drift", "topups", 6),
        ("no_recharge_history", "topups", 6),
        ("no_recharge_logistic_fit", "topups", 6),
    ],
)
def test_query_distributes_large_table_across_many_tasks(
    session, awkward_dir, monkeypatch, name, table, parts
):
    monkeypatch.setattr(
        sizing,
        "SHUFFLE_BYTES",
        Path(awkward_dir, f"{table}.parquet").stat().st_size // parts,
    )
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = QUERIES[name](session, awkward_dir).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        )
        >= 8
    )
    if name in sql.names():
        assert_same_rows(result, run_sql(awkward_dir, sql.get_statement(name)))


def test_panel_with_many_subscribers_and_few_events_spans_multiple_partitions(
    session, awkward_dir, monkeypatch
):
    path = Path(awkward_dir, "prepaid_snapshots.parquet")
    monkeypatch.setattr(sizing, "SHUFFLE_BYTES", path.stat().st_size // 16)
    events = session.sql(
        "SELECT 'A' AS msisdn, DATE '2024-04-01' AS day_key, day_key AS load_date, 5 AS amount"
    )
    panel = build_weekly_panel(
        session.read.parquet(str(path)),
        {"recharge": events},
        HISTORY_WEEKS,
        recharge_label_exprs(),
    )
    assert get_max_partition_rows(panel) < panel.count() / 2
