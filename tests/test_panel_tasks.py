"""Check that rows per task in the weekly panel do not grow with the number of weeks or the compression ratio."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import rand, spark_partition_id

from airtally import sizing
from airtally.models import lapse
from airtally.operators.history import (
    no_recharge_history,
    recharge_label_exprs,
    build_weekly_panel,
)
from airtally.operators.population import active_population
from airtally.periods import Period
from airtally.scopes import BY_MARKET, SINGLE_MARKET
from airtally.sources import catalog
from airtally.sources.warehouse import Warehouse
from tests.support import assert_same_rows

WEEKS = Period(date(2024, 1, 28), date(2024, 4, 21))
SUBSCRIBER_COUNT = 2000
TOPUP_SQL = "SELECT 1 AS event_id, '0' AS msisdn, DATE '2024-04-01' AS day_key, day_key AS load_date, 5 AS amount"


def make_active_snapshots(session, subscriber_count):
    """Build snapshots in which `subscriber_count` subscribers are active on every Sunday of `WEEKS`."""
    sundays_sql = (
        f"sequence(DATE '{WEEKS.first}', DATE '{WEEKS.last}', INTERVAL 7 DAYS)"
    )
    subscriber_ids = session.range(subscriber_count, numPartitions=1)
    return subscriber_ids.selectExpr(
        "string(id) AS msisdn",
        "true AS is_active",
        f"explode({sundays_sql}) AS snapshot_date",
    )


def build_panel(snapshots):
    return build_weekly_panel(
        snapshots,
        {"recharge": snapshots.sparkSession.sql(TOPUP_SQL)},
        WEEKS,
        recharge_label_exprs(),
    )


def get_shuffle_row_counts(node):
    """Return the number of rows written by each shuffle in an executed physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(node.plan())
    node_counts = (
        [node.metrics().apply("shuffleRecordsWritten").value()]
        if node.nodeName() == "Exchange"
        else []
    )
    children = map(node.children().apply, range(node.children().size()))
    return node_counts + [
        row_count for child in children for row_count in get_shuffle_row_counts(child)
    ]


def test_panel_shuffles_one_row_per_active_subscriber(spark):
    panel = build_panel(make_active_snapshots(spark, SUBSCRIBER_COUNT))
    rows = panel.collect()
    assert (
        len(rows) == 13 * SUBSCRIBER_COUNT
        and sum(not row.no_recharge for row in rows) == 4
    )
    assert (
        max(get_shuffle_row_counts(panel._jdf.queryExecution().executedPlan()))
        == SUBSCRIBER_COUNT + 1
    )


def test_small_shuffle_of_idle_subscribers_is_not_coalesced_into_few_tasks(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    snapshots_dir = tmp_path / "snapshots"
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    make_active_snapshots(session, 100 * num_tasks).withColumn(
        "balance", rand(1)
    ).write.parquet(str(snapshots_dir))
    monkeypatch.setattr(
        sizing,
        "SHUFFLE_BYTES",
        sum(file.stat().st_size for file in snapshots_dir.glob("*.parquet"))
        // num_tasks,
    )
    panel = build_panel(session.read.parquet(str(snapshots_dir)))
    partition_sizes = [
        row_count
        for _, row_count in panel.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 13 * 100 * num_tasks
    assert max(partition_sizes) <= 13 * 200


def test_explainable_fit_does_not_shuffle_one_row_per_subscriber_week(
    spark, monkeypatch
):
    monkeypatch.setattr(lapse, "materialize", Mock(wraps=lapse.materialize))
    coefficients_df = lapse.fit_explainable_model(
        no_recharge_history(
            make_active_snapshots(spark, SUBSCRIBER_COUNT), spark.sql(TOPUP_SQL), WEEKS
        )
    )
    (weighted_df,) = lapse.materialize.call_args.args
    assert (
        max(get_shuffle_row_counts(weighted_df._jdf.queryExecution().executedPlan()))
        == SUBSCRIBER_COUNT + 1
    )
    assert (
        coefficients_df.count() == 5
        and weighted_df.agg(F.sum("weight")).first()[0] == 13 * SUBSCRIBER_COUNT
    )


@pytest.mark.parametrize("scope", [SINGLE_MARKET, BY_MARKET])
def test_nested_population_has_one_row_per_subscriber_and_same_cutoffs_as_flat(
    spark, awkward_dir, scope
):
    snapshots = Warehouse(spark, awkward_dir).read(catalog.SNAPSHOTS)
    flat_df = active_population(snapshots, WEEKS.sundays(), scope)
    nested_df = active_population(snapshots, WEEKS.sundays(), scope, nested=True)
    assert nested_df.count() == flat_df.select(*scope.keys).distinct().count() > 0
    assert_same_rows(
        nested_df.selectExpr(*scope.keys, "explode(cutoffs) AS dna_mo_key").toArrow(),
        flat_df.toArrow(),
    )
