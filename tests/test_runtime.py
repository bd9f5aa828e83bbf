from types import SimpleNamespace

import pytest

from airtally.runtime import materialize, new_scratch_path, run_concurrently
from tests.support import fail


def make_fake_cluster_session(conf):
    """Return a minimal stub of a SparkSession running on a cluster."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_scratch_path(session)
    second_path = new_scratch_path(session)
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/airtally-"
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}))


def test_materialized_dataframe_is_unaffected_by_source_overwrite(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "input"))
    materialized_df = materialize(spark.read.parquet(str(tmp_path / "input")))
    spark.range(1).write.mode("overwrite").parquet(str(tmp_path / "input"))
    assert materialized_df.count() == 5


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    completed = []
    with pytest.raises(RuntimeError, match="made-up failure"):
        run_concurrently(spark, fail, lambda: completed.append(spark.range(3).count()))
    assert completed == [3]
