"""Spark session configuration, table reading and checkpointing utilities for corpus jobs."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from airtally.runtime import materialize, new_scratch_path

type Store = Callable[[DataFrame], DataFrame]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Make NumPy and Arrow share one heap that retains some freed memory. Otherwise each would hold its own pool, and every
# large temporary array would need a new mmap, with page faults costing as much as the computation itself.
_WORKER_ALLOCATOR_ENV = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(48 << 20),
    "NUMPY_MADVISE_HUGEPAGE": "0",
}


def configure_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size, and configure Python workers to reuse memory and import from a source checkout."""
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    environment = spark.sparkContext.environment
    environment.update(_WORKER_ALLOCATOR_ENV | environment)
    python_paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys(filter(None, python_paths))
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read the Parquet table `name` from `data_dir`."""
    configure_session(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage, where it is retained for as long as it is in use."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df.select("*"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to shared storage and reads it back, so Spark plans with its true size.

    Tables are written to a temporary directory that is deleted on exit. Use `checkpoint` for results that must outlive
    the context.
    """
    scratch_dir = new_scratch_path(spark)
    table_ids = count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        with _shuffle_cleanup_enabled(spark):
            df.select("*").write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for DataFrames created and executed within the context.

    A job then needs disk space for only one phase at a time.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
