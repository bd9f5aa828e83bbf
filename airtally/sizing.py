"""Partition sizing that keeps the data volume per task constant as tables grow.

Spark sizes tasks by compressed bytes. The narrow rows of these tables use 10-40x as much memory when sorted and
grouped, so the defaults give each task millions of rows, and with a fixed partition count that grows with the input.
"""

import math
import threading

from pyspark.sql import DataFrame, SparkSession

SCAN_BYTES = 16 << 20
SHUFFLE_BYTES = 8 << 20
FILES_PER_SCAN = 32

_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_settings_lock = threading.Lock()


def tune_partition_settings(df: DataFrame, growth: int = 2) -> DataFrame:
    """Tune the session so that task count, rather than task size, scales with the input. Return `df` unchanged.

    Unlike `repartition`, this adds no shuffle and preserves map-side aggregation of hot keys. DataFrames are evaluated
    lazily, so the settings are not restored. They only ever reduce task size, and small inputs leave them unchanged.

    Args:
        df: A DataFrame that is about to be sorted or grouped. Its size is estimated from its source files.
        growth: Ratio of the largest shuffle's size to the stored input size. AQE compensates for an overestimate.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(_estimate_input_bytes(df) * growth / SHUFFLE_BYTES)
    if num_partitions <= 2:
        return df
    with _settings_lock:
        _cap_byte_setting(spark, "spark.sql.files.maxPartitionBytes", SCAN_BYTES)
        _cap_byte_setting(
            spark, "spark.sql.files.openCostInBytes", SCAN_BYTES // FILES_PER_SCAN
        )
        _cap_byte_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_BYTES
        )
        current_partitions = spark.conf.get(
            _PARTITIONS_SETTING, None
        ) or spark.conf.get("spark.sql.shuffle.partitions")
        if num_partitions > int(current_partitions):
            spark.conf.set(_PARTITIONS_SETTING, num_partitions)
    return df


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` ahead of a fan-out step, with one partition per `SHUFFLE_BYTES` of source files.

    A small shuffle partition can expand to millions of rows in that step, so AQE must not coalesce the partitions.
    The partition count is left to AQE only when the input is too small to keep every core busy.
    """
    num_partitions = math.ceil(_estimate_input_bytes(df) / SHUFFLE_BYTES)
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    sizes = [
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    ]
    # Sources of unknown size report Long.MaxValue.
    return sum(size for size in sizes if size < 2**63 - 1)


def _cap_byte_setting(spark: SparkSession, setting: str, most_bytes: int) -> None:
    if (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(setting)
        )
        > most_bytes
    ):
        spark.conf.set(setting, most_bytes)
