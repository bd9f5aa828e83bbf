"""Exact ranking within groups too large for a single task, such as an entire market or week."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from airtally.operators.joins import null_safe_join
from airtally.runtime import materialize

# Log-scale buckets, each about 0.1% of its value wide. This gives tens of thousands of buckets for amounts or counts.
BUCKETS_PER_LOG_UNIT = 1024


def value_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the occurrences of each `value` per group, returned in the `rows` column."""
    return df.groupBy(*group_cols, "value").agg(expr("count(*) AS rows"))


def with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add `rows_below` (rows with a smaller value) and `group_rows` (group size) to the output of `value_counts`.

    Values must be non-null numbers. Exact quantiles, scores and rank statistics can be derived from these two
    columns. Cumulative counts are computed within narrow value buckets and separately over the bucket totals, so
    no task sorts an entire group.
    """
    bucket_sql = f"floor(signum(value) * log1p(abs(value)) * {BUCKETS_PER_LOG_UNIT})"
    bucketed_df = counts_df.selectExpr(
        "*",
        f"struct({', '.join(group_cols)}) AS group_key",
        f"{bucket_sql} AS value_range",
    )
    group_window = Window.partitionBy("group_key")
    bucket_totals_df = (
        bucketed_df.groupBy("group_key", "value_range")
        .agg(F.sum("rows").alias("range_rows"))
        .withColumns(
            {
                "through_range": F.sum("range_rows").over(
                    group_window.orderBy("value_range")
                ),
                "group_rows": F.sum("range_rows").over(group_window),
            }
        )
    )
    bucket_window = Window.partitionBy("group_key", "value_range").orderBy("value")
    return (
        bucketed_df.withColumn("through_value", F.sum("rows").over(bucket_window))
        .join(bucket_totals_df, ["group_key", "value_range"])
        .selectExpr(
            *counts_df.columns,
            "through_range - range_rows + through_value - rows AS rows_below",
            "group_rows",
        )
    )


def contains_position_sql(position: str) -> str:
    """Return a SQL predicate on `with_cumulative_counts` output for the value at 1-based ascending `position`."""
    return f"{position} BETWEEN rows_below + 1 AND rows_below + rows"


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `position` (1-based row number in the group) and `group_rows` (group size). `order_by` must have no ties.

    Rows are sorted globally, numbered within each partition, and offset using the partition sizes. The sorted rows
    are checkpointed because both steps must see the same partitioning.
    """
    numbered_df = materialize(
        df.orderBy(*group_cols, *order_by).withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        numbered_df.groupBy(*group_cols, "part")
        .agg(expr("count(*) AS part_rows"), expr("max(serial) AS last_serial"))
        .withColumns(
            {
                "through_part": F.sum("part_rows").over(group_window.orderBy("part")),
                "group_rows": F.sum("part_rows").over(group_window),
            }
        )
    )
    return null_safe_join(numbered_df, offsets_df, [*group_cols, "part"]).selectExpr(
        *df.columns, "through_part - (last_serial - serial) AS position", "group_rows"
    )
