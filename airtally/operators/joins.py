"""Join and union helpers for DataFrames with nullable keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, pmod

from airtally.runtime import materialize

MAX_BROADCAST_ROWS = 100_000
NUM_SALT_BUCKETS = 256


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping the key columns from `left`."""
    aliases = {key: f"right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(join_condition), how).drop(
        *aliases.values()
    )


def join_group_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join each row to its group's single, narrow `summary_df` row without shuffling a whole group to one task.

    The summary is counted first and broadcast if it is small. Otherwise the join is salted: the summary is
    replicated for every salt bucket, and each group's rows are distributed across the buckets.
    """
    summary_df = materialize(summary_df)
    if summary_df.count() <= max_broadcast_rows:
        return null_safe_join(df, broadcast(summary_df), keys)
    salted_df = df.withColumn("salt", pmod(F.hash(*df.columns), NUM_SALT_BUCKETS))
    replicated_df = summary_df.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS salt"
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "salt"]).drop("salt")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a groupBy replaces a chain of outer joins with one shuffle. Null keys match, and rows with
    a hot key are partially aggregated before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Perform a full outer join in one shuffle. Inputs must have one row per key and share no non-key columns."""
    union_df = union_by_name(dfs)
    return union_df.groupBy(*keys).agg(
        *[
            expr(f"max({name}) AS {name}")
            for name in union_df.columns
            if name not in keys
        ]
    )
