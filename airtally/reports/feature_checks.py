"""Exact checks on feature tables before modelling: distributions, drift, correlation and predictive power."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, explode, first, get, lit
from pyspark.sql.types import NumericType

from airtally.operators.joins import union_by_name
from airtally.operators.ranks import (
    contains_position_sql,
    value_counts,
    with_cumulative_counts,
)
from airtally.runtime import materialize
from airtally.scopes import MARKET_COLUMN

DRIFT_BINS = 10
# Mathematically equal means can differ by this much, depending on floating-point summation order.
_ROUNDING_TOLERANCE = 1e-13


def get_numeric_features(table: DataFrame) -> list[str]:
    """Return the numeric column names of a feature table, excluding the market id."""
    return [
        field.name
        for field in table.schema
        if isinstance(field.dataType, NumericType) and field.name != MARKET_COLUMN
    ]


def _unpivot_features(
    table: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    cast_df = table.selectExpr(
        *id_columns, *[f"double({name}) AS {name}" for name in features]
    )
    return cast_df.unpivot(list(id_columns), None, "feature", "value")


def feature_profile(*tables: DataFrame) -> DataFrame:
    """Compute null and zero counts, range, mean, median and sample standard deviation for every numeric feature.

    All statistics are derived from the value counts, which the median needs anyway. Spark's built-in exact median
    would hold all of a feature's values in a single task's memory.
    """
    values = union_by_name(
        _unpivot_features(table, get_numeric_features(table)) for table in tables
    )
    counts = materialize(value_counts(values, ["feature"]))
    median_condition = f"{contains_position_sql('(group_rows + 1) DIV 2')} OR {contains_position_sql('group_rows DIV 2 + 1')}"
    medians = (
        with_cumulative_counts(counts.filter("value IS NOT NULL"), ["feature"])
        .filter(median_condition)
        .groupBy("feature")
        .agg(avg("value").alias("median_value"))
    )
    feature_names = [name for table in tables for name in get_numeric_features(table)]
    all_features = counts.sparkSession.range(1).select(
        explode(lit(feature_names)).alias("feature"), F.expr("0L AS rows")
    )
    # Center on the median before squaring to keep the variance numerically stable for large, nearly constant values.
    stats = (
        union_by_name([counts, all_features])
        .join(broadcast(medians), "feature", "left")
        .selectExpr("*", "value - median_value AS offset")
        .groupBy("feature", "median_value")
        .agg(
            F.expr("sum(rows) AS total_rows"),
            F.expr("sum(if(value IS NULL, 0, rows)) AS filled"),
            F.expr("sum(if(value = 0, rows, 0)) AS zero_rows"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("sum(rows * offset) AS offsets"),
            F.expr("sum(rows * offset * offset) AS squares"),
        )
    )
    return stats.selectExpr(
        "feature",
        "total_rows",
        "total_rows - filled AS null_rows",
        "zero_rows",
        "min_value",
        "max_value",
        "median_value + try_divide(offsets, filled) AS mean_value",
        "median_value",
        "sqrt(try_divide(squares - try_divide(offsets * offsets, filled), filled - 1)) AS stddev_value",
    )


def feature_drift(
    weekly_df: DataFrame, features: Sequence[str], baseline: date
) -> DataFrame:
    """Compute each feature's population stability index (`psi`) against the `baseline` week, for every later week.

    Bins are the baseline week's deciles. Each bin gets a pseudocount of 0.5 so that an empty bin does not make the
    index infinite. The decile edges, one row per feature, are broadcast.
    """
    values = _unpivot_features(
        weekly_df.filter(col("domingo") >= baseline), features, "domingo"
    )
    counts = materialize(value_counts(values, ["feature", "domingo"]))
    edge_exprs = [
        f"min(value) FILTER (WHERE {DRIFT_BINS} * (rows_below + rows) >= {edge_index} * group_rows)"
        for edge_index in range(1, DRIFT_BINS)
    ]
    deciles = (
        with_cumulative_counts(counts.filter(col("domingo") == baseline), ["feature"])
        .groupBy("feature")
        .agg(F.expr(f"array({', '.join(edge_exprs)}) AS edges"))
    )
    share_exprs = [
        f"(sum(if(bin = {bin_index}, rows, 0)) + 0.5D) / (sum(rows) + 0.5D * {DRIFT_BINS})"
        for bin_index in range(DRIFT_BINS)
    ]
    psi_sql = "aggregate(zip_with(shares, expected, (p, q) -> (p - q) * ln(p / q)), 0D, (sum, term) -> sum + term)"
    return (
        counts.join(broadcast(deciles), "feature")
        .selectExpr("*", "size(filter(edges, edge -> edge < value)) AS bin")
        .groupBy("feature", "domingo")
        .agg(
            F.expr("sum(rows) AS subscribers"),
            F.expr(f"array({', '.join(share_exprs)}) AS shares"),
        )
        .withColumn(
            "expected",
            first("shares").over(Window.partitionBy("feature").orderBy("domingo")),
        )
        .filter(col("domingo") > baseline)
        .selectExpr("feature", "domingo", "subscribers", f"{psi_sql} AS psi")
    )


def feature_correlations(table: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric features, over the rows where both are non-null.

    A signed log transform is applied first so that resellers do not dominate the result. The column pairs are fixed
    by the schema. Each task partially aggregates its rows into one set of moments per pair, so only those are shuffled.
    """
    feature_names = sorted(get_numeric_features(table))
    signed_logs_sql = ", ".join(
        f"signum({name}) * log1p(abs({name}))" for name in feature_names
    )
    index_pairs_sql = ", ".join(
        f"struct({a} AS a, {b} AS b)"
        for a, b in combinations(range(len(feature_names)), 2)
    )
    column_pairs_sql = f"inline(array({index_pairs_sql}))"
    both_have_variance = (
        f"least(max(x) - min(x), max(y) - min(y)) > {_ROUNDING_TOLERANCE}"
    )
    correlations = (
        table.selectExpr(f"array({signed_logs_sql}) AS damped")
        .selectExpr("damped", column_pairs_sql)
        .selectExpr("a", "b", "damped[a] AS x", "damped[b] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr(
                f"if({both_have_variance}, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL) AS correlation"
            ),
        )
    )
    name_array = lit(feature_names)
    return (
        table.sparkSession.range(1)
        .selectExpr(column_pairs_sql)
        .join(correlations, ["a", "b"], "left")
        .select(
            get(name_array, "a").alias("feature_a"),
            get(name_array, "b").alias("feature_b"),
            F.expr("coalesce(pairs, 0) AS pairs"),
            "correlation",
        )
    )


def predictive_power(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's univariate AUC for predicting `no_recharge`.

    `auc` is the fraction of (lapsed, non-lapsed) row pairs in which the lapsed row has the lower value, with ties
    counting half. It is null if either class is empty. A null feature value means no activity and ranks lowest.
    Values are rounded to six decimals so that floating-point summation order does not affect the ranking. Pairs are
    counted from the rank sum of the lapsed rows (Mann-Whitney U), which needs only the value counts.
    """
    label_counts = (
        _unpivot_features(labelled_df, features, "no_recharge")
        .groupBy("feature", "value", "no_recharge")
        .count()
    )
    counts = materialize(
        label_counts.groupBy("feature", F.round("value", 6).alias("value")).agg(
            F.expr("sum(count) AS rows"),
            F.expr("sum(if(no_recharge, count, 0)) AS lapsed"),
        )
    )
    all_features = labelled_df.sparkSession.range(1).select(
        explode(lit(list(features))).alias("feature")
    )
    ranked = with_cumulative_counts(counts.filter("value IS NOT NULL"), ["feature"])
    sum_exprs = {
        "total_rows": "rows",
        "lapsed_rows": "lapsed",
        "null_rows": "if(value IS NULL, rows, 0)",
        "null_lapsed_rows": "if(value IS NULL, lapsed, 0)",
        "ranks": "lapsed * (zeroifnull(rows_below) + (rows + 1) / 2)",
    }
    # Nulls and non-null values were ranked separately, so offset the non-null ranks by the null count.
    mean_rank_sql = "try_divide(ranks + double(lapsed_rows - null_lapsed_rows) * null_rows, lapsed_rows)"
    auc_sql = f"1 - try_divide({mean_rank_sql} - (lapsed_rows + 1) / 2, total_rows - lapsed_rows)"
    return (
        union_by_name([ranked, counts.filter("value IS NULL"), all_features])
        .groupBy("feature")
        .agg(
            *[
                F.expr(f"zeroifnull(sum({expr})) AS {name}")
                for name, expr in sum_exprs.items()
            ]
        )
        .selectExpr("* EXCEPT (ranks)", f"{auc_sql} AS auc")
    )
