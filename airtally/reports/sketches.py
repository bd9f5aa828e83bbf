"""Approximate aggregations using fixed-size sketches, for metrics whose exact value would shuffle every MSISDN."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from airtally.functions.dates import week_end
from airtally.operators.events import HAS_MSISDN, get_valid_payments
from airtally.operators.joins import union_by_name
from airtally.scopes import MARKET_COLUMN, NUMBER_COLUMN

# 2**14 registers: 16 kB per sketch at most, and a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
TICKET_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# Tracking this many MSISDNs bounds the error of each estimated count to 0.1% of the total row count.
MAX_TRACKED_NUMBERS = 3000
HEAVY_HITTER_MIN_SHARE = 0.004
# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 512


def weekly_recharger_sketches(topups: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the MSISDNs that recharged, per market and week."""
    # Hash first because the sketch ignores empty strings, which count as valid MSISDNs here.
    sketch = hll_sketch_agg(xxhash64(NUMBER_COLUMN), DISTINCT_SKETCH_BITS)
    recharges = get_valid_payments(topups, [MARKET_COLUMN, NUMBER_COLUMN, "day_key"])
    return recharges.groupBy(MARKET_COLUMN, week_end("day_key").alias("domingo")).agg(
        sketch.alias("sketch")
    )


def rolling_rechargers(
    sketches: DataFrame, window_sizes: Sequence[int] = (1, 4, 12)
) -> DataFrame:
    """Estimate distinct MSISDNs over the `window_sizes` weeks ending at each sketched week, without reading events."""
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(if(weeks_back < {num_weeks}, sketch, NULL))) AS rechargers_{num_weeks}w"
        )
        for num_weeks in window_sizes
    ]
    return (
        sketches.selectExpr(
            "*", f"explode(sequence(0, {max(window_sizes) - 1})) AS weeks_back"
        )
        .groupBy(MARKET_COLUMN, expr("date_add(domingo, 7 * weeks_back) AS domingo"))
        .agg(expr("min(weeks_back) = 0 AS has_recharges"), *estimates)
        .filter("has_recharges")
        .drop("has_recharges")
    )


def ticket_quantiles(topups: DataFrame) -> DataFrame:
    """Estimate recharge amount quantiles per market and week. Results are observed amounts, never interpolated."""
    quantiles = percentile_approx(
        expr("double(amount)"), list(TICKET_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_valid_payments(topups, [MARKET_COLUMN, "day_key", "amount"])
        .groupBy(MARKET_COLUMN, week_end("day_key").alias("domingo"))
        .agg(expr("count(*) AS recharges"), quantiles.alias("quantiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            *[f"quantiles[{i}] AS {name}" for i, name in enumerate(TICKET_QUANTILES)],
        )
    )


def heavy_hitters(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find the MSISDNs with an estimated 0.4% or more of a raw table's rows, in a single scan.

    The frequent-items sketch never underestimates, and its error bound does not depend on row order. Every MSISDN
    with at least 0.5% of the rows is therefore returned, and none with less than 0.3%.
    """
    msisdns = union_by_name(
        df.select(lit(name).alias("table_name"), NUMBER_COLUMN)
        for name, df in tables.items()
    )
    return (
        msisdns.filter(HAS_MSISDN)
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("table_name", "merge_group")
        .agg(
            expr(
                f"approx_top_k_accumulate({NUMBER_COLUMN}, {MAX_TRACKED_NUMBERS}) AS sketch"
            ),
            expr("count(*) AS rows"),
        )
        .groupBy("table_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_NUMBERS}) AS sketch"),
            expr("sum(rows) AS total_rows"),
        )
        .selectExpr(
            "table_name",
            f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_NUMBERS}))",
            "total_rows",
        )
        .toDF("table_name", NUMBER_COLUMN, "estimated_rows", "total_rows")
        .filter(f"estimated_rows >= {HEAVY_HITTER_MIN_SHARE} * total_rows")
    )
