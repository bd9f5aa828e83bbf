"""Evaluate weekly `risk` scores against `no_recharge` labels. Metrics are exact, and no task processes a whole week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, try_divide

from airtally.operators.ranks import with_row_number, with_cumulative_counts
from airtally.scopes import NUMBER_COLUMN


def with_deciles(scored: DataFrame) -> DataFrame:
    """Add each row's `decile` within its week, from 1 (highest risk) to 10. Ties are broken by phone number."""
    ranked = with_row_number(scored, ["domingo"], [desc("risk"), NUMBER_COLUMN])
    return ranked.selectExpr(
        *scored.columns, "int(1 + 10 * (position - 1) DIV group_rows) AS decile"
    )


def compute_weekly_metrics(scored: DataFrame) -> DataFrame:
    """Compute each week's mean squared error and ROC AUC. The AUC is null unless both classes are present.

    The AUC is derived from the rank sum of lapsed subscribers. Tied scores get their average rank and so count as half.
    """
    score_counts = scored.groupBy("domingo", col("risk").alias("value")).agg(
        expr("count(*) AS rows"), expr("count_if(no_recharge) AS lapsed")
    )
    return (
        with_cumulative_counts(score_counts, ["domingo"])
        .groupBy("domingo")
        .agg(
            expr("sum(rows) AS subscribers"),
            expr("sum(lapsed) AS lapsed"),
            expr("sum(lapsed * (rows_below + (rows + 1) / 2)) AS rank_sum"),
            expr(
                "sum(lapsed * pow(1 - value, 2) + (rows - lapsed) * pow(value, 2)) / sum(rows) AS mse"
            ),
        )
        .selectExpr(
            "domingo",
            "subscribers",
            "lapsed",
            "try_divide(try_divide(rank_sum, lapsed) - (lapsed + 1) / 2, subscribers - lapsed) AS auc",
            "mse",
        )
    )


def compute_decile_lift(ranked: DataFrame) -> DataFrame:
    """Compute `lift` per week and decile: the decile's lapse rate divided by the week's overall lapse rate."""
    week_window = Window.partitionBy("domingo")
    weekly_rate = F.sum("lapsed").over(week_window) / F.sum("subscribers").over(
        week_window
    )
    return (
        ranked.groupBy("domingo", "decile")
        .agg(expr("count(*) AS subscribers"), expr("count_if(no_recharge) AS lapsed"))
        .withColumn("lift", try_divide(expr("lapsed / subscribers"), weekly_rate))
    )
