"""Detect anomalous subscriber weeks and rank them for manual review.

The baseline has two parts. A subscriber's expected week is the mean of their other active weeks, shrunk towards the
global mean, so a reseller's usual volume is not flagged. The covariance of the residuals then captures how measures
normally vary together: more packs along with more top-ups is normal, while more packs without them is not.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, log1p

from airtally.functions.dates import week_end
from airtally.functions.keys import prepend_key_hash
from airtally.functions.measures import to_cents
from airtally.operators.events import HAS_MSISDN, deduplicate_events, get_valid_payments
from airtally.operators.joins import union_by_name
from airtally.operators.ranks import with_row_number
from airtally.periods import Period
from airtally.runtime import materialize
from airtally.scopes import MARKET_COLUMN, NUMBER_COLUMN, SUBSCRIBER_KEYS

MEASURES = {
    "recharge_count": "count(recharge)",
    "recharge_amount": "zeroifnull(sum(recharge)) / 100",
    "pack_count": "count(pack)",
    "pack_amount": "zeroifnull(sum(pack)) / 100",
    "credit_amount": "sum(greatest(adjustment, 0)) / 100",
    "debit_amount": "sum(greatest(-adjustment, 0)) / 100",
    "alert_count": "count(alert)",
}
# Weight of the global mean in a subscriber's expected week, as an equivalent number of their own weeks.
PRIOR_WEEKS = 1
# Added to every variance. Adjustments are rare and have low variance, so even small ones would otherwise be flagged.
VARIANCE_FLOOR = 0.25
# With seven normally distributed measures, fewer than one week in a thousand reaches this Mahalanobis distance.
ANOMALY_THRESHOLD = 5.0


def aggregate_weekly_activity(
    topups: DataFrame,
    packs: DataFrame,
    adjustments: DataFrame,
    alerts: DataFrame,
    observed: Period,
) -> DataFrame:
    """Aggregate the `MEASURES` for every subscriber and week with an event in any feed."""
    key_columns = [*SUBSCRIBER_KEYS, "day_key"]
    monetary_events = {
        "recharge": get_valid_payments(topups, [*key_columns, "amount"], observed),
        "pack": get_valid_payments(packs, [*key_columns, "amount"], observed),
        "adjustment": deduplicate_events(
            adjustments, [*key_columns, "amount"], HAS_MSISDN, days=observed
        ),
    }
    events = [
        df.select(*key_columns, to_cents("amount").alias(event_type))
        for event_type, df in monetary_events.items()
    ]
    events.append(
        deduplicate_events(alerts, key_columns, HAS_MSISDN, days=observed).withColumn(
            "alert", lit(True)
        )
    )
    measures = [expr(f"{aggregate} AS {name}") for name, aggregate in MEASURES.items()]
    return (
        union_by_name(events)
        .groupBy(MARKET_COLUMN, week_end("day_key").alias("domingo"), NUMBER_COLUMN)
        .agg(*measures)
    )


def score_weeks(activity: DataFrame) -> DataFrame:
    """Add `score`, the Mahalanobis distance from the expected week, and `cause`, the measure contributing most to it."""
    subscriber_window = Window.partitionBy(*prepend_key_hash(*SUBSCRIBER_KEYS))
    weeks = materialize(
        activity.withColumns(
            {"other_weeks": count("*").over(subscriber_window) - 1}
            | {
                f"others_{name}": F.sum(log1p(name)).over(subscriber_window)
                - log1p(name)
                for name in MEASURES
            }
        )
    )
    global_means = weeks.selectExpr(
        *[f"coalesce(avg(log1p({name})), 0)" for name in MEASURES]
    ).first()
    residuals = weeks.selectExpr(
        *activity.columns,
        *[
            f"log1p({name}) - (others_{name} + {PRIOR_WEEKS * mean!r}D) / (other_weeks + {PRIOR_WEEKS}) AS off_{name}"
            for name, mean in zip(MEASURES, global_means)
        ],
    )
    contributions = []
    for name, weights in zip(MEASURES, _precision_matrix(residuals)):
        weighted_sum = " + ".join(
            f"{weight!r}D * off_{other}" for other, weight in zip(MEASURES, weights)
        )
        contributions.append(f"off_{name} * ({weighted_sum}) AS part_{name}")
    contribution_structs = ", ".join(
        f"struct(part_{name} AS part, '{name}' AS measure)" for name in MEASURES
    )
    return residuals.selectExpr(*activity.columns, *contributions).selectExpr(
        *activity.columns,
        f"sqrt(greatest({' + '.join(f'part_{name}' for name in MEASURES)}, 0)) AS score",
        f"greatest({contribution_structs}).measure AS cause",
    )


def rank_weeks(scored: DataFrame, min_score: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Rank subscribers by score within each week (`place`) and flag scores of at least `min_score` as `unusual`."""
    ranked = with_row_number(
        scored, ["domingo"], [desc("score"), *SUBSCRIBER_KEYS]
    ).withColumnRenamed("position", "place")
    is_anomaly = (col("score") >= min_score).alias("unusual")
    return ranked.select(
        "domingo", "place", *SUBSCRIBER_KEYS, "score", is_anomaly, "cause", *MEASURES
    )


def _precision_matrix(residuals: DataFrame) -> list[list[float]]:
    covariance_exprs = [
        f"coalesce(avg(off_{row} * off_{column}), 0)"
        for row in MEASURES
        for column in MEASURES
    ]
    covariance = np.reshape(
        residuals.selectExpr(*covariance_exprs).first(), (len(MEASURES), len(MEASURES))
    )
    return np.linalg.inv(covariance + VARIANCE_FLOOR * np.eye(len(MEASURES))).tolist()
