"""Revenue reports by market, segment and subscriber."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, last, lit, row_number

from airtally.functions.dates import week_end
from airtally.functions.keys import KEY_HASH, prepend_key_hash
from airtally.functions.measures import sum_money, average_ticket, total
from airtally.operators.events import (
    HAS_DAY_KEY,
    HAS_MSISDN,
    deduplicate_events,
    get_valid_payments,
)
from airtally.operators.joins import null_safe_join, join_group_summary, union_by_name
from airtally.operators.ranks import value_counts, with_cumulative_counts
from airtally.periods import QUARTER_DAYS, Period
from airtally.runtime import materialize
from airtally.scopes import MARKET_COLUMN, NUMBER_COLUMN, SUBSCRIBER_KEYS

_DAY_AMOUNT_COLUMNS = (*SUBSCRIBER_KEYS, "day_key", "amount")

MAX_SCORE = 5
# The expression ranked for each score, signed so that higher is better.
_RFM_EXPRESSIONS = {
    "recency": "-recency_days",
    "frequency": "recharges",
    "amount": "amount",
}


def rfm_scores(topups: DataFrame, cutoff: date) -> DataFrame:
    """Score the recency, frequency and amount of twelve weeks of recharges from 1 to 5 within each market.

    A score is the subscriber's quintile in the market, based on the number of subscribers with strictly worse values,
    so ties get the same score. Exact score thresholds are computed from value counts, and only one row per market is
    joined back to the subscribers.
    """
    subscriber_metrics = materialize(
        get_valid_payments(
            topups, _DAY_AMOUNT_COLUMNS, Period.ending(cutoff, QUARTER_DAYS)
        )
        .groupBy(*SUBSCRIBER_KEYS)
        .agg(
            F.expr(f"datediff(DATE '{cutoff}', max(day_key)) AS recency_days"),
            F.expr("count(*) AS recharges"),
            total("amount").alias("amount"),
        )
    )
    measures = subscriber_metrics.selectExpr(
        MARKET_COLUMN, *[f"{expr} AS {name}" for name, expr in _RFM_EXPRESSIONS.items()]
    )
    values = measures.unpivot(MARKET_COLUMN, list(_RFM_EXPRESSIONS), "measure", "value")
    scored_values = with_cumulative_counts(
        value_counts(values, [MARKET_COLUMN, "measure"]), [MARKET_COLUMN, "measure"]
    ).selectExpr("*", f"1 + {MAX_SCORE} * rows_below DIV group_rows AS score")
    threshold_aggs, score_exprs = [], []
    for name, expr in _RFM_EXPRESSIONS.items():
        indicator_exprs = []
        for score in range(2, MAX_SCORE + 1):
            threshold_aggs.append(
                F.expr(
                    f"min(if(measure = '{name}' AND score >= {score}, value, NULL)) AS {name}_{score}"
                )
            )
            indicator_exprs.append(f"if({expr} >= {name}_{score}, 1, 0)")
        score_exprs.append(f"1 + {' + '.join(indicator_exprs)} AS {name}_score")
    thresholds = scored_values.groupBy(MARKET_COLUMN).agg(*threshold_aggs)
    return join_group_summary(
        subscriber_metrics, thresholds, [MARKET_COLUMN]
    ).selectExpr(
        *SUBSCRIBER_KEYS,
        "recency_days",
        "recharges",
        "double(amount) AS amount",
        *score_exprs,
    )


def top_rechargers(topups: DataFrame, places: int) -> DataFrame:
    """Return the top `places` MSISDNs by recharge amount per market and week, with their `share` of the total.

    Spark applies the rank limit within each task before the window shuffle, so no task sorts a whole market.
    """
    group_keys = [MARKET_COLUMN, "domingo"]
    msisdn_totals = (
        get_valid_payments(topups, _DAY_AMOUNT_COLUMNS)
        .groupBy(MARKET_COLUMN, week_end("day_key").alias("domingo"), NUMBER_COLUMN)
        .agg(F.expr("count(*) AS recharges"), total("amount").alias("amount"))
    )
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("amount"), NUMBER_COLUMN)
    )
    top_msisdns = msisdn_totals.withColumn("place", rank).filter(f"place <= {places}")
    # Referencing the same columns as the ranking lets both branches reuse one shuffle.
    market_totals = msisdn_totals.groupBy(*group_keys).agg(
        sum_money("amount", where="recharges > 0").alias("market_amount")
    )
    return null_safe_join(top_msisdns, market_totals, group_keys).selectExpr(
        *group_keys,
        "place",
        NUMBER_COLUMN,
        "recharges",
        "double(amount) AS amount",
        "amount / market_amount AS share",
    )


def market_dashboard(
    topups: DataFrame, packs: DataFrame, adjustments: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Aggregate weekly metrics from all four feeds per market, plus a rollup row flagged `all_markets`.

    An MSISDN active in two markets counts once in the rollup, so its distinct counts are not the sum of the market rows.
    """
    events = union_by_name(
        [
            get_valid_payments(topups, _DAY_AMOUNT_COLUMNS).withColumnRenamed(
                "amount", "recharge"
            ),
            get_valid_payments(packs, _DAY_AMOUNT_COLUMNS).withColumnRenamed(
                "amount", "pack"
            ),
            deduplicate_events(
                adjustments, _DAY_AMOUNT_COLUMNS, HAS_MSISDN, HAS_DAY_KEY
            ).withColumnRenamed("amount", "adjustment"),
            deduplicate_events(
                alerts, [*SUBSCRIBER_KEYS, "day_key"], HAS_MSISDN, HAS_DAY_KEY
            ).withColumn("alert", lit(True)),
        ]
    )
    subscriber_totals = events.groupBy(
        week_end("day_key").alias("domingo"), *SUBSCRIBER_KEYS
    ).agg(
        *[
            F.expr(f"count({event_type}) AS {event_type}s")
            for event_type in ("recharge", "pack", "alert")
        ],
        *[
            sum_money(event_type).alias(f"{event_type}_amount")
            for event_type in ("recharge", "pack")
        ],
        total("adjustment").alias("adjustment_amount"),
    )
    # To deduplicate the rollup, count each MSISDN only in the first market where it recharged or bought packs.
    msisdn_window = Window.partitionBy(
        *prepend_key_hash("domingo", NUMBER_COLUMN)
    ).orderBy(MARKET_COLUMN)
    market_totals = (
        subscriber_totals.withColumns(
            {
                f"{name}_so_far": F.sum(name).over(msisdn_window)
                for name in ("recharges", "packs")
            }
        )
        .groupBy("domingo", MARKET_COLUMN)
        .agg(
            *[
                total(name).alias(name)
                for name in ("recharges", "alerts", "adjustment_amount")
            ],
            *[
                sum_money(name).alias(name)
                for name in ("recharge_amount", "pack_amount")
            ],
            F.expr("count_if(recharges > 0) AS rechargers"),
            F.expr(
                "count_if(recharges > 0 AND recharges = recharges_so_far) AS first_rechargers"
            ),
            F.expr("count_if(packs > 0) AS pack_buyers"),
            F.expr("count_if(packs > 0 AND packs = packs_so_far) AS first_pack_buyers"),
        )
    )
    return (
        market_totals.selectExpr("*", "explode(array(false, true)) AS all_markets")
        .groupBy(
            "domingo",
            "all_markets",
            F.expr(f"if(all_markets, NULL, {MARKET_COLUMN}) AS {MARKET_COLUMN}"),
        )
        .agg(
            F.sum("recharges").alias("recharges"),
            sum_money("recharge_amount").alias("recharge_amount"),
            average_ticket(sum_money("recharge_amount"), F.sum("recharges")).alias(
                "ticket"
            ),
            F.expr("sum(if(all_markets, first_rechargers, rechargers)) AS rechargers"),
            F.expr(
                "sum(if(all_markets, first_pack_buyers, pack_buyers)) AS pack_buyers"
            ),
            sum_money("pack_amount").alias("pack_amount"),
            total("adjustment_amount").cast("double").alias("adjustment_amount"),
            F.sum("alerts").alias("alerts"),
        )
    )


def segment_revenue(topups: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate weekly recharges by market and by the subscriber's segment as of the recharge day.

    The segment comes from the latest snapshot on or before that day; `matched` is false if there is none. Snapshots
    and recharges are unioned and aggregated to one row per subscriber and day, then the segment is forward-filled.
    """
    segments = snapshots.filter(HAS_MSISDN).selectExpr(
        *SUBSCRIBER_KEYS, "snapshot_date AS day_key", "segment", "true AS seen"
    )
    subscriber_window = Window.partitionBy(KEY_HASH, *SUBSCRIBER_KEYS).orderBy(
        "day_key"
    )
    daily_recharges = (
        union_by_name([get_valid_payments(topups, _DAY_AMOUNT_COLUMNS), segments])
        .groupBy(*prepend_key_hash(*SUBSCRIBER_KEYS), "day_key")
        .agg(
            F.expr("count(amount) AS recharges"),
            sum_money("amount").alias("amount"),
            F.expr("if(any(seen), struct(max(segment) AS segment), NULL) AS snapshot"),
        )
        .withColumn(
            "snapshot", last("snapshot", ignorenulls=True).over(subscriber_window)
        )
        .filter("recharges > 0")
        .selectExpr("*", "snapshot IS NOT NULL AS matched", "snapshot.segment")
    )
    group_keys = ("domingo", "matched", "segment")
    sum_aggs = (
        F.sum("recharges").alias("recharges"),
        sum_money("amount").alias("amount"),
    )
    # The window already partitioned the data by subscriber, so counting distinct rechargers needs no extra shuffle.
    return (
        daily_recharges.withColumn("domingo", week_end("day_key"))
        .groupBy(KEY_HASH, *SUBSCRIBER_KEYS, *group_keys)
        .agg(*sum_aggs)
        .groupBy(MARKET_COLUMN, *group_keys)
        .agg(*sum_aggs, F.expr("count(*) AS rechargers"))
    )
