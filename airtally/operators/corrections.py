"""Corrections to loaded events and published totals for duplicate and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, row_number

from airtally.functions.dates import first_run_to_see, week_end
from airtally.functions.measures import mask_measure, sum_money, total
from airtally.operators.events import get_valid_payments
from airtally.scopes import SUBSCRIBER_KEYS


def classify_duplicates(events: DataFrame, measure: str) -> DataFrame:
    """Return the distinct rows of an event table, annotated with how deduplication affects each one.

    `kept` flags an event's earliest-loaded row, `copies` is the number of occurrences to remove, and `amended` flags
    rows whose `measure` differs from the kept row's. Exact duplicates are aggregated before the shuffle, so the
    window processes at most one row per event and delivery.
    """
    event_window = Window.partitionBy("event_id").orderBy("load_date")
    return (
        events.groupBy(*events.columns)
        .agg(expr("count(*) AS occurrences"))
        .withColumns(
            {
                "delivery": row_number().over(event_window),
                "original": first(measure).over(event_window),
            }
        )
        .selectExpr(
            *events.columns,
            "delivery = 1 AS kept",
            "occurrences - if(delivery = 1, 1, 0) AS copies",
            f"{measure} IS DISTINCT FROM original AS amended",
        )
    )


def build_repair_report(classified_df: DataFrame, measure: str) -> DataFrame:
    """Summarize the rows kept and removed per load date, and how much of `measure` was double-counted."""
    return classified_df.groupBy("load_date").agg(
        expr("count_if(kept) + sum(copies) AS rows_before"),
        expr("count_if(kept) AS rows_kept"),
        expr("sum(copies) AS rows_removed"),
        F.sum(mask_measure("amended", "copies", 0)).alias("rows_amended"),
        total(mask_measure("copies > 0", f"{measure} * copies"))
        .cast("double")
        .alias("removed_amount"),
    )


def compare_published_and_restated(topups: DataFrame) -> DataFrame:
    """Return weekly recharge totals per subscriber, as published by the Monday run and restated with late arrivals."""
    is_on_time = "first_run <= domingo"
    return (
        get_valid_payments(topups, [*SUBSCRIBER_KEYS, "day_key", "amount", "load_date"])
        .withColumns(
            {"domingo": week_end("day_key"), "first_run": first_run_to_see("load_date")}
        )
        .groupBy("lnofbsn_id", "domingo", "msisdn")
        .agg(
            expr(f"count_if({is_on_time}) AS published_count"),
            sum_money("amount", where=is_on_time).alias("published_amount"),
            expr("count(*) AS restated_count"),
            sum_money("amount").alias("restated_amount"),
            expr("max(load_date) AS last_arrival"),
        )
    )
