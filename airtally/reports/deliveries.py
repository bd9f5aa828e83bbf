"""Data quality checks on feed deliveries and on the raw and staging tables built from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, explode, lag, lit, unix_date

from airtally.functions.dates import (
    SNAPSHOT_LAG_DAYS,
    first_run_to_see,
    week_end,
    weekday,
)
from airtally.functions.keys import prepend_key_hash
from airtally.functions.measures import mask_measure, total
from airtally.operators.events import HAS_DAY_KEY, HAS_MSISDN, deduplicate_events
from airtally.operators.joins import union_by_name
from airtally.scopes import NUMBER_COLUMN, SUBSCRIBER_KEYS
from airtally.sources.delimited import IS_DATA_LINE, MALFORMED
from airtally.sources.feeds import FEEDS, with_feed_layout


def reject_report(parsed: DataFrame) -> DataFrame:
    """Return the distinct malformed lines of each file, with their cause and occurrence count (`copies`)."""
    malformed = parsed.filter(f"outcome = '{MALFORMED}'")
    return malformed.groupBy("file_name", "load_date", "line_text", "cause").agg(
        F.expr("count(*) AS copies")
    )


def stale_deliveries(lines: DataFrame) -> DataFrame:
    """Classify each feed's daily file as `fresh`, `missing` or `stale` (every line was in the previous delivery).

    A window finds the delivery in which each distinct line last appeared, which avoids a self-join on the previous
    file. Lines are pre-aggregated before the shuffle, and later steps process only a few rows per file.
    """
    line_window = Window.partitionBy(
        *prepend_key_hash("file_name", "line_text")
    ).orderBy("load_date")
    file_window = Window.partitionBy("file_name").orderBy(unix_date("load_date"))
    prior_days_window = file_window.rangeBetween(Window.unboundedPreceding, -1)
    delivered = (
        with_feed_layout(lines)
        .filter(IS_DATA_LINE)
        .groupBy("file_name", "line_text", "load_date")
        .agg(F.expr("count(*) AS copies"))
        .withColumn("last_seen", lag("load_date").over(line_window))
        .groupBy("file_name", "load_date", "last_seen")
        .agg(F.expr("sum(copies) AS copies"))
        .withColumn("previous_delivery", F.max("load_date").over(prior_days_window))
    )
    expected = (
        lines.agg(F.expr("sequence(min(load_date), max(load_date)) AS days"))
        .selectExpr("explode(days) AS load_date")
        .withColumn("file_name", explode(lit([feed.file_name for feed in FEEDS])))
    )
    status_sql = "CASE WHEN data_lines = 0 THEN 'missing' WHEN repeated_lines = data_lines THEN 'stale' ELSE 'fresh' END"
    return (
        union_by_name([delivered, expected])
        .groupBy("file_name", "load_date")
        .agg(
            total("copies").alias("data_lines"),
            total(mask_measure("last_seen = previous_delivery", "copies")).alias(
                "repeated_lines"
            ),
        )
        .selectExpr("*", f"{status_sql} AS status")
    )


def lateness_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the delay in days between billing day and first load, per event table and week.

    `after_weekly_run` counts the events that arrived too late for their week's run. The 95th percentile is exact,
    computed from the cumulative counts per delay.
    """
    events = union_by_name(
        deduplicate_events(df, ["day_key", "load_date"], HAS_DAY_KEY).withColumn(
            "table_name", lit(name)
        )
        for name, df in tables.items()
    )
    week_window = Window.partitionBy("table_name", "domingo")
    delay_counts = (
        events.withColumns(
            {"domingo": week_end("day_key"), "first_run": first_run_to_see("load_date")}
        )
        .groupBy(
            "table_name", "domingo", datediff("load_date", "day_key").alias("delay")
        )
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count_if(first_run > domingo) AS missed"),
        )
        .withColumns(
            {
                "so_far": F.sum("events").over(week_window.orderBy("delay")),
                "in_week": F.sum("events").over(week_window),
            }
        )
    )
    return delay_counts.groupBy("table_name", "domingo").agg(
        F.expr("sum(events) AS events"),
        F.sum(mask_measure(f"delay <= {SNAPSHOT_LAG_DAYS}", "events", 0)).alias(
            "within_two_days"
        ),
        F.expr("sum(missed) AS after_weekly_run"),
        F.min(mask_measure("so_far * 100 >= in_week * 95", "delay")).alias("p95_delay"),
        F.expr("max(delay) AS max_delay"),
    )


def unknown_subscribers(
    tables: Mapping[str, DataFrame], snapshots: DataFrame
) -> DataFrame:
    """Return the subscribers in each event table that do not appear in any snapshot.

    `known_elsewhere` means that the MSISDN is listed under another market, which suggests a wrong market id rather
    than a missing subscriber. Rows are aggregated to one per table and subscriber before the window functions run.
    """
    events = union_by_name(
        deduplicate_events(df, [*SUBSCRIBER_KEYS, "day_key"], HAS_MSISDN).withColumn(
            "table_name", lit(name)
        )
        for name, df in tables.items()
    )
    in_snapshots = F.expr("any(table_name IS NULL)")
    return (
        union_by_name([events, snapshots.filter(HAS_MSISDN).select(*SUBSCRIBER_KEYS)])
        .groupBy("table_name", *SUBSCRIBER_KEYS)
        .agg(
            F.expr("count(*) AS events"),
            F.expr("min(day_key) AS first_day"),
            F.expr("max(day_key) AS last_day"),
        )
        .withColumn(
            "known_elsewhere", in_snapshots.over(Window.partitionBy(NUMBER_COLUMN))
        )
        .withColumn("known", in_snapshots.over(Window.partitionBy(*SUBSCRIBER_KEYS)))
        .filter("NOT known")
        .drop("known")
    )


def staging_quality(recharge_stage: DataFrame, pack_stage: DataFrame) -> DataFrame:
    """Count rows that would silently distort the weekly features, per staging table and rule. A row may fail several."""
    weekday_rule = {
        "wrong_dia": "day_key IS NOT NULL AND dia IS DISTINCT FROM true_dia"
    }
    recharge_rules = _build_staging_rules("cantidad", "monto") | weekday_rule
    pack_rules = _build_staging_rules("pack_cantidad", "pack_monto")
    return union_by_name(
        [
            _count_rule_violations(
                "recharge_stage",
                recharge_stage,
                [*SUBSCRIBER_KEYS, "day_key"],
                recharge_rules,
            ),
            _count_rule_violations(
                "pack_stage",
                pack_stage,
                [*SUBSCRIBER_KEYS, "day_key", "pack_type"],
                pack_rules,
            ),
        ]
    )


def _build_staging_rules(count_column: str, amount_column: str) -> dict[str, str]:
    return {
        "missing_key": "lnofbsn_id IS NULL OR msisdn IS NULL",
        "missing_date": "domingo IS NULL OR day_key IS NULL",
        "wrong_week": "domingo != true_domingo",
        "bad_count": f"{count_column} IS NULL OR {count_column} <= 0",
        "bad_amount": f"{amount_column} IS NULL OR {amount_column} < 0",
    }


def _count_rule_violations(
    table_name: str, stage: DataFrame, grain: Sequence[str], rules: Mapping[str, str]
) -> DataFrame:
    """Count the violations of each rule in a single scan, reporting duplicates on `grain` as `extra_row`."""
    violation_exprs = {
        rule: f"count_if({condition})" for rule, condition in rules.items()
    }
    violation_exprs["extra_row"] = "count(*) - 1"
    return (
        stage.withColumns(
            {"true_domingo": week_end("day_key"), "true_dia": weekday("day_key")}
        )
        .groupBy(*grain)
        .agg(
            F.expr("count(*) AS checked_rows"),
            *[F.expr(f"{expr} AS {rule}") for rule, expr in violation_exprs.items()],
        )
        .agg(*[total(name).alias(name) for name in ("checked_rows", *violation_exprs)])
        .unpivot("checked_rows", list(violation_exprs), "rule", "failed_rows")
        .select(
            lit(table_name).alias("table_name"), "rule", "checked_rows", "failed_rows"
        )
    )
