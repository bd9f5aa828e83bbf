"""The weekly job: calendar row, active population, recharge and pack features, then the completion token.

`target` is always one scope's part of a warehouse; its scope decides what a subscriber is.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from airtally.functions.dates import parse_day_key
from airtally.functions.measures import sum_money, total
from airtally.operators import horizons, packs, recharge, staging
from airtally.operators.joins import full_outer_join, union_by_name
from airtally.operators.population import active_population
from airtally.operators.weeks import (
    WEEKLY_TOKEN,
    filter_cutoff,
    filter_token,
    find_unfinished_weeks,
)
from airtally.periods import LAPSE_DAYS, QUARTER_DAYS, Period, require_sunday
from airtally.plans import control
from airtally.runtime import run_concurrently, step
from airtally.sizing import tune_partition_settings
from airtally.sources import catalog
from airtally.sources.warehouse import Warehouse

# Number of weeks batched into one pass over the loaded data; a failure loses at most this many weeks of work.
WEEKS_PER_PASS = 26


def refresh_population(
    snapshots: DataFrame, target: Warehouse, cutoffs: Sequence[date]
) -> None:
    """Overwrite the `cutoffs` partitions of the population table."""
    target.table(catalog.POPULATION).replace_slices(
        active_population(snapshots, cutoffs, target.scope), cutoffs
    )


def stage_recharges(
    topups: DataFrame, target: Warehouse, cutoffs: Sequence[date]
) -> None:
    """Overwrite the recharge staging table with the period covering every cutoff's twelve-week lookback."""
    period = Period(Period.ending(min(cutoffs), QUARTER_DAYS).first, max(cutoffs))
    target.table(catalog.RECHARGE_STAGING).overwrite(
        staging.recharge_stage(topups, period, target.scope.keys)
    )


def stage_packs(
    purchases: DataFrame, target: Warehouse, cutoffs: Sequence[date]
) -> None:
    """Overwrite the pack staging table with data from the start of the month before the first cutoff to the last."""
    period = Period(Period.month_before(min(cutoffs)).first, max(cutoffs))
    target.table(catalog.PACK_STAGING).overwrite(
        staging.build_pack_stage(purchases, period, target.scope.keys)
    )


def refresh_recharge_features(
    stage_df: DataFrame, calendar: DataFrame, target: Warehouse, cutoffs: Sequence[date]
) -> None:
    """Overwrite the `cutoffs` partitions of the recharge feature table."""
    stage_df = (
        tune_partition_settings(stage_df, recharge.PARTIAL_AGG_GROWTH_FACTOR)
        if len(cutoffs) > 1
        else stage_df
    )
    features_df = recharge.recharge_features(
        stage_df, calendar, cutoffs, target.scope.keys
    )
    target.table(catalog.RECHARGE_FEATURES).replace_slices(features_df, cutoffs)


def refresh_pack_features(
    stage_df: DataFrame, calendar: DataFrame, target: Warehouse, cutoffs: Sequence[date]
) -> None:
    """Overwrite the `cutoffs` partitions of the pack feature table."""
    features_df = packs.pack_features(stage_df, calendar, cutoffs, target.scope.keys)
    target.table(catalog.PACK_FEATURES).replace_slices(features_df, cutoffs)


def run_weeks(source: Warehouse, target: Warehouse, cutoffs: Sequence[date]) -> None:
    """Build the weeks ending on `cutoffs` from the loaded data in `source`.

    Weeks are batched to share scans, with the same results as separate runs. The population, recharge and pack tables
    are independent and are built concurrently. A week's completion token is deleted before the first write and
    appended only after all three tables are written.

    Raises:
        ValueError: A cutoff is not a Sunday. Nothing has been written.
        StepFailed: A step failed. Rerunning completes the weeks.
    """
    for cutoff_batch in batched(
        sorted({require_sunday(cutoff) for cutoff in cutoffs}), WEEKS_PER_PASS
    ):
        _run_pass(source, target, cutoff_batch)


def _run_pass(source: Warehouse, target: Warehouse, cutoffs: Sequence[date]) -> None:
    with step("calendar"):
        control.delete_token(target, WEEKLY_TOKEN, cutoffs)
        calendar = control.refresh_calendar(target, cutoffs)

    @step("population")
    def build_population() -> None:
        refresh_population(source.read(catalog.SNAPSHOTS), target, cutoffs)

    @step("recharge features")
    def build_recharge_features() -> None:
        stage_recharges(source.read(catalog.TOPUPS), target, cutoffs)
        refresh_recharge_features(
            target.read(catalog.RECHARGE_STAGING), calendar, target, cutoffs
        )

    @step("pack features")
    def build_pack_features() -> None:
        stage_packs(source.read(catalog.PACK_PURCHASES), target, cutoffs)
        refresh_pack_features(
            target.read(catalog.PACK_STAGING), calendar, target, cutoffs
        )

    run_concurrently(
        target.spark, build_population, build_recharge_features, build_pack_features
    )
    with step("token"):
        control.append_token(target, WEEKLY_TOKEN, cutoffs)


def run_unfinished_weeks(source: Warehouse, target: Warehouse) -> list[date]:
    """Rerun all weeks that were started but have no completion token, and return their cutoffs."""
    calendar, tokens = (
        target.table(spec).read_or_empty()
        for spec in (catalog.CALENDAR, catalog.TOKENS)
    )
    cutoffs = control.get_calendar_cutoffs(find_unfinished_weeks(calendar, tokens))
    run_weeks(source, target, cutoffs)
    return cutoffs


def refresh_trend(
    recharges: DataFrame, packs_df: DataFrame, target: Warehouse, cutoff: date
) -> None:
    """Overwrite the `cutoff` partition of the trend table, using twelve weeks of staged rows or weekly features."""
    trend_df = horizons.build_trend_12w(recharges, packs_df, cutoff, target.scope.keys)
    target.table(catalog.TREND).replace_slice(trend_df, cutoff)


def refresh_window(
    snapshots: DataFrame, recharge_stage: DataFrame, target: Warehouse, start: date
) -> None:
    """Overwrite the window table partition that tracks the subscribers active on `start` over four weeks."""
    population = active_population(snapshots, [start], target.scope)
    window_df = horizons.build_window_4w(
        population, recharge_stage, start, target.scope.keys
    )
    target.table(catalog.WINDOW).replace_slice(window_df, start)


def window_start(cutoff: date) -> date:
    """Return the start date of the latest four-week window that is complete at `cutoff`."""
    return cutoff - timedelta(LAPSE_DAYS)


def run_chain(source: Warehouse, target: Warehouse, cutoff: date) -> None:
    """Run the weekly job, then refresh the trend and window tables, stopping at the first failed step."""
    require_sunday(cutoff)
    with step("week"):
        run_weeks(source, target, [cutoff])
        if not control.has_token(target, WEEKLY_TOKEN, cutoff):
            raise RuntimeError(f"the week ending {cutoff} has no {WEEKLY_TOKEN} token")
    with step("trend"):
        # The pack staging table only goes back to the previous month, so rebuild it for the twelve-week lookback.
        quarter = Period.ending(cutoff, QUARTER_DAYS)
        packs_df = staging.build_pack_stage(
            source.read(catalog.PACK_PURCHASES), quarter, target.scope.keys
        )
        refresh_trend(target.read(catalog.RECHARGE_STAGING), packs_df, target, cutoff)
    with step("window"):
        snapshots = source.read(catalog.SNAPSHOTS)
        recharges = target.read(catalog.RECHARGE_STAGING)
        refresh_window(snapshots, recharges, target, window_start(cutoff))


def read_week_overview(target: Warehouse, cutoff: date) -> DataFrame:
    """Full outer join a week's stored population and feature tables into one wide row per subscriber."""
    specs = (
        catalog.CALENDAR,
        catalog.POPULATION,
        catalog.RECHARGE_FEATURES,
        catalog.PACK_FEATURES,
    )
    calendar, population, recharges, packs_df = (
        target.table(spec).read_slices([cutoff]) for spec in specs
    )
    *market_keys, number_key = keys = target.scope.keys
    membership_df = population.selectExpr(*keys, "true AS in_population")
    return full_outer_join(
        [membership_df, recharges.drop("domingo"), packs_df.drop("domingo")], keys
    ).select(
        *market_keys,
        lit(cutoff).alias("domingo"),
        number_key,
        calendar.select("last_monthly").scalar().alias("last_monthly"),
        expr("in_population IS NOT NULL AS in_population"),
        expr(f"* EXCEPT ({', '.join(keys)}, in_population)"),
    )


def read_chain_overview(target: Warehouse, cutoff: date) -> DataFrame:
    """Full outer join the stored trend and window tables for `cutoff` into one row per subscriber."""
    trend_df = target.table(catalog.TREND).read_slices([cutoff]).drop("domingo")
    window_df = (
        target.table(catalog.WINDOW)
        .read_slices([window_start(cutoff)])
        .drop("window_start")
    )
    return full_outer_join([trend_df, window_df], target.scope.keys)


def compute_control_totals(target: Warehouse, cutoffs: Sequence[date]) -> DataFrame:
    """Compute row counts, feature sums and token counts per stored week, for reconciling a run."""
    specs = (catalog.POPULATION, catalog.RECHARGE_FEATURES, catalog.PACK_FEATURES)
    population, recharges, packs_df = (
        target.table(spec).read_slices(cutoffs) for spec in specs
    )
    tokens = filter_token(target.table(catalog.TOKENS).read_or_empty(), WEEKLY_TOKEN)
    combined_df = union_by_name(
        [
            population.selectExpr("dna_mo_key AS domingo", "true AS population_row"),
            recharges.selectExpr(
                "domingo", "cantidad", "monto", "true AS recharge_row"
            ),
            packs_df.selectExpr(
                "domingo", "pack_cantidad", "pack_monto", "true AS pack_row"
            ),
            filter_cutoff(
                tokens.select(parse_day_key("process_key").alias("domingo"), "token"),
                "domingo",
                *cutoffs,
            ),
        ]
    )
    return combined_df.groupBy("domingo").agg(
        *[
            count(f"{table}_row").alias(f"{table}_rows")
            for table in ("population", "recharge", "pack")
        ],
        total("cantidad").alias("cantidad"),
        sum_money("monto").alias("monto"),
        total("pack_cantidad").alias("pack_cantidad"),
        sum_money("pack_monto").alias("pack_monto"),
        count("token").alias("tokens"),
    )
