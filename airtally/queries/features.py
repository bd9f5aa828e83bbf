"""Additional feature tables for modelling, and feature quality checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import feed_features, history, packs, recharge
from airtally.operators.training_table import build_labelled_features
from airtally.periods import Period
from airtally.queries.defaults import CUTOFF, HISTORY_WEEKS
from airtally.queries.folders import get_output_warehouse, read, read_tables
from airtally.reports import feature_checks
from airtally.scopes import BY_MARKET, SINGLE_MARKET, SUBSCRIBER_KEYS
from airtally.sources import catalog
from airtally.sources.catalog import (
    ADJUSTMENTS,
    LOW_BALANCE,
    PACK_PURCHASES,
    SNAPSHOTS,
    TOPUPS,
)
from airtally.sources.spec import TableSpec


def weekly_training_table(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Period = HISTORY_WEEKS,
    output_dir: str | None = None
) -> DataFrame:
    """Write the active subscribers of past weeks with all 41 weekly features and their four-week outcome label."""
    snapshots, topups, purchases = read_tables(
        spark, data_dir, SNAPSHOTS, TOPUPS, PACK_PURCHASES
    )
    table = get_output_warehouse(spark, output_dir, BY_MARKET).table(
        catalog.TRAINING_TABLE
    )
    table.replace_slices(
        build_labelled_features(snapshots, topups, purchases, weeks, BY_MARKET),
        weeks.sundays(),
    )
    return table.read_slices(weeks.sundays())


def subscriber_base_table(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None
) -> DataFrame:
    """Write one feature row per active subscriber, from their latest snapshot and four weeks of all four feeds."""
    input_dfs = read_tables(
        spark, data_dir, SNAPSHOTS, TOPUPS, PACK_PURCHASES, ADJUSTMENTS, LOW_BALANCE
    )
    return _write_week(
        feed_features.build_subscriber_base_table(*input_dfs, cutoff),
        catalog.BASE_TABLE,
        cutoff,
        output_dir,
    )


def no_recharge_history(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Period = HISTORY_WEEKS,
    output_dir: str | None = None
) -> DataFrame:
    """Write point-in-time recharge features per active phone number and Sunday, with the four-week outcome label."""
    table = get_output_warehouse(spark, output_dir, SINGLE_MARKET).table(
        catalog.NO_RECHARGE_HISTORY
    )
    snapshots, topups = read_tables(spark, data_dir, SNAPSHOTS, TOPUPS)
    table.replace_slices(
        history.no_recharge_history(snapshots, topups, weeks), weeks.sundays()
    )
    return table.read_slices(weeks.sundays())


def adjustment_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write credit and debit features per subscriber and week from the adjustment feed."""
    table = get_output_warehouse(spark, output_dir, BY_MARKET).table(
        catalog.ADJUSTMENT_FEATURES
    )
    table.overwrite(
        feed_features.build_adjustment_features(read(spark, data_dir, ADJUSTMENTS)),
        cluster=True,
    )
    return table.read()


def low_balance_features(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None
) -> DataFrame:
    """Write low-balance event counts per subscriber, over the same week and three bands as the recharge features."""
    features_df = feed_features.build_low_balance_features(
        read(spark, data_dir, LOW_BALANCE), cutoff
    )
    return _write_week(features_df, catalog.LOW_BALANCE_FEATURES, cutoff, output_dir)


def balance_features(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None
) -> DataFrame:
    """Write balance change features per subscriber from the week's daily snapshots."""
    features_df = feed_features.build_balance_features(
        read(spark, data_dir, SNAPSHOTS), cutoff
    )
    return _write_week(features_df, catalog.BALANCE_FEATURES, cutoff, output_dir)


def feature_profile(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Profile every numeric column of the week's per-market recharge and pack features."""
    stage_df, calendar = read_tables(
        spark, data_dir, catalog.PACK_STAGE, catalog.CALENDAR
    )
    pack_features = packs.pack_features(stage_df, calendar, [cutoff], SUBSCRIBER_KEYS)
    return feature_checks.feature_profile(
        _build_recharge_features(spark, data_dir, cutoff), pack_features
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute pairwise correlations of the week's numeric recharge features to identify redundant ones."""
    return feature_checks.feature_correlations(
        _build_recharge_features(spark, data_dir, cutoff)
    )


def feature_drift(
    spark: SparkSession, data_dir: str, *, weeks: Period = HISTORY_WEEKS
) -> DataFrame:
    """Measure weekly drift of the `no_recharge_history` features, using the first week as the baseline."""
    history_df = history.no_recharge_history(
        *read_tables(spark, data_dir, SNAPSHOTS, TOPUPS), weeks
    )
    return feature_checks.feature_drift(
        history_df, history.HISTORY_FEATURES, weeks.first
    )


def feature_predictive_power(
    spark: SparkSession, data_dir: str, *, weeks: Period = HISTORY_WEEKS
) -> DataFrame:
    """Measure each numeric `weekly_training_table` feature's univariate predictive power for four-week inactivity."""
    training_df = build_labelled_features(
        *read_tables(spark, data_dir, SNAPSHOTS, TOPUPS, PACK_PURCHASES),
        weeks,
        BY_MARKET
    )
    feature_cols = feature_checks.get_numeric_features(
        training_df.drop("next_count", "next_amount")
    )
    return feature_checks.predictive_power(training_df, feature_cols)


def _build_recharge_features(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    stage_df, calendar = read_tables(
        spark, data_dir, catalog.RECHARGE_STAGE, catalog.CALENDAR
    )
    return recharge.recharge_features(stage_df, calendar, [cutoff], SUBSCRIBER_KEYS)


def _write_week(
    df: DataFrame, spec: TableSpec, cutoff: date, output_dir: str | None
) -> DataFrame:
    table = get_output_warehouse(df.sparkSession, output_dir, BY_MARKET).table(spec)
    table.replace_slice(df, cutoff)
    return table.read_slices([cutoff])
