"""Model training and forecasting queries.

`since` is the first day of the loaded history; models are trained on all complete weeks in that history.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally.models import (
    anomalies,
    idle_drift,
    lapse,
    next_pack,
    spend,
    weekday_habits,
)
from airtally.operators.history import no_recharge_history
from airtally.operators.weeks import filter_cutoff
from airtally.periods import Period
from airtally.queries.defaults import BACKTEST_WEEKS, CUTOFF, HISTORY_WEEKS, OBSERVED
from airtally.queries.folders import get_output_warehouse, read, read_tables
from airtally.runtime import materialize
from airtally.scopes import SINGLE_MARKET
from airtally.sources.catalog import (
    ADJUSTMENTS,
    LOW_BALANCE,
    PACK_PURCHASES,
    RECHARGE_STAGE,
    SNAPSHOTS,
    TOPUPS,
)
from airtally.sources.warehouse import Warehouse


def no_recharge_logistic_fit(
    spark: SparkSession, data_dir: str, *, weeks: Period = HISTORY_WEEKS
) -> DataFrame:
    """Fit an explainable model that predicts four weeks without a recharge from recency and the three band counts."""
    return lapse.fit_explainable_model(
        no_recharge_history(*read_tables(spark, data_dir, SNAPSHOTS, TOPUPS), weeks)
    )


def no_recharge_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = OBSERVED.first,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on earlier weeks, save the model, and write each active MSISDN's risk of four weeks without a recharge."""
    target = get_output_warehouse(spark, output_dir, SINGLE_MARKET)
    lapse.score_week(
        materialize(
            lapse.build_scoring_panel(Warehouse(spark, data_dir), since, cutoff)
        ),
        target,
        cutoff,
    )
    return target.table(lapse.SCORES_TABLE).read_slices([cutoff]).drop("domingo")


def no_recharge_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = OBSERVED.first,
    cutoff: date = CUTOFF,
    min_risk: float = 0.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the three features that contribute most to each high-risk MSISDN's no-recharge score.

    Reuses the model that `no_recharge_scores` saved in `output_dir` for the cutoff, if there is one.
    """
    panel = materialize(
        lapse.build_scoring_panel(Warehouse(spark, data_dir), since, cutoff)
    )
    model = lapse.load_or_train_model(
        panel, get_output_warehouse(spark, output_dir, SINGLE_MARKET), cutoff
    )
    return lapse.explain_risk_scores(
        filter_cutoff(panel, "domingo", cutoff), model, min_risk
    )


def no_recharge_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    weeks: Period = HISTORY_WEEKS,
    test_weeks: Sequence[date] = BACKTEST_WEEKS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest the no-recharge model on `test_weeks`, write its accuracy and lift, and return the deciles."""
    history = no_recharge_history(
        *read_tables(spark, data_dir, SNAPSHOTS, TOPUPS), weeks
    )
    return lapse.backtest(
        history, get_output_warehouse(spark, output_dir, SINGLE_MARKET), test_weeks
    )


def recharge_amount_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = OBSERVED.first,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each active MSISDN's typical recharge amount over the next four weeks."""
    snapshots, topups = read_tables(spark, data_dir, SNAPSHOTS, TOPUPS)
    return spend.forecast_amounts(
        snapshots,
        topups,
        get_output_warehouse(spark, output_dir, SINGLE_MARKET),
        since,
        cutoff,
    )


def next_pack_type(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = OBSERVED.first,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict which type of pack each recent buyer will buy next."""
    purchases = read(spark, data_dir, PACK_PURCHASES)
    return next_pack.predict_next_pack(
        purchases, get_output_warehouse(spark, output_dir, SINGLE_MARKET), since, cutoff
    )


def recharge_pattern_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Group MSISDNs into four clusters by weekday recharge distribution, and write the cluster profiles."""
    stage = read(spark, data_dir, RECHARGE_STAGE)
    return weekday_habits.cluster_weekday_habits(
        stage, get_output_warehouse(spark, output_dir, SINGLE_MARKET), cutoff
    )


def recharge_state_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = OBSERVED.first,
    cutoff: date = CUTOFF,
    weeks_ahead: int = 12,
) -> DataFrame:
    """Forecast, per market, how rechargers transition into and out of the lapsed state (four idle weeks)."""
    return idle_drift.forecast_states(
        read(spark, data_dir, TOPUPS), Period(since, cutoff), weeks_ahead
    )


def unusual_subscriber_weeks(
    spark: SparkSession,
    data_dir: str,
    *,
    observed: Period = OBSERVED,
    min_score: float = anomalies.ANOMALY_THRESHOLD,
) -> DataFrame:
    """Model normal weekly behaviour from all four feeds, rank subscriber weeks by anomaly score, and flag outliers."""
    tables = read_tables(
        spark, data_dir, TOPUPS, PACK_PURCHASES, ADJUSTMENTS, LOW_BALANCE
    )
    return anomalies.rank_weeks(
        anomalies.score_weeks(anomalies.aggregate_weekly_activity(*tables, observed)),
        min_score,
    )
