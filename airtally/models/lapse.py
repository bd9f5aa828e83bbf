"""Lapse (churn) models: the probability that an active subscriber makes no recharge in the next four weeks.

All models are logistic regressions, so scores are probabilities and per-feature contributions are exact.
Counts and amounts are log-transformed so that high-volume resellers do not dominate the coefficients.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, map_from_arrays

from airtally.models import evaluation
from airtally.models.training import (
    Terms,
    build_training_set,
    log_terms,
    model_path,
    get_panel_period,
    with_features,
    filter_mature_labels,
)
from airtally.operators import history
from airtally.operators.events import HAS_MSISDN, deduplicate_events, get_valid_payments
from airtally.operators.history import EVENT_COLUMNS, IS_KNOWN_AT_CUTOFF
from airtally.operators.joins import union_by_name
from airtally.periods import BANDS, QUARTER_DAYS, Period
from airtally.runtime import materialize, run_concurrently
from airtally.scopes import NUMBER_COLUMN
from airtally.sources import catalog, files
from airtally.sources.spec import TableSpec
from airtally.sources.warehouse import Warehouse

MODEL_NAME = "no_recharge"
SCORES_TABLE = TableSpec(
    "no_recharge_scores", "domingo DATE, msisdn STRING, risk DOUBLE", ("domingo",)
)
_BACKTEST_COMMON_FIELDS = "domingo DATE, subscribers BIGINT, lapsed BIGINT"
BACKTEST_METRICS_TABLE = TableSpec(
    "no_recharge_backtest_metrics",
    f"{_BACKTEST_COMMON_FIELDS}, auc DOUBLE, mse DOUBLE",
    ("domingo",),
)
BACKTEST_LIFT_TABLE = TableSpec(
    "no_recharge_backtest_lift",
    f"{_BACKTEST_COMMON_FIELDS}, decile INT, lift DOUBLE",
    ("domingo",),
)

_OTHER_EVENT_TYPES = ("pack", "alert", "adjustment")

_BAND_COUNT_TERMS = log_terms(f"count_{band.name}" for band in BANDS)
_BAND_AMOUNT_TERMS = log_terms(f"amount_{band.name}" for band in BANDS)
EXPLAINABLE_TERMS = {
    "recency_days": f"recency_days / {QUARTER_DAYS}"
} | _BAND_COUNT_TERMS
HISTORY_TERMS = EXPLAINABLE_TERMS | _BAND_AMOUNT_TERMS | log_terms(["missed_recharges"])
SCORING_TERMS = HISTORY_TERMS | log_terms(
    f"{event_type}s_x1" for event_type in _OTHER_EVENT_TYPES
)

# L2 regularization strength: loss = mean log loss + REG_PARAM / 2 * sum of squared coefficients.
REG_PARAM = 0.01


def with_missed_recharges(df: DataFrame) -> DataFrame:
    """Add `missed_recharges`: the expected number of recharges since the last one, at the subscriber's prior rate.

    Ten inactive days are normal for a monthly recharger but a strong signal for a daily one. The rate is computed
    over at least one week.
    """
    daily_rate = (
        f"(count_x1 + count_x2 + count_x3) / ({QUARTER_DAYS} - recency_days + 7)"
    )
    return df.selectExpr("*", f"recency_days * {daily_rate} AS missed_recharges")


def fit_explainable_model(weekly_history: DataFrame) -> DataFrame:
    """Fit a model on recency and the three band counts, and return the `coefficient` of each `term`.

    Identical rows are first aggregated into one weighted row, so the many iterations needed for a tight tolerance
    run on a small dataset. The result is empty unless both classes are present.
    """
    weighted_df = materialize(
        weekly_history.groupBy(*EXPLAINABLE_TERMS, "no_recharge").agg(
            expr("count(*) AS weight")
        )
    )
    terms, coefficients = [], []
    if weighted_df.select("no_recharge").distinct().count() == 2:
        estimator = LogisticRegression(
            regParam=REG_PARAM, standardization=False, weightCol="weight", tol=2e-7
        )
        model = estimator.fit(
            with_features(weighted_df, EXPLAINABLE_TERMS).selectExpr(
                "*", "double(no_recharge) AS label"
            )
        )
        terms = ["intercept", *EXPLAINABLE_TERMS]
        coefficients = [model.intercept, *map(float, model.coefficients)]
    coefficient_map = map_from_arrays(lit(terms), lit(coefficients)).cast(
        "map<string,double>"
    )
    return weighted_df.sparkSession.range(1, numPartitions=1).select(
        explode(coefficient_map).alias("term", "coefficient")
    )


def train(df: DataFrame, terms: Terms) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts `no_recharge` from `terms`."""
    estimator = LogisticRegression(regParam=REG_PARAM, weightCol="weight", tol=1e-4)
    return estimator.fit(
        build_training_set(df, terms, "no_recharge", prior_labels=(0, 1))
    )


def with_risk_score(
    df: DataFrame, model: LogisticRegressionModel, terms: Terms
) -> DataFrame:
    """Add a `risk` column with the lapse probability predicted by `model`."""
    scored_df = model.transform(with_features(df, terms))
    return scored_df.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def build_scoring_panel(source: Warehouse, since: date, cutoff: date) -> DataFrame:
    """Build the weekly panel for the history starting on `since`, using no data dated after `cutoff`."""
    weeks = get_panel_period(since, cutoff)
    days = Period(history.get_required_period(weeks).first, cutoff)
    tables = {spec: source.read(spec) for spec in catalog.EVENT_TABLES}
    events_by_type = {
        "recharge": get_valid_payments(tables[catalog.TOPUPS], EVENT_COLUMNS, days),
        "pack": get_valid_payments(tables[catalog.PACK_PURCHASES], EVENT_COLUMNS, days),
        "alert": deduplicate_events(
            tables[catalog.LOW_BALANCE],
            [NUMBER_COLUMN, "day_key", "load_date"],
            HAS_MSISDN,
            days=days,
        ),
        "adjustment": deduplicate_events(
            tables[catalog.ADJUSTMENTS], EVENT_COLUMNS, HAS_MSISDN, days=days
        ),
    }
    recent_conditions = (BANDS[0].covers("age"), IS_KNOWN_AT_CUTOFF)
    activity_exprs = {
        f"{event_type}s_x1": history.event_count_sql(
            f"kind = '{event_type}'", *recent_conditions
        )
        for event_type in _OTHER_EVENT_TYPES
    }
    agg_exprs = (
        history.recharge_feature_exprs(IS_KNOWN_AT_CUTOFF)
        | activity_exprs
        | history.recharge_label_exprs()
    )
    return with_missed_recharges(
        history.build_weekly_panel(
            source.read(catalog.SNAPSHOTS), events_by_type, weeks, agg_exprs
        )
    )


def score_week(panel: DataFrame, target: Warehouse, cutoff: date) -> None:
    """Train and save a model on a `build_scoring_panel` result, then use it to overwrite the scores for `cutoff`."""
    model = load_or_train_model(panel, target, cutoff, retrain=True)
    target.table(SCORES_TABLE).replace_slice(
        with_risk_score(panel.filter(col("domingo") == cutoff), model, SCORING_TERMS),
        cutoff,
    )


def load_or_train_model(
    panel: DataFrame, target: Warehouse, cutoff: date, retrain: bool = False
) -> LogisticRegressionModel:
    """Load the model saved for `cutoff`, first training it on the scoring panel if it is missing or `retrain` is set."""
    path = model_path(target, MODEL_NAME, cutoff)
    if retrain or not files.exists(target.spark, path):
        train(
            filter_mature_labels(panel, cutoff), SCORING_TERMS
        ).write().overwrite().save(path)
    return LogisticRegressionModel.load(path)


def explain_risk_scores(
    week: DataFrame, model: LogisticRegressionModel, min_risk: float, top_n: int = 3
) -> DataFrame:
    """Return the top risk-increasing features, ranked by `place`, for each subscriber scoring at least `min_risk`.

    A feature's `contribution` is its effect on the log odds relative to the week's average subscriber. Because the
    model is linear, the contributions of all features sum exactly to that difference. `value` is the subscriber's
    untransformed feature value.
    """
    means = week.agg(
        *[expr(f"coalesce(avg({term}), 0)") for term in SCORING_TERMS.values()]
    ).first()
    contributions = ", ".join(
        f"struct({coefficient!r}D * ({term} - {mean!r}D) AS contribution, '{name}' AS feature, double({name}) AS value)"
        for (name, term), coefficient, mean in zip(
            SCORING_TERMS.items(), model.coefficients.toArray().tolist(), means
        )
    )
    top_contributions = f"slice(sort_array(array({contributions}), false), 1, {top_n})"
    return (
        with_risk_score(week, model, SCORING_TERMS)
        .filter(col("risk") >= min_risk)
        .selectExpr(
            NUMBER_COLUMN,
            "risk",
            f"posexplode({top_contributions}) AS (position, reason)",
        )
        .selectExpr(
            NUMBER_COLUMN,
            "risk",
            "position + 1 AS place",
            "reason.feature",
            "reason.value",
            "reason.contribution",
        )
        .filter("contribution > 0")
    )


def backtest(
    weekly_history: DataFrame, target: Warehouse, weeks: Sequence[date]
) -> DataFrame:
    """Run a walk-forward backtest over `weeks` and write the evaluation metrics and decile lift.

    Each week is scored by a model trained only on labels that were mature by that week.

    Returns:
        The rows for `weeks` with the actual `no_recharge` label, predicted `risk` and risk `decile` (1 is highest).
    """
    panel = materialize(with_missed_recharges(weekly_history))

    def train_and_score(week: date) -> DataFrame:
        model = train(filter_mature_labels(panel, week), HISTORY_TERMS)
        scored_df = with_risk_score(
            panel.filter(col("domingo") == week), model, HISTORY_TERMS
        )
        return scored_df.select("domingo", NUMBER_COLUMN, "no_recharge", "risk")

    ranked_df = evaluation.with_deciles(
        union_by_name(
            run_concurrently(
                target.spark, *[partial(train_and_score, week) for week in weeks]
            )
        )
    )
    run_concurrently(
        target.spark,
        lambda: target.table(BACKTEST_METRICS_TABLE).replace_slices(
            evaluation.compute_weekly_metrics(ranked_df), weeks
        ),
        lambda: target.table(BACKTEST_LIFT_TABLE).replace_slices(
            evaluation.compute_decile_lift(ranked_df), weeks
        ),
    )
    return ranked_df
