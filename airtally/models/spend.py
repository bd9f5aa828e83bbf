"""Regression model that forecasts an active subscriber's typical recharge amount over the next four weeks."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.models.lapse import HISTORY_TERMS, with_missed_recharges
from airtally.models.training import (
    build_training_set,
    model_path,
    get_panel_period,
    with_features,
    filter_mature_labels,
)
from airtally.operators import history
from airtally.operators.events import get_valid_payments
from airtally.periods import Period
from airtally.runtime import materialize
from airtally.scopes import NUMBER_COLUMN
from airtally.sources.warehouse import Warehouse

MODEL_NAME = "recharge_amount"

_LOG_QUARTER_AMOUNT = "log1p(amount_x1 + amount_x2 + amount_x3)"
# The last term is a spend-recency interaction, so inactivity can lower the forecast more for high spenders.
TERMS = HISTORY_TERMS | {
    "quarter_amount": _LOG_QUARTER_AMOUNT,
    "log_recency": "log1p(recency_days)",
    "amount_at_stake": f"{_LOG_QUARTER_AMOUNT} * exp(-recency_days / 14)",
}
# Log of the largest amount a money column can hold. Predictions are clipped to it to bound extrapolation.
_MAX_LOG_AMOUNT = 37


def forecast_amounts(
    snapshots: DataFrame,
    topups: DataFrame,
    target: Warehouse,
    since: date,
    cutoff: date,
) -> DataFrame:
    """Train and save a model, and return each active subscriber's 28-day `past_amount` and `predicted_amount`.

    The model is a least-squares fit of ln(1 + amount), solved in a single pass. The log scale makes it predict a
    typical amount that is robust to a few very large recharges. It is trained on every complete week of the history
    starting on `since` and uses no data dated after `cutoff`.
    """
    weeks = get_panel_period(since, cutoff)
    recharges = get_valid_payments(
        topups,
        history.EVENT_COLUMNS,
        Period(history.get_required_period(weeks).first, cutoff),
    )
    agg_exprs = history.recharge_feature_exprs() | {
        "next_amount": history.event_amount_sql(history.IS_RECHARGE, history.IS_FUTURE)
    }
    panel = materialize(
        with_missed_recharges(
            history.build_weekly_panel(
                snapshots, {"recharge": recharges}, weeks, agg_exprs
            )
        )
    )

    training_df = build_training_set(
        filter_mature_labels(panel, cutoff),
        TERMS,
        "log1p(next_amount)",
        prior_labels=(0, 1),
    )
    model = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight").fit(
        training_df
    )
    model.write().overwrite().save(model_path(target, MODEL_NAME, cutoff))
    return model.transform(
        with_features(panel.filter(col("domingo") == cutoff), TERMS)
    ).selectExpr(
        NUMBER_COLUMN,
        "amount_x1 AS past_amount",
        f"expm1(least(greatest(prediction, 0), {_MAX_LOG_AMOUNT})) AS predicted_amount",
    )
