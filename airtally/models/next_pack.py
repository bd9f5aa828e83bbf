"""Multiclass model that predicts the next pack type a recent buyer will purchase."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, date_add, expr, get, lit, struct

from airtally.functions.dates import week_end
from airtally.functions.keys import prepend_key_hash
from airtally.functions.labels import PACK_FAMILIES, pack_family
from airtally.models.training import (
    build_training_set,
    model_path,
    get_panel_period,
    with_features,
    filter_mature_labels,
)
from airtally.operators.events import get_valid_payments
from airtally.periods import (
    LAPSE_DAYS,
    LOOKBACK_DAYS,
    QUARTER_DAYS,
    Period,
    require_sunday,
)
from airtally.runtime import materialize
from airtally.scopes import NUMBER_COLUMN
from airtally.sources.warehouse import Warehouse

MODEL_NAME = "next_pack_type"

_FAMILY_INDICES = range(len(PACK_FAMILIES))

# Each pack type's share of purchases (shrunk toward zero for infrequent buyers) and the one-hot encoded last type.
TERMS = {
    f"share_{family}": f"bought_{family} / (bought + 1)" for family in _FAMILY_INDICES
} | {f"was_last_{family}": f"last_family = {family}" for family in _FAMILY_INDICES}


def build_buyer_profiles(purchases: DataFrame, weeks: Period) -> DataFrame:
    """Build purchase counts and the last and next pack type for each subscriber and Sunday in `weeks`.

    Only subscribers with a purchase in the twelve weeks up to that Sunday are included. Pack types are encoded as
    indices into `PACK_FAMILIES`. `next_family` is the type of the first purchase in the following 28 days, or null.
    Purchases after the last Sunday are not read.

    Purchases are sorted only once, to aggregate them by subscriber and week. The aggregates are repartitioned by
    subscriber before being exploded to the Sundays they contribute to (up to 16), so the exploded rows are never
    sorted or shuffled.
    """
    days = Period(
        Period.ending(weeks.first, QUARTER_DAYS).first, require_sunday(weeks.last)
    )
    weekly_totals = (
        get_valid_payments(
            purchases, ["event_id", NUMBER_COLUMN, "day_key", "pack_type"], days
        )
        .withColumn(
            "family",
            array_position(lit(list(PACK_FAMILIES)), pack_family("pack_type")) - 1,
        )
        .withColumns(
            {
                "week": week_end("day_key"),
                "purchase": struct("day_key", "event_id", "family"),
            }
        )
        .groupBy(*prepend_key_hash("week", NUMBER_COLUMN))
        .agg(
            expr("count(*) AS bought"),
            *[
                expr(f"count_if(family = {family}) AS bought_{family}")
                for family in _FAMILY_INDICES
            ],
            expr("min(purchase).family AS opening_family"),
            expr("max(purchase).family AS closing_family"),
        )
    )
    is_past = "age >= 0"
    count_columns = ["bought", *[f"bought_{family}" for family in _FAMILY_INDICES]]
    return (
        weekly_totals.repartition(NUMBER_COLUMN)
        .selectExpr("*", f"explode(sequence({-LAPSE_DAYS}, {LOOKBACK_DAYS}, 7)) AS age")
        .withColumn("domingo", date_add("week", "age"))
        .filter(weeks.covers("domingo"))
        .groupBy("domingo", NUMBER_COLUMN)
        .agg(
            *[
                expr(f"sum(if({is_past}, {column}, 0)) AS {column}")
                for column in count_columns
            ],
            expr(f"max_by(closing_family, if({is_past}, week, NULL)) AS last_family"),
            expr(f"min_by(opening_family, if({is_past}, NULL, week)) AS next_family"),
        )
        .filter("bought > 0")
    )


def predict_next_pack(
    purchases: DataFrame, target: Warehouse, since: date, cutoff: date
) -> DataFrame:
    """Train and save a multinomial model, and return each recent buyer's `last_type` and `predicted_type`.

    The model is trained on every complete week of the history starting on `since`.
    """
    profiles = materialize(
        build_buyer_profiles(purchases, get_panel_period(since, cutoff))
    )
    labeled_df = filter_mature_labels(profiles, cutoff).filter(
        "next_family IS NOT NULL"
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=0.01, weightCol="weight", tol=1e-4
    )
    model = estimator.fit(
        build_training_set(
            labeled_df, TERMS, "next_family", prior_labels=_FAMILY_INDICES
        )
    )
    model.write().overwrite().save(model_path(target, MODEL_NAME, cutoff))

    family_names = lit(list(PACK_FAMILIES))
    return model.transform(
        with_features(profiles.filter(col("domingo") == cutoff), TERMS)
    ).select(
        NUMBER_COLUMN,
        get(family_names, expr("int(last_family)")).alias("last_type"),
        get(family_names, expr("int(prediction)")).alias("predicted_type"),
    )
