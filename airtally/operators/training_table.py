"""Build the training table of historical weekly features and their outcome labels."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, explode, lit

from airtally.functions.measures import sum_money
from airtally.operators.history import get_required_period
from airtally.operators.joins import full_outer_join
from airtally.operators.packs import pack_features
from airtally.operators.population import active_population
from airtally.operators.recharge import recharge_features
from airtally.operators.staging import build_pack_stage, recharge_stage
from airtally.operators.weeks import create_dates_df, filter_cutoff
from airtally.periods import LAPSE_DAYS, Period, require_sunday
from airtally.runtime import materialize
from airtally.scopes import Scope


def build_labelled_features(
    snapshots_df: DataFrame,
    topups_df: DataFrame,
    purchases_df: DataFrame,
    period: Period,
    scope: Scope,
) -> DataFrame:
    """Return the active population for each Sunday in `period`, with 41 features and next-28-day recharge labels.

    The features match what a rerun of the week would write now, so they include late-arriving events.
    """
    first_cutoff = require_sunday(period.first)
    last_cutoff = require_sunday(period.last)
    cutoffs, keys = period.sundays(), scope.keys
    calendar = create_dates_df(snapshots_df.sparkSession, cutoffs, "fin")
    recharges_df = materialize(
        recharge_stage(topups_df, get_required_period(period), keys)
    )
    packs_df = build_pack_stage(
        purchases_df, Period(first_cutoff - timedelta(6), last_cutoff), keys
    )
    exploded_df = recharges_df.withColumn(
        "days_later", explode(lit(list(range(7, LAPSE_DAYS + 1, 7))))
    )
    labels_df = (
        filter_cutoff(
            exploded_df.withColumn("domingo", date_sub("domingo", "days_later")),
            "domingo",
            *cutoffs
        )
        .groupBy(*keys, "domingo")
        .agg(
            F.sum("cantidad").alias("next_count"),
            sum_money("monto").alias("next_amount"),
        )
    )
    join_inputs = [
        active_population(snapshots_df, cutoffs, scope).selectExpr(
            *keys, "dna_mo_key AS domingo", "true AS member"
        ),
        recharge_features(recharges_df, calendar, cutoffs, keys),
        pack_features(packs_df, calendar, cutoffs, keys),
        labels_df,
    ]
    return (
        full_outer_join(join_inputs, [*keys, "domingo"])
        .filter("member")
        .fillna(0, subset=["next_count", "next_amount"])
        .selectExpr("* EXCEPT (member)", "next_count = 0 AS no_recharge")
    )
