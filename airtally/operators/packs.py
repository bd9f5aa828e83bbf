"""The 13 weekly pack features.

Only rows of the cutoff's own week count. They are first totalled per pack type, compared as exact text, and the
features are SQL aggregates over these totals. Aggregates skip nulls and are null without values.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from airtally.functions.labels import PACK_TYPES
from airtally.functions.measures import combine_cents_sql, split_money
from airtally.operators.recharge import Features
from airtally.operators.weeks import join_week


def total_cents_sql(condition: str = "true") -> str:
    """Return the SQL aggregate for total cents spent on the pack types matching `condition`."""
    return combine_cents_sql(lambda column: f"sum(if({condition}, {column}, NULL))")


def weekly_total_features() -> Features:
    """Return the total pack count and amount across all types, including null and unlisted types."""
    return {"pack_cantidad": "sum(packs)", "pack_monto": f"{total_cents_sql()} / 100"}


def weekly_mean_features() -> Features:
    """Return the mean count and amount per purchased pack type, not per purchase."""
    return {
        "pack_avg_cantidad": "avg(packs)",
        "pack_avg_monto": f"try_divide({total_cents_sql()}, count(cents)) / 100",
    }


def type_pivot_features(pack_types: Sequence[str] = PACK_TYPES) -> Features:
    """Return the count and amount for each listed type, null if not purchased. These may not sum to the totals."""
    features = {}
    for pack_type in pack_types:
        features[f"pack_cantidad_{pack_type.lower()}"] = (
            f"sum(if(pack_type = '{pack_type}', packs, NULL))"
        )
        features[f"pack_monto_{pack_type.lower()}"] = (
            total_cents_sql(f"pack_type = '{pack_type}'") + " / 100"
        )
    return features


def last_day_features() -> Features:
    """Return the latest pack purchase date in the week."""
    return {"pack_ultima": "max(day_key)"}


def all_features() -> Features:
    """Return all 13 feature expressions, keyed by name."""
    return (
        weekly_total_features()
        | weekly_mean_features()
        | type_pivot_features()
        | last_day_features()
    )


def rollup_by_pack_type(stage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate `packs`, the amount (`billions`, `cents`) and the latest `day_key` by subscriber, week and type."""
    return stage.groupBy(*keys, "domingo", "pack_type").agg(
        expr("sum(pack_cantidad) AS packs"),
        *[
            F.sum(column).alias(name)
            for name, column in split_money("pack_monto").items()
        ],
        expr("max(day_key) AS day_key"),
    )


def aggregate_weekly_features(
    rollup_df: DataFrame, keys: Sequence[str], features: Features | None = None
) -> DataFrame:
    """Aggregate the pack type rollup into one row per subscriber and week."""
    agg_exprs = [
        expr(f"{agg_sql} AS {name}")
        for name, agg_sql in (features or all_features()).items()
    ]
    return rollup_df.groupBy(*keys, "domingo").agg(*agg_exprs)


def pack_features(
    stage: DataFrame,
    calendar: DataFrame,
    cutoffs: Sequence[date],
    keys: Sequence[str],
    features: Features | None = None,
) -> DataFrame:
    """Compute `features` (all by default) per pack buyer for each cutoff present in the calendar."""
    return aggregate_weekly_features(
        rollup_by_pack_type(join_week(stage, calendar, cutoffs), keys), keys, features
    )
