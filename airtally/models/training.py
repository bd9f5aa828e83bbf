"""Shared helpers for the supervised models: feature vectors, training periods and model paths."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from airtally.periods import LAPSE_DAYS, QUARTER_DAYS, Period, last_sunday_before
from airtally.sources.warehouse import Warehouse

type Terms = Mapping[str, str]

PRIOR_WEIGHT = 0.5


def log_terms(columns: Iterable[str]) -> dict[str, str]:
    """Return a `log1p` term for each column. The columns must be non-negative."""
    return {column: f"log1p({column})" for column in columns}


def get_panel_period(since: date, cutoff: date) -> Period:
    """Return the period from the first Sunday with twelve full weeks of history (starting on `since`) to `cutoff`.

    If the history is too short, the period still includes one training week: the latest with mature labels.
    """
    first_complete_week = last_sunday_before(since + timedelta(QUARTER_DAYS + 6))
    return Period(min(first_complete_week, cutoff - timedelta(LAPSE_DAYS)), cutoff)


def filter_mature_labels(panel: DataFrame, as_of_date: date) -> DataFrame:
    """Keep the rows whose four-week label window has ended by `as_of_date`."""
    return panel.filter(col("domingo") <= as_of_date - timedelta(LAPSE_DAYS))


def with_features(df: DataFrame, terms: Terms) -> DataFrame:
    """Add a `features` vector column assembled from the SQL expressions in `terms`."""
    return df.withColumn("features", array_to_vector(expr(_to_array_sql(terms))))


def build_training_set(
    df: DataFrame, terms: Terms, label: str, prior_labels: Sequence[int] = ()
) -> DataFrame:
    """Build a training set with `features`, `label` and `weight` columns.

    Each label in `prior_labels` adds a half-weight pseudo-observation with all features set to zero. The effect on
    real data is negligible, but it keeps the model well defined in a new market with no history or a missing class.
    """
    training_df = df.selectExpr(
        f"{_to_array_sql(terms)} AS terms", f"double({label}) AS label", "1D AS weight"
    )
    if prior_labels:
        training_df = training_df.union(
            df.sparkSession.range(1, numPartitions=1).selectExpr(
                f"array_repeat(0D, {len(terms)})",
                f"explode(array({', '.join(f'{value}D' for value in prior_labels)}))",
                f"{PRIOR_WEIGHT}D",
            )
        )
    return training_df.select(
        array_to_vector(col("terms")).alias("features"), "label", "weight"
    )


def model_path(target: Warehouse, name: str, cutoff: date) -> str:
    """Return the storage path of the model `name` trained for `cutoff`."""
    return target.folder(f"models/{name}/{cutoff}")


def _to_array_sql(terms: Terms) -> str:
    return f"array({', '.join(f'double({term})' for term in terms.values())})"
