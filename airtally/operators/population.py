"""Selection of the active subscriber population for a given week."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.operators.events import HAS_MSISDN
from airtally.periods import Period
from airtally.scopes import Scope

# Encode the snapshot date and active flag in one integer, so the max is odd if any row on the latest date is active.
# Unlike max over a struct, this avoids a sort-based aggregation.
STATUS_CODE = "unix_date(snapshot_date) * 2 + if(is_active, 1, 0)"


def active_population(
    snapshots_df: DataFrame, cutoffs: Sequence[date], scope: Scope, nested: bool = False
) -> DataFrame:
    """Return one row per cutoff (`dna_mo_key`) and subscriber active in their latest snapshot as of that cutoff.

    If rows on that date conflict, any active row makes the subscriber active. All cutoffs share one scan and one
    shuffle of a row per subscriber. With `nested`, return one row per subscriber with an array of active `cutoffs`.
    """
    as_of_conditions = [_as_of_condition(cutoff, scope) for cutoff in cutoffs]
    statuses_sql = ", ".join(
        f"struct(DATE '{cutoff}' AS dna_mo_key, max(if({condition}, status, NULL)) AS status)"
        for cutoff, condition in zip(cutoffs, as_of_conditions)
    )
    subscribers_df = (
        snapshots_df.filter(HAS_MSISDN)
        .filter(" OR ".join(as_of_conditions))
        .selectExpr(*scope.keys, "snapshot_date", f"{STATUS_CODE} AS status")
        .groupBy(*scope.keys)
        .agg(expr(f"array({statuses_sql}) AS statuses"))
    )
    if nested:
        active_cutoffs_sql = (
            "filter(statuses, cutoff -> cutoff.status & 1 = 1).dna_mo_key AS cutoffs"
        )
        return subscribers_df.selectExpr(*scope.keys, active_cutoffs_sql).filter(
            "size(cutoffs) > 0"
        )
    return (
        subscribers_df.selectExpr(*scope.keys, "inline(statuses)")
        .filter("status & 1 = 1")
        .drop("status")
    )


def _as_of_condition(cutoff: date, scope: Scope) -> str:
    if scope.snapshots_expire_monthly:
        return Period(cutoff.replace(day=1), cutoff).covers("snapshot_date")
    return f"snapshot_date <= DATE '{cutoff}'"
