"""The monthly close job."""

from datetime import date

from airtally.operators.horizons import build_monthly_totals
from airtally.operators.weeks import MONTHLY_TOKEN
from airtally.periods import Period
from airtally.plans.control import append_token
from airtally.runtime import step
from airtally.sources import catalog
from airtally.sources.warehouse import Warehouse


def close_month(source: Warehouse, target: Warehouse, run_date: date) -> str:
    """Write the totals for the month before `run_date`, then the completion token that weekly calendars record.

    Returns:
        The key of the closed month, formatted as yyyyMM.
    """
    month = Period.month_before(run_date)
    keys = target.scope.keys
    month_key = f"{month.last:%Y%m}"
    with step("monthly totals"):
        totals_df = build_monthly_totals(
            source.read(catalog.TOPUPS),
            source.read(catalog.PACK_PURCHASES),
            month,
            keys,
        )
        target.table(catalog.MONTHLY_TOTALS).replace_slice(totals_df, month_key)
    with step("token"):
        append_token(target, MONTHLY_TOKEN, [month.last])
    return month_key
