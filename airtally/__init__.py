"""Daily loads, weekly feature tables, reports and churn models for prepaid mobile subscribers."""

from airtally.periods import Period
from airtally.scopes import BY_MARKET, SINGLE_MARKET, Scope
from airtally.sources.warehouse import Warehouse

__all__ = ["BY_MARKET", "SINGLE_MARKET", "Period", "Scope", "Warehouse"]
