"""Default query dates, matching the worked example in the README."""

from datetime import date, datetime

from airtally.functions.audit import AuditContext
from airtally.periods import Period

CUTOFF = date(2024, 4, 14)
WEEKLY_RUN_DATE = date(2024, 4, 15)
WINDOW_START = date(2024, 3, 17)
MONTHLY_RUN_DATE = date(2024, 5, 3)
MONTH_TURN_DATE = date(2024, 6, 3)
SNAPSHOT_RUN_DATE = date(2024, 5, 24)
SNAPSHOT_DAY = date(2024, 5, 22)
DELIVERY_DATE = date(2024, 5, 21)
ARCHIVE_AUDIT = AuditContext(run_time=datetime(2024, 12, 30, 8), run_id="archive")

# Billing days covered by the loaded events, and Sundays covered by the snapshots.
OBSERVED = Period(date(2023, 11, 6), date(2024, 5, 19))
SNAPSHOT_WEEKS = Period(date(2023, 11, 12), date(2024, 5, 19))
# Sundays with a full twelve-week lookback and four-week outcome window in the observed data.
HISTORY_WEEKS = Period(date(2024, 1, 28), date(2024, 4, 21))
BACKTEST_WEEKS = (date(2024, 3, 24), date(2024, 4, 7), date(2024, 4, 21))
# Weeks covered by the archived files.
DELIVERED_WEEKS = (date(2024, 5, 26), date(2024, 6, 2))
