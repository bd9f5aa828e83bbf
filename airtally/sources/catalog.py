"""Definitions of the ingested tables and the batch job output tables.

Some column names are in Spanish, as downstream consumers expect: `domingo` is a row's week-ending Sunday, `fin` a
calendar week's Sunday, `dia` the weekday, `cantidad` a count, `monto` an amount and `ultima` the last active day.
"""

from airtally.functions.labels import PACK_TYPES
from airtally.periods import BANDS
from airtally.scopes import MARKET_COLUMN, SUBSCRIBER_KEYS
from airtally.sources.spec import TableSpec

# Column suffixes for Monday to Sunday.
WEEKDAY_SUFFIXES = ("lu", "ma", "mi", "ju", "vi", "sa", "do")

MONEY_TYPE = "DECIMAL(18,2)"
_SUBSCRIBER_DDL = "lnofbsn_id INT, msisdn STRING"
_SUBSCRIBER_WEEK_DDL = "lnofbsn_id INT, domingo DATE, msisdn STRING"
_EVENT_DDL = f"event_id BIGINT, {_SUBSCRIBER_DDL}, day_key DATE"
_BY_LOAD_DATE = ("load_date",)
_BY_WEEK = ("domingo",)
_BAND_NAMES = [band.name for band in BANDS]


def _expand_columns(ddl_template: str, suffixes: tuple[str, ...] | list[str]) -> str:
    return ", ".join(ddl_template.replace("*", suffix.lower()) for suffix in suffixes)


# Raw ingested data, before cleaning.

TOPUPS = TableSpec(
    "topups",
    f"{_EVENT_DDL}, amount {MONEY_TYPE}, event_ts TIMESTAMP_NTZ, load_date DATE",
    _BY_LOAD_DATE,
)
ADJUSTMENTS = TableSpec(
    "adjustments",
    f"{_EVENT_DDL}, amount {MONEY_TYPE}, event_ts TIMESTAMP_NTZ, reason STRING, load_date DATE",
    _BY_LOAD_DATE,
)
LOW_BALANCE = TableSpec(
    "low_balance",
    f"{_EVENT_DDL}, balance {MONEY_TYPE}, event_ts TIMESTAMP_NTZ, load_date DATE",
    _BY_LOAD_DATE,
)
PACK_PURCHASES = TableSpec(
    "pack_purchases",
    f"{_EVENT_DDL}, pack_type STRING, amount {MONEY_TYPE}, event_ts TIMESTAMP_NTZ, load_date DATE",
    _BY_LOAD_DATE,
)
EVENT_TABLES = (TOPUPS, ADJUSTMENTS, LOW_BALANCE, PACK_PURCHASES)

SNAPSHOTS = TableSpec(
    "prepaid_snapshots",
    f"{_SUBSCRIBER_DDL}, segment STRING, balance {MONEY_TYPE}, is_active BOOLEAN, snapshot_date DATE",
    ("snapshot_date", MARKET_COLUMN),
)
# Subscriber snapshots from another billing system, loaded daily without validation.
DAILY_SNAPSHOTS = TableSpec("daily_snapshots", SNAPSHOTS.schema, SNAPSHOTS.partition_by)

# Archives of delivered files, one row per line.

SNAPSHOT_LINES = TableSpec(
    "snapshot_lines", "line_id BIGINT, file_name STRING, line_text STRING"
)
FEED_LINES = TableSpec(
    "feed_lines", "line_id BIGINT, load_date DATE, file_name STRING, line_text STRING"
)

# Daily activity staged by another billing system.

RECHARGE_STAGE = TableSpec(
    "recharge_stage",
    f"{_SUBSCRIBER_DDL}, domingo DATE, dia INT, day_key DATE, cantidad BIGINT, monto {MONEY_TYPE}",
    _BY_WEEK,
)
PACK_STAGE = TableSpec(
    "pack_stage",
    f"{_SUBSCRIBER_DDL}, domingo DATE, day_key DATE, pack_type STRING, pack_cantidad BIGINT, pack_monto {MONEY_TYPE}",
    _BY_WEEK,
)

# Control tables: one row per completed run and one row per started week.

TOKENS = TableSpec(
    "run_tokens",
    "token STRING, process_key STRING",
    ("token",),
    key=("token", "process_key"),
)
CALENDAR = TableSpec(
    "run_calendar",
    "week_start DATE, fin DATE, last_monthly DATE, status STRING",
    ("fin",),
    key=("fin",),
)

# Written by the daily loads.

_PARSE_RESULT_DDL = "outcome STRING, cause STRING, rejected_text STRING"

FEED_EVENTS = TableSpec(
    "feed_events",
    f"feed STRING, {_EVENT_DDL}, amount {MONEY_TYPE}, event_ts TIMESTAMP_NTZ, reason STRING, load_date DATE",
)
STAGED_SNAPSHOTS = TableSpec(
    "staged_snapshots", f"{SNAPSHOTS.schema}, {_PARSE_RESULT_DDL}", ("snapshot_date",)
)
STAGED_EVENTS = TableSpec(
    "staged_events",
    f"file_name STRING, block INT, {FEED_EVENTS.schema}, {_PARSE_RESULT_DDL}",
    ("feed",),
)
SNAPSHOT_QUARANTINE = TableSpec(
    "snapshot_quarantine",
    "file_name STRING, snapshot_date DATE, line_text STRING, cause STRING",
    ("snapshot_date",),
)
REJECTED_LINES = TableSpec(
    "rejected_lines", "file_name STRING, load_date DATE, line_text STRING, cause STRING"
)
EVENT_QUARANTINE = TableSpec(
    "event_quarantine",
    f"{REJECTED_LINES.schema}, delivered_file STRING",
    ("delivered_file",),
)
REJECT_REPORT = TableSpec("reject_report", f"{REJECTED_LINES.schema}, copies BIGINT")
LOAD_AUDIT = TableSpec(
    "load_audit",
    "file_name STRING, load_date DATE, run_id STRING, skipped_lines BIGINT, data_lines BIGINT, "
    "malformed_lines BIGINT, rejected_lines BIGINT, loaded_rows BIGINT, run_stamp STRING, message STRING",
    # The key includes data_lines so that a run retried after a missing file arrives records that file again.
    key=("file_name", "load_date", "run_id", "data_lines"),
)

# Written by the weekly and monthly jobs.

RECHARGE_STAGING = TableSpec(
    "recharge_staging", RECHARGE_STAGE.schema.replace(MONEY_TYPE, "DOUBLE"), _BY_WEEK
)
PACK_STAGING = TableSpec(
    "pack_staging", PACK_STAGE.schema.replace(MONEY_TYPE, "DOUBLE"), _BY_WEEK
)
POPULATION = TableSpec(
    "population", f"{_SUBSCRIBER_DDL}, dna_mo_key DATE", ("dna_mo_key",)
)
RECHARGE_FEATURES = TableSpec(
    "recharge_features",
    f"{_SUBSCRIBER_WEEK_DDL}, cantidad BIGINT, monto DOUBLE, avg_cantidad DOUBLE, avg_monto DOUBLE, "
    f"{_expand_columns('cantidad_* BIGINT', WEEKDAY_SUFFIXES)}, {_expand_columns('monto_* DOUBLE', WEEKDAY_SUFFIXES)}, ultima DATE, "
    f"{_expand_columns('prep_rech_avgq_evt_* DOUBLE, prep_rech_avgamt_* DOUBLE, prep_rech_tkt_* DOUBLE', _BAND_NAMES)}",
    _BY_WEEK,
)
PACK_FEATURES = TableSpec(
    "pack_features",
    f"{_SUBSCRIBER_WEEK_DDL}, pack_cantidad BIGINT, pack_monto DOUBLE, pack_avg_cantidad DOUBLE, pack_avg_monto DOUBLE, "
    f"{_expand_columns('pack_cantidad_* BIGINT, pack_monto_* DOUBLE', PACK_TYPES)}, pack_ultima DATE",
    _BY_WEEK,
)
TREND = TableSpec(
    "trend_12w",
    f"{_SUBSCRIBER_WEEK_DDL}, {_expand_columns('*_count BIGINT, *_amount DOUBLE, *_weeks INT', ('recharge', 'pack'))}",
    _BY_WEEK,
)
WINDOW = TableSpec(
    "window_4w",
    "lnofbsn_id INT, window_start DATE, msisdn STRING, next_count BIGINT, next_amount DOUBLE, no_recharge BOOLEAN",
    ("window_start",),
)
MONTHLY_TOTALS = TableSpec(
    "monthly_totals",
    "lnofbsn_id INT, month_key STRING, msisdn STRING, recharge_count BIGINT, recharge_amount DOUBLE, "
    "recharge_days INT, pack_count BIGINT, pack_amount DOUBLE",
    ("month_key",),
)

# Additional feature and training tables for modelling.

ADJUSTMENT_FEATURES = TableSpec(
    "adjustment_features",
    f"{_SUBSCRIBER_WEEK_DDL}, credit_count BIGINT, credit_amount DOUBLE, debit_count BIGINT, debit_amount DOUBLE, "
    "net_amount DOUBLE, reasons BIGINT, last_day DATE",
    _BY_WEEK,
)
LOW_BALANCE_FEATURES = TableSpec(
    "low_balance_features",
    f"{_SUBSCRIBER_WEEK_DDL}, alerts_week BIGINT, {_expand_columns('alerts_* BIGINT', _BAND_NAMES)}, alert_days INT, "
    "longest_run INT, avg_balance DOUBLE, last_day DATE",
    _BY_WEEK,
)
BALANCE_FEATURES = TableSpec(
    "balance_features",
    f"{_SUBSCRIBER_WEEK_DDL}, days_seen INT, days_empty INT, min_balance DOUBLE, avg_balance DOUBLE, "
    "max_balance DOUBLE, last_balance DOUBLE, balance_drop DOUBLE",
    _BY_WEEK,
)
BASE_TABLE = TableSpec(
    "subscriber_base_table",
    f"{_SUBSCRIBER_WEEK_DDL}, segment STRING, balance {MONEY_TYPE}, tenure_days INT, "
    f"{_expand_columns('*_count BIGINT, *_amount DOUBLE', ('recharge', 'pack', 'adjustment'))}, "
    "alert_count BIGINT, last_recharge DATE",
    _BY_WEEK,
)
NO_RECHARGE_HISTORY = TableSpec(
    "no_recharge_history",
    f"domingo DATE, msisdn STRING, recency_days INT, {_expand_columns('count_* BIGINT', _BAND_NAMES)}, "
    f"{_expand_columns('amount_* DOUBLE', _BAND_NAMES)}, no_recharge BOOLEAN",
    _BY_WEEK,
)
TRAINING_TABLE = TableSpec(
    "weekly_training_table",
    f"{RECHARGE_FEATURES.schema}, {PACK_FEATURES.schema.removeprefix(f'{_SUBSCRIBER_WEEK_DDL}, ')}, "
    "next_count BIGINT, next_amount DOUBLE, no_recharge BOOLEAN",
    _BY_WEEK,
)

# Updated by the maintenance jobs.

SUBSCRIBER_MASTER = TableSpec(
    "subscriber_master",
    f"{_SUBSCRIBER_DDL}, first_seen DATE, last_seen DATE, segment STRING, balance {MONEY_TYPE}, is_active BOOLEAN",
    key=SUBSCRIBER_KEYS,
)
STATUS_HISTORY = TableSpec(
    "subscriber_status_history",
    f"{_SUBSCRIBER_DDL}, valid_from DATE, valid_to DATE, segment STRING, is_active BOOLEAN, snapshots BIGINT",
)
ACCUMULATED_STAGING = TableSpec(
    "accumulated_recharge_staging",
    f"{RECHARGE_STAGING.schema}, month_key STRING",
    ("month_key",),
)
WEEKLY_TOTALS = TableSpec(
    "weekly_recharge_totals",
    f"{_SUBSCRIBER_WEEK_DDL}, recharge_count BIGINT, recharge_amount DOUBLE",
    key=(*SUBSCRIBER_KEYS, "domingo"),
)
REMOVED_EVENTS = TableSpec(
    "removed_events",
    f"table_name STRING, {_EVENT_DDL}, pack_type STRING, amount {MONEY_TYPE}, balance {MONEY_TYPE}, event_ts TIMESTAMP_NTZ, "
    "reason STRING, load_date DATE, copies BIGINT",
    ("table_name",),
)

# Pre-aggregated tables for reporting.

RECHARGER_SKETCHES = TableSpec(
    "recharger_sketches", "lnofbsn_id INT, domingo DATE, sketch BINARY"
)
