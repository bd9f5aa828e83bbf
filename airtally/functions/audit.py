"""JSON audit messages that report file loads to the monitoring system."""

import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    lit,
    struct,
    substring,
    substring_index,
    to_json,
)

AUDIT_DAY_FORMAT = "dd-MMM-yyyy"


@dataclass(frozen=True)
class AuditContext:
    """Run metadata for a load. Restarting with the same `run_id` does not create a duplicate audit record."""

    run_time: datetime = field(default_factory=datetime.now)
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    channel: str = "batch"
    product_name: str = "prepaid"
    product_detail: str = "daily load"
    source_system: str = "billing"
    time_zone: str = "UTC"

    def run_stamp(self) -> Column:
        """Return the run time in the audit timestamp format."""
        return format_audit_timestamp(
            expr(f"TIMESTAMP_NTZ '{self.run_time:%Y-%m-%d %H:%M:%S}'")
        )


def format_audit_timestamp(timestamp: Column) -> Column:
    """A TIMESTAMP_NTZ as in 30-Dec-2024-08:00:00, with the calendar year and not the year of its ISO week.

    The clock time is cut from the value's text: formatting it would move times that the session's zone skips.
    """
    time_of_day = substring(
        substring_index(timestamp.cast("string"), " ", -1), 1, len("HH:mm:ss")
    )
    return concat(
        date_format(timestamp.cast("date"), AUDIT_DAY_FORMAT), lit("-"), time_of_day
    )


def build_audit_json(file_name: Column, context: AuditContext) -> Column:
    """Build the JSON audit message for one file."""
    run_timestamp = context.run_stamp()
    # Follows the monitoring system's purchase message schema; fields that do not apply to a load hold placeholders.
    inputs = {
        "orderId": "1",
        "channelId": context.channel,
        "customerId": "1",
        "productType": file_name,
        "productName": context.product_name,
        "productDetail": context.product_detail,
        "purchaseTime": run_timestamp,
        "purchaseAmount": "1",
        "purchaseExpiryDate": run_timestamp,
        "accountBalance": "0",
        "sourceSystemName": context.source_system,
        "createTimestamp": run_timestamp,
        "runTimeStamp": run_timestamp,
        "runId": context.run_id,
    }
    message = {
        "version": 1,
        "correlationId": "1",
        "clientTimeZone": context.time_zone,
        "inputs": _literal_struct(inputs),
    }
    return to_json(_literal_struct(message), {"ignoreNullFields": "false"})


def _literal_struct(fields: dict[str, Column | str | int]) -> Column:
    return struct(*[lit(value).alias(name) for name, value in fields.items()])
