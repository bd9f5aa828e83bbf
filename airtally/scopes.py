"""The two subscriber key scopes. Every weekly table is built once per scope."""

from dataclasses import dataclass

MARKET_COLUMN = "lnofbsn_id"
NUMBER_COLUMN = "msisdn"
SUBSCRIBER_KEYS = (MARKET_COLUMN, NUMBER_COLUMN)


@dataclass(frozen=True)
class Scope:
    """The subscriber key columns and the snapshot expiry rule.

    MSISDNs are always compared as exact strings, and a null market is treated as a regular key value.

    Attributes:
        name: Warehouse subdirectory that holds the scope's tables.
        keys: Columns that identify a subscriber.
        snapshots_expire_monthly: Whether only snapshots from the cutoff's month can mark a subscriber as active.
    """

    name: str
    keys: tuple[str, ...]
    snapshots_expire_monthly: bool


SINGLE_MARKET = Scope("single_market", (NUMBER_COLUMN,), snapshots_expire_monthly=True)
BY_MARKET = Scope("by_market", SUBSCRIBER_KEYS, snapshots_expire_monthly=False)
