"""Normalization of free-text labels in the source feeds."""

from pyspark.sql import Column
from pyspark.sql.functions import trim, upper, when

# Pack types with dedicated feature columns.
PACK_TYPES = ("DATA", "VOICE", "VOICEDATA", "VOICESMSDATA")
OTHER_PACK_FAMILY = "OTHER"
PACK_FAMILIES = (*PACK_TYPES, OTHER_PACK_FAMILY)


def normalize_label(label: Column | str) -> Column:
    """Trim spaces and uppercase a label. Tabs are preserved, and nulls stay distinct from empty strings."""
    return upper(trim(label))


def pack_family(pack_type: Column | str) -> Column:
    """Return the normalized pack type if it is in `PACK_TYPES`, otherwise OTHER."""
    normalized = normalize_label(pack_type)
    return when(normalized.isin(*PACK_TYPES), normalized).otherwise(OTHER_PACK_FAMILY)
