"""Grouping keys optimized for sorting."""

from pyspark.sql import Column
from pyspark.sql.functions import xxhash64

KEY_HASH = "key_hash"


def prepend_key_hash(*keys: Column | str) -> list[Column | str]:
    """Prepend a `KEY_HASH` column to `keys` to speed up windows and sort-based aggregations.

    The grouping is unchanged. Spark sorts on an eight-byte prefix of the first key and falls back to a full row
    comparison on ties. Without the hash, market ids and phone number prefixes would nearly always tie.
    """
    return [xxhash64(*keys).alias(KEY_HASH), *keys]
