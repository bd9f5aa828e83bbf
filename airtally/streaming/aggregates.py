"""Streaming aggregations that are maintained in Spark's state store and upserted into tables as rows change.

Rows can arrive out of order. State size is fixed per output row, and rows are partially aggregated before the shuffle.

Running totals do not support retractions. When given the `source` table they read from, the two feature streams fail
if one of its files has been replaced, before the rewritten rows can be double-counted.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.measures import split_money
from airtally.operators import packs, recharge
from airtally.operators.events import HAS_MSISDN
from airtally.operators.joins import union_by_name
from airtally.operators.weeks import filter_lookback
from airtally.scopes import SUBSCRIBER_KEYS
from airtally.sources import catalog
from airtally.sources.spec import TableSpec
from airtally.sources.table import Table
from airtally.sources.warehouse import Warehouse
from airtally.streaming.runner import start

LIVE_STATUS = TableSpec(
    "live_status",
    "lnofbsn_id INT, msisdn STRING, last_seen DATE, is_active BOOLEAN, last_active DATE",
    key=SUBSCRIBER_KEYS,
)
LIVE_RECHARGE_FEATURES = TableSpec(
    "live_recharge_features",
    catalog.RECHARGE_FEATURES.schema,
    key=(*SUBSCRIBER_KEYS, "domingo"),
)
LIVE_PACK_FEATURES = TableSpec(
    "live_pack_features",
    catalog.PACK_FEATURES.schema,
    key=(*SUBSCRIBER_KEYS, "domingo"),
)


def follow_status(
    snapshots: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each subscriber's current active status. Late-arriving snapshots never overwrite a newer status."""
    status_df = (
        snapshots.filter(HAS_MSISDN)
        .groupBy(*target.scope.keys)
        .agg(
            expr("max(snapshot_date) AS last_seen"),
            expr("max(if(is_active, snapshot_date, NULL)) AS last_active"),
        )
        .selectExpr("*", "last_active <=> last_seen AS is_active")
    )
    return _upsert_changes(status_df, target, LIVE_STATUS, every)


def follow_recharge_features(
    stage: DataFrame,
    target: Warehouse,
    cutoff: date,
    every: str | None = None,
    source: Table | None = None,
) -> StreamingQuery:
    """Maintain the 28 recharge features for the week ending on `cutoff`. Each week runs as a separate stream."""
    keys = target.scope.keys
    partials_df = recharge.to_partial_aggregates(
        filter_lookback(stage, cutoff), keys
    ).selectExpr(
        "*", f"DATE '{cutoff}' AS fin", f"datediff(DATE '{cutoff}', domingo) AS age"
    )
    return _upsert_changes(
        recharge.aggregate_features(partials_df, keys),
        target,
        live_recharge_features(cutoff),
        every,
        source,
    )


def live_recharge_features(cutoff: date) -> TableSpec:
    """Return the spec of the table that `follow_recharge_features` writes for `cutoff`."""
    return replace(
        LIVE_RECHARGE_FEATURES, name=f"{LIVE_RECHARGE_FEATURES.name}_{cutoff:%Y%m%d}"
    )


def follow_pack_features(
    stage: DataFrame,
    target: Warehouse,
    every: str | None = None,
    source: Table | None = None,
) -> StreamingQuery:
    """Keep the 13 pack features of every week current.

    The batch job aggregates twice, by type and then by subscriber, which a stream that emits updates cannot do. But
    only the two means need the first level, and only for the number of types with a value. So a marker is emitted
    the first time that a type shows a count or an amount, and one aggregate counts the markers along with the rest.
    """
    keys = target.scope.keys
    dated_df = stage.filter("domingo IS NOT NULL").withColumns(
        split_money("pack_monto")
    )
    measures_df = dated_df.selectExpr(
        *keys,
        "domingo",
        "pack_type",
        "day_key",
        "pack_cantidad AS packs",
        "billions",
        "cents",
    )
    non_null_measures_sql = "array_compact(array(if(packs IS NULL, NULL, 'packs'), if(cents IS NULL, NULL, 'cents')))"
    markers_df = measures_df.selectExpr(
        *keys, "domingo", "pack_type", f"explode({non_null_measures_sql}) AS marker"
    ).dropDuplicates()
    avg_exprs = {
        "pack_avg_cantidad": "try_divide(sum(packs), count_if(marker = 'packs'))",
        "pack_avg_monto": f"try_divide({packs.total_cents_sql()}, count_if(marker = 'cents')) / 100",
    }
    features_df = packs.aggregate_weekly_features(
        union_by_name([measures_df, markers_df]), keys, packs.all_features() | avg_exprs
    )
    return _upsert_changes(features_df, target, LIVE_PACK_FEATURES, every, source)


def _upsert_changes(
    aggregated_df: DataFrame,
    target: Warehouse,
    spec: TableSpec,
    every: str | None,
    source: Table | None = None,
) -> StreamingQuery:
    manifest = target.table(
        TableSpec(
            f"{spec.name}_input_files", "path STRING, modified BIGINT", key=("path",)
        )
    )

    def write_batch(changes_df: DataFrame, batch_id: int) -> None:
        if source is not None:
            _validate_append_only_source(source, manifest)
        target.keyed_table(spec).upsert(changes_df, batch_id)

    return start(aggregated_df, write_batch, target, spec.name, every)


def _validate_append_only_source(source: Table, manifest: Table) -> None:
    """Raise ValueError if a file in `manifest` was modified or removed from `source`; otherwise record the new files."""
    listing_df = source.spark.read.format("binaryFile").load(
        source.path, recursiveFileLookup=True
    )
    current_files_df = listing_df.selectExpr(
        "path", "unix_millis(modificationTime) AS modified"
    )
    if changed_file := manifest.read_or_empty().subtract(current_files_df).first():
        raise ValueError(
            f"{changed_file.path} was replaced after it had been counted; start the stream in a new output folder"
        )
    manifest.append_new(current_files_df)
