"""Event deduplication across micro-batches, with no limit on how late a duplicate can arrive."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from airtally.operators.events import deduplicate_events, prefilter_by_event_ids
from airtally.sizing import tune_partition_settings
from airtally.sources.spec import TableSpec
from airtally.sources.table import Table
from airtally.sources.warehouse import Warehouse


def make_batch_partitioned_spec(spec: TableSpec, name: str) -> TableSpec:
    """Return a copy of `spec` partitioned by an added `batch_id` column, with one partition per micro-batch."""
    return replace(
        spec,
        name=name,
        schema=f"{spec.schema}, batch_id BIGINT",
        partition_by=("batch_id",),
    )


@dataclass(frozen=True)
class EventLedger:
    """A deduplication store holding the first-loaded row of each event in a stream, partitioned by batch ID.

    Spark's streaming `dropDuplicates` would keep an arbitrary row when a batch contains several deliveries, and without
    a watermark it would hold every ID in executor state indefinitely. The ledger stores IDs in Parquet instead. A batch
    reads only the stored IDs within its own ID range and shuffles only those close to its own IDs.
    """

    table: Table

    @classmethod
    def of(
        cls,
        target: Warehouse,
        stream_name: str,
        event_spec: TableSpec,
        columns: Sequence[str] = (),
    ) -> Self:
        """Return a stream's ledger for one feed. It stores `event_id` and `columns`, or all columns by default."""
        stored_spec = event_spec.only("event_id", *columns) if columns else event_spec
        return cls(
            target.table(
                make_batch_partitioned_spec(
                    stored_spec, f"{stream_name}_{event_spec.name}"
                )
            )
        )

    def admit(
        self, batch_df: DataFrame, batch_id: int, order: str = "load_date"
    ) -> DataFrame:
        """Store and return the events not seen in earlier batches, keeping the first row of each by `order`."""
        deduplicated_df = deduplicate_events(
            batch_df, self.table.spec.without("batch_id").columns, order=order
        )
        existing_df = prefilter_by_event_ids(self.through(batch_id - 1), batch_df)
        self.table.replace_slice(
            tune_partition_settings(
                deduplicated_df.join(existing_df, "event_id", "left_anti")
            ),
            batch_id,
        )
        return self.table.read_slices([batch_id])

    def through(self, batch_id: int) -> DataFrame:
        """Return the events stored up to and including `batch_id`."""
        return self.table.read_or_empty().filter(f"batch_id <= {batch_id}")
