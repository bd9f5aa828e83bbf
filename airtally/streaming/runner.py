"""Helpers for starting streaming queries and replaying stored tables through them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from airtally.runtime import new_scratch_path, run_concurrently
from airtally.sources import files
from airtally.sources.warehouse import Warehouse


def start(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    target: Warehouse,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `write_batch`, resuming from the checkpoint for `name`.

    Args:
        df: A streaming DataFrame.
        write_batch: Called with a batch and its ID. May be called again with the same arguments after a restart.
        target: Warehouse that stores the checkpoint, alongside the tables whose state it tracks.
        name: Unique name of the stream within `target`.
        every: Trigger interval, such as "10 minutes". If omitted, the query processes all available data and stops.
    """
    trigger_options = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", target.folder(f"stream_progress/{name}"))
        .trigger(**trigger_options)
        .start()
    )


@dataclass(frozen=True)
class ReplayConfig:
    """Settings for splitting stored rows into `batches` roughly equal-sized batches by the date column `day`."""

    day: str
    newest_first: bool = False
    batches: int = 3

    def conditions(self, df: DataFrame) -> list[str]:
        """Return one SQL predicate per batch. Each row matches exactly one; null dates go in the oldest batch."""
        quantiles = [batch / self.batches for batch in range(1, self.batches + 1)]
        *boundaries, _ = df.agg(
            percentile_approx(self.day, quantiles, accuracy=100)
        ).first()[0] or [None]
        lower_bounds = [
            "true",
            *[f"{self.day} > DATE '{boundary}'" for boundary in boundaries],
        ]
        upper_bounds = [
            *[
                f"({self.day} <= DATE '{boundary}' OR {self.day} IS NULL)"
                for boundary in boundaries
            ],
            "true",
        ]
        predicates = [
            f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)
        ]
        return predicates[::-1] if self.newest_first else predicates


def replay(
    start_query: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    config: ReplayConfig,
) -> None:
    """Replay historical data through a streaming job, to test it or to compare it with a batch job.

    Args:
        start_query: Starts the job, given one streaming DataFrame per table. Called once per batch.
        tables: The historical data. Batch boundaries are computed from the first table.
        config: The order and number of batches.
    """
    spark = tables[0].sparkSession
    conditions = config.conditions(tables[0])
    tables_by_path = {new_scratch_path(spark): df for df in tables}
    write_tasks, streams = [], []
    for path, df in tables_by_path.items():
        for batch_index, condition in enumerate(conditions):
            write_tasks.append(
                partial(
                    df.filter(condition).write.parquet, f"{path}/waiting/{batch_index}"
                )
            )
        files.make_folder(spark, f"{path}/landed")
        streams.append(
            spark.readStream.schema(df.schema).parquet(
                f"{path}/landed", recursiveFileLookup=True
            )
        )
    run_concurrently(spark, *write_tasks)
    for batch_index in range(len(conditions)):
        for path in tables_by_path:
            files.rename(
                spark, f"{path}/waiting/{batch_index}", f"{path}/landed/{batch_index}"
            )
        start_query(*streams).awaitTermination()
