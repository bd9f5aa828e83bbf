"""Shuffle large numbers of small records, such as one per word of a corpus.

The overhead of a Spark row exceeds the size of such a record, so all records of an input batch that belong to the same
bucket are packed into one row. Each column is encoded in the fewest bytes that fit its value range within the batch.
Spark then groups the packed rows by bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.llm.arrays import (
    LOW_BYTE_MASKS,
    binary_array,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from airtally.llm.texts import TextBatch

PACKED_SCHEMA = "address long, bases binary, widths binary, records binary"
MIN_BUCKETS = 256
RECORDS_PER_BUCKET = 1 << 20


class Records(dict[str, np.ndarray]):
    """A columnar batch of records, stored as equal-length int64 arrays."""

    @classmethod
    def of(cls, **columns: np.ndarray | int) -> Self:
        """Create records from arrays, broadcasting scalars to full columns."""
        arrays = np.broadcast_arrays(*columns.values())
        return cls(
            {name: array.astype(np.int64) for name, array in zip(columns, arrays)}
        )

    @classmethod
    def concat(cls, batches: Iterable[Self]) -> Self:
        """Concatenate one or more batches of records."""
        batches = list(batches)
        if len(batches) == 1:
            return batches[0]
        return cls(
            {
                name: np.concatenate([batch[name] for batch in batches])
                for name in batches[0]
            }
        )

    @property
    def size(self) -> int:
        """The number of records."""
        return len(next(iter(self.values())))

    def take(self, rows: np.ndarray) -> Self:
        """Select records by boolean mask or index array."""
        rows = np.flatnonzero(rows) if rows.dtype == bool else rows
        return Records({name: column[rows] for name, column in self.items()})


def estimate_num_buckets(n_records: float) -> int:
    """Estimate the number of buckets needed for each to fit in a Python worker's memory."""
    return max(MIN_BUCKETS, int(n_records // RECORDS_PER_BUCKET) + 1)


def iter_chunks(
    batches: Iterable[Records], chunk_size: int = 2 * RECORDS_PER_BUCKET
) -> Iterator[Records]:
    """Coalesce batches into chunks of roughly `chunk_size` records. A bucket without hot keys fits in one chunk."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(records.size for records in buffer) >= chunk_size:
            yield Records.concat(buffer)
            buffer = []
    if buffer:
        yield Records.concat(buffer)


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions records with the given `columns` by key.

    Each batch is split at most `fan_out` ways; otherwise packed rows would hold single records on a large corpus.
    Higher bucket counts take multiple shuffle stages, each resolving one base-`fan_out` digit of the bucket id.
    """

    columns: tuple[str, ...]
    buckets: int
    fan_out: int = 8192

    def pack(self, records: Records, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Pack records into `PACKED_SCHEMA` rows, bucketed by `keys`, which must be unsigned and well distributed."""
        if records.size:
            bucket_ids = (keys % np.uint64(self.buckets)).astype(np.int64)
            yield self._split(
                Records(records, bucket=bucket_ids),
                self._spans()[0],
                lane=int(bucket_ids[0]),
            )

    def reduce(
        self,
        packed: DataFrame,
        reducer: Callable[[Iterator[Records]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Stream each bucket's records through `reducer`, which yields rows matching `schema`."""

        def make_repartitioner(span: int):
            def repartition(
                key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
            ) -> Iterator[pa.RecordBatch]:
                for records in iter_chunks(map(self._unpack, batches)):
                    yield self._split(records, span, lane=key[0].as_py())

            return repartition

        def reduce_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            unpacked = map(self._unpack, batches)
            yield from reducer(
                Records({name: records[name] for name in self.columns})
                for records in unpacked
            )

        for span in self._spans()[1:]:
            packed = packed.groupBy("address").applyInArrow(
                make_repartitioner(span), PACKED_SCHEMA
            )
        return packed.groupBy("address").applyInArrow(reduce_bucket, schema)

    def _spans(self) -> list[int]:
        """Return, for each shuffle stage, the number of consecutive buckets still grouped together after it."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _split(self, records: Records, span: int, lane: int) -> pa.RecordBatch:
        # Salt the unresolved digits with the sender's `lane` so that each address receives one bucket's worth of data.
        prefixes = records["bucket"] // span
        order = np.argsort((prefixes % self.fan_out).astype(np.uint16), kind="stable")
        columns = [records[name] for name in (*self.columns, "bucket")]
        bases = np.array([column.min() for column in columns], np.int64)
        max_deltas = [
            int(column.max()) - int(base) for column, base in zip(columns, bases)
        ]
        widths = np.array([(delta.bit_length() + 7) // 8 for delta in max_deltas])
        # Records need at least one byte to be countable. The bucket id is not needed after the final shuffle.
        widths[0] = max(widths[0], 1)
        if span == 1:
            widths[-1] = 0
        # Each column is written as eight little-endian bytes; the next column overwrites the unused high bytes.
        buffer = np.empty((records.size, widths.sum() + 8), np.uint8)
        for column, base, width, offset in zip(
            columns, bases, widths, lengths_to_offsets(widths)
        ):
            if width:
                np.subtract(
                    column, base, out=buffer[:, offset : offset + 8].view("<i8")[:, 0]
                )
        packed = buffer[:, : widths.sum()].view(f"V{widths.sum()}")[:, 0].take(order)
        run_starts = np.flatnonzero(run_start_mask(prefixes[order]))
        header_lengths = np.full(len(run_starts), len(columns))
        return pa.record_batch(
            {
                "address": prefixes[order[run_starts]] * span + lane % span,
                "bases": binary_array(np.tile(bases, len(run_starts)), header_lengths),
                "widths": binary_array(
                    np.tile(widths.astype(np.uint8), len(run_starts)), header_lengths
                ),
                "records": binary_array(
                    packed.view(np.uint8),
                    np.diff(run_starts, append=len(order)) * widths.sum(),
                ),
            }
        )

    def _unpack(self, batch: pa.RecordBatch) -> Records:
        bases = TextBatch.of(batch["bases"]).data.view(np.int64).reshape(len(batch), -1)
        widths = (
            TextBatch.of(batch["widths"]).data.astype(np.int64).reshape(len(batch), -1)
        )
        packed = TextBatch.of(batch["records"])
        strides = widths.sum(axis=1)
        counts = np.diff(packed.offsets) // strides
        offsets = np.repeat(packed.offsets[:-1], counts) + concat_ranges(
            0, counts
        ) * np.repeat(strides, counts)
        windows = sliding_uint64(packed.data)
        records = Records()
        for name, base, width in zip((*self.columns, "bucket"), bases.T, widths.T):
            records[name] = np.repeat(base, counts)
            if width.any():
                records[name] += (
                    windows[offsets] & np.repeat(LOW_BYTE_MASKS[width], counts)
                ).view(np.int64)
                offsets += np.repeat(width, counts)
        return records
