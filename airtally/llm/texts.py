"""Text batches stored as a single byte array, for vectorized splitting and hashing of words and lines."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from airtally.llm.arrays import (
    LOW_BYTE_MASKS,
    splitmix64,
    sliding_uint64,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

BLOCK_BYTES = 1 << 20

# Disjoint byte classes. A non-ASCII UTF-8 character is one lead byte followed by one to three continuation bytes.
BYTE_CLASSES = {
    "space": b" \t\n\x0b\x0c\r",
    "lower": bytes(range(ord("a"), ord("z") + 1)),
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "symbol": b"#*$%&|<>",
    "punctuation": b".,;:!?",
    "lead": bytes(range(0xC0, 0x100)),
    "continuation": bytes(range(0x80, 0xC0)),
}
_BYTE_CLASS_LOOKUP = np.full(256, len(BYTE_CLASSES), np.uint8)
for _number, _members in enumerate(BYTE_CLASSES.values()):
    _BYTE_CLASS_LOOKUP[list(_members)] = _number

_SHORT_SPAN_BYTES = 32


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a text batch. The spans of text `i` are at indices `offsets[i] : offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's bytes."""
        lengths = self.ends - self.starts
        uint64_view = sliding_uint64(self.data)
        hashes = splitmix64(
            splitmix64(lengths)
            ^ (uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = splitmix64(
                hashes[pending]
                ^ (
                    uint64_view[self.starts[pending] + offset]
                    & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for span in pending.tolist():
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[span] : self.ends[span]]
            )
        return hashes

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` consecutive spans within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def total(self, mask: np.ndarray) -> np.ndarray:
        """Count the spans selected by `mask` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.offsets) - 1)


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in one byte buffer, where text `i` is `data[offsets[i] : offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> Self:
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower_ascii(self) -> Self:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(
            self.data + (self.data - ord("A") < 26) * np.uint8(32), self.offsets
        )

    def words(self) -> Spans:
        """Split into words on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
        return self._runs((self.data != ord(" ")) & (self.data - ord("\t") > 4))

    def lines(self) -> Spans:
        """Split into lines on line feeds, omitting empty lines."""
        return self._runs(self.data != ord("\n"))

    def class_counts(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Count the bytes of each of the `BYTE_CLASSES` per range. The ranges must be sorted and disjoint."""
        n_classes = len(BYTE_CLASSES) + 1
        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        bin_indices = (
            np.repeat(np.arange(len(lengths)) * n_classes, lengths)
            + _BYTE_CLASS_LOOKUP[self.data]
        )
        counts = np.bincount(bin_indices, minlength=len(lengths) * n_classes).reshape(
            -1, n_classes
        )[1::2]
        return dict(zip(BYTE_CLASSES, counts.T))

    def _runs(self, mask: np.ndarray) -> Spans:
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def block_slices(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Split rows into blocks of about `block_bytes`. A block overshoots by less than the size of its last value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    block_starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // block_bytes)
    )
    return [
        slice(*bounds) for bounds in pairwise([*block_starts.tolist(), len(values)])
    ]


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds at most about `block_bytes` in its `text` column."""
    for batch in batches:
        for rows in block_slices(batch["text"], block_bytes):
            yield batch[rows]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` per block with a `TextBatch` and the same rows of any extra arguments."""

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        blocks = block_slices(texts) or [slice(0)]
        return pa.concat_arrays(
            [
                func(
                    TextBatch.of(texts[rows]),
                    *[column[rows] for column in extra_columns]
                )
                for rows in blocks
            ]
        )

    return arrow_udf(apply, return_type)
