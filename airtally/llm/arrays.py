"""NumPy and Arrow helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from functools import lru_cache

import numpy as np
import pyarrow as pa

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit value.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_CHUNK_SIZE = 1 << 15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    bits = values.astype(np.uint64)
    bits += 0x9E3779B97F4A7C15
    bits ^= bits >> 30
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits


def rolling_hashes(
    symbols: np.ndarray, width: int, base: int = 0xD1342543DE82EF95
) -> np.ndarray:
    """Compute the Rabin-Karp polynomial hash, modulo 2**64, of every window of `width` symbols. `base` must be odd.

    Weighting the symbols by inverse powers turns the rolling update into a prefix sum, which is computed in chunks
    that fit in the CPU cache.
    """
    inverse_powers, powers = _compute_power_tables(base, width)
    hashes = np.empty(max(len(symbols) - width + 1, 0), np.uint64)
    prefix_sums = np.zeros(len(powers) + 1, np.uint64)
    for start in range(0, len(hashes), _HASH_CHUNK_SIZE):
        chunk = symbols[start : start + len(powers)]
        size, count = len(chunk), len(chunk) - width + 1
        np.cumsum(chunk * inverse_powers[:size], out=prefix_sums[1 : size + 1])
        hashes[start : start + count] = (
            prefix_sums[width : size + 1] - prefix_sums[:count]
        ) * powers[width - 1 : size]
    return hashes


@lru_cache
def _compute_power_tables(base: int, width: int) -> list[np.ndarray]:
    factors = (pow(base, -1, 1 << 64), base)
    return [
        np.cumprod(np.full(_HASH_CHUNK_SIZE + width - 1, factor, np.uint64))
        for factor in factors
    ]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset from 0 to `len(data) + 8`, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always True."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all elements whose value is duplicated, and one representative of each distinct value."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_duplicate = np.empty_like(is_run_start)
    is_representative = np.empty_like(is_run_start)
    is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
    is_representative[order] = is_run_start
    return is_duplicate, is_representative


def merge_intervals(
    groups: list[np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each group defined by the `groups` columns.

    Returns the first row index and the end of each merged interval, ordered by group and start.
    """
    order = np.lexsort([starts, *reversed(groups)])
    shift = np.cumsum(run_start_mask(*[column[order] for column in groups])) * (
        int(ends.max(initial=0)) + 1
    )
    running_max_end = np.maximum.accumulate(ends[order] + shift)
    is_interval_start = np.ones(len(order), bool)
    is_interval_start[1:] = (starts[order] + shift)[1:] > running_max_end[:-1]
    return (
        order[is_interval_start],
        (running_max_end - shift)[np.roll(is_interval_start, -1)],
    )


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one interval."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and sequence lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each sequence."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, offsets, pa.py_buffer(np.ascontiguousarray(values))],
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, or 0 for nulls."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
