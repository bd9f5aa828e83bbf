"""Bounded longest common prefix (LCP) arrays computed from the Burrows-Wheeler transform (BWT).

Interval expansion follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform" (2013), vectorized over each level of the queue.
"""

import numpy as np

from airtally.llm.arrays import sliding_uint64, concat_ranges, run_start_mask


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of the cyclic `text`, sorted by at least the first `depth` bytes of each suffix."""
    keys = sliding_uint64(np.resize(text, len(text) + 7))[: len(text)].byteswap()
    order, sorted_bytes = np.argsort(keys), 8
    rank_bits = len(text).bit_length()
    ranks_per_key = min(64 // rank_bits, 8)
    while sorted_bytes < depth:
        ranks = np.empty(len(text), np.uint64)
        ranks[order] = np.cumsum(run_start_mask(keys[order]))
        keys = ranks
        for step in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -step * sorted_bytes)
        order = np.argsort(keys)
        sorted_bytes = sorted_bytes * ranks_per_key
    return order


def bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix with the previous one, capped at `limit`.

    Suffixes with a common prefix form an interval, and prepending a byte to that prefix gives another interval. A
    boundary first reached at the end of an interval for a prefix of n + 1 bytes has LCP n. Only intervals that reach
    a new boundary are extended, so values are found in increasing order and the search can stop at `limit`.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    is_run_start = run_start_mask(bwt[order])
    # For each row: its LF mapping (the row of the suffix one byte earlier) and the previous and next rows with its byte.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[order] = np.arange(size)
    prev_occurrence[order] = np.where(is_run_start, -1, np.roll(order, 1))
    next_occurrence[order] = np.where(
        np.roll(is_run_start, -1), size, np.roll(order, -1)
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(limit):
        if not len(starts):
            break
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # Each distinct byte in an interval gives one extension. These are disjoint, so sorting aligns starts and ends.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, widths)]])
            + 1
        )
        is_new_boundary = lcp[ends] == limit
        starts = starts[is_new_boundary]
        ends = ends[is_new_boundary]
        lcp[ends] = length
    return lcp[:size]


def min_owner_per_substring(
    text: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """For each position, return the minimum owner over all occurrences of the `length`-byte substring starting there."""
    suffixes = build_suffix_array(text, length)
    starts = np.flatnonzero(bounded_lcp_array(text[suffixes - 1], length) < length)
    min_owners = np.empty_like(owners)
    min_owners[suffixes] = np.repeat(
        np.minimum.reduceat(owners[suffixes], starts), np.diff(starts, append=len(text))
    )
    return min_owners
