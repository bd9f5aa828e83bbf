"""Shingle sets and their one-permutation MinHash signatures.

Empty bins are filled as in Shrivastava, "Optimal densification for fast and accurate minwise hashing" (2017).
"""

from itertools import count, pairwise

import numpy as np

from airtally.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
)
from airtally.llm.texts import TextBatch


def compute_shingle_sets(
    texts: TextBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the sorted 64-bit hashes of each text's distinct `shingle_size`-word shingles, after ASCII lowercasing.

    A shorter text yields one shingle, and a text with no words none. Returns the concatenated sets and their sizes.
    """
    words = texts.lower_ascii().words()
    # Zero-pad short texts to one full shingle.
    padded_lengths = np.where(
        words.counts > 0, np.maximum(words.counts, shingle_size), 0
    )
    offsets = lengths_to_offsets(padded_lengths)
    counts = np.maximum(padded_lengths - shingle_size + 1, 0)
    word_hashes = np.zeros(offsets[-1], np.uint64)
    word_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes
    shingles = splitmix64(
        rolling_hashes(word_hashes, shingle_size)[concat_ranges(offsets[:-1], counts)]
    )
    doc_indices = lengths_to_segment_ids(counts)
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    is_distinct = run_start_mask(doc_indices, shingles)
    return shingles[is_distinct], np.bincount(
        doc_indices[is_distinct], minlength=len(texts)
    )


def compute_signatures(
    shingles: np.ndarray, set_sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a MinHash signature of `n_bins` values for each sorted shingle set.

    Two signatures match at a given position with probability equal to the sets' Jaccard similarity. The range of a
    single hash is split into equal bins, each storing its minimum shingle. Each empty bin follows its own pseudorandom
    probe sequence, shared by all sets, and copies the value of the first non-empty bin it finds.
    """
    bin_indices = lengths_to_segment_ids(set_sizes) * n_bins + (
        (shingles >> 32) * np.uint64(n_bins) >> 32
    ).astype(np.int64)
    is_min = run_start_mask(bin_indices)
    signatures = np.zeros(len(set_sizes) * n_bins, np.uint64)
    is_filled = np.zeros(len(set_sizes) * n_bins, bool)
    signatures[bin_indices[is_min]], is_filled[bin_indices[is_min]] = (
        shingles[is_min],
        True,
    )
    empty_bins = np.flatnonzero(~is_filled & np.repeat(set_sizes > 0, n_bins))
    for attempt in count():
        if not len(empty_bins):
            return signatures.reshape(-1, n_bins)
        probes = (
            splitmix64(attempt * n_bins + np.arange(n_bins)) % np.uint64(n_bins)
        ).astype(np.int64)
        source_bins = empty_bins + (probes - np.arange(n_bins))[empty_bins % n_bins]
        found = is_filled[source_bins]
        signatures[empty_bins[found]] = signatures[source_bins[found]]
        empty_bins = empty_bins[~found]


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute an LSH bucket key per signature and band by hashing the band index with the band's signature values."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = splitmix64(splitmix64(keys) ^ values)
    return keys
