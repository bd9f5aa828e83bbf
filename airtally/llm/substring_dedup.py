"""Remove duplicate passages, detected with Rabin-Karp rolling hashes over sliding windows of words.

1. Each block of documents hashes its windows and flags local duplicates. Only one window per hash takes part in the
   global comparison, so even a passage that appears in a third of all documents does not cause bucket skew.
2. Windows are shuffled by hash to find duplicates across blocks.
3. Duplicate windows are shuffled by document and merged into maximal intervals, which are removed from the text.

Two windows are considered equal when they have the same 64-bit hash and a second, independent hash assigns them to the
same bucket. The bucket count scales with the corpus, so the false positive rate stays at about one window in 10**13.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.llm import arrays
from airtally.llm.corpus import (
    DOC_KEY_COLUMNS,
    Corpus,
    sanitize_text,
    with_result_columns,
)
from airtally.llm.exchange import (
    PACKED_SCHEMA,
    Exchange,
    Records,
    estimate_num_buckets,
    iter_chunks,
)
from airtally.llm.session import checkpoint
from airtally.llm.texts import TextBatch, iter_blocks, make_text_udf

_INTERVALS_SCHEMA = "array<struct<start: long, end: long>>"
_BUCKET_HASH_BASE = 0xAF251AF3B0F025B5
_BYTES_PER_WORD = 5
_BLOCK_BYTES = 2 << 20


def remove_repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from `text` every run of `window` words that occurs more than once, within or across documents.

    All occurrences are removed, including the first, and duplicates are detected on the original input. Returns every
    input row with the remaining `text` (whitespace preserved), `n_words` (before removal), `n_removed` and `removed`,
    the maximal half-open intervals [`start`, `end`) of word positions. These columns overwrite input columns with the
    same names.

    A null text is treated as empty, and texts shorter than the window are unchanged. Null and duplicate ids are
    allowed; duplicate rows count as repeated text. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus.of(docs)
    num_buckets = estimate_num_buckets(corpus.n_bytes / _BYTES_PER_WORD)
    hash_exchange = Exchange(("hash", "id", "version", "place"), num_buckets)
    doc_exchange = Exchange(("id", "version", "place"), num_buckets)
    # Sort so that a retried task builds the same blocks and therefore picks the same representative windows.
    texts = corpus.texts.sortWithinPartitions(*DOC_KEY_COLUMNS)
    windows = texts.mapInArrow(
        partial(_hash_windows, window=window, to=hash_exchange), PACKED_SCHEMA
    )
    duplicates = hash_exchange.reduce(
        windows, partial(_find_duplicate_windows, to=doc_exchange), PACKED_SCHEMA
    )
    schema = f"id long, version long, removed {_INTERVALS_SCHEMA}"
    intervals = doc_exchange.reduce(
        duplicates, partial(_merge_duplicate_windows, window=window), schema
    )
    remove_intervals_udf = make_text_udf(
        _remove_word_intervals,
        f"struct<text: string, n_words: long, n_removed: long, removed: {_INTERVALS_SCHEMA}>",
    )
    joined_df = corpus.rows.join(checkpoint(intervals), DOC_KEY_COLUMNS, "left")
    return with_result_columns(
        joined_df, remove_intervals_udf(sanitize_text("row.text"), col("removed"))
    )


def _hash_document_keys(windows: Records) -> np.ndarray:
    return arrays.splitmix64(windows["id"] ^ windows["version"])


def _flag_duplicate_windows(windows: Records) -> np.ndarray:
    """Flag windows with a duplicate hash in place, and return a mask selecting one representative per hash.

    `place` stores the duplicate flag in its lowest bit and the position of the window's first word in the other bits.
    """
    is_duplicate, is_representative = arrays.find_duplicates(windows["hash"])
    windows["place"] |= is_duplicate
    return is_representative


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int, to: Exchange
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, _BLOCK_BYTES):
        words = TextBatch.of(block["text"]).words()
        window_starts = words.windows(window)
        doc_indices = words.owners[window_starts]
        windows = Records.of(
            hash=arrays.rolling_hashes(words.hashes, window)[window_starts],
            id=block["id"].to_numpy()[doc_indices],
            version=block["version"].to_numpy()[doc_indices],
            place=2 * (window_starts - words.offsets[doc_indices])
            + (block["copies"].to_numpy() > 1)[doc_indices],
        )
        shuffle_keys = arrays.splitmix64(
            arrays.rolling_hashes(words.hashes, window, _BUCKET_HASH_BASE)[
                window_starts
            ]
        )
        # Non-representative windows are already flagged and only pass through this shuffle, so any bucket will do.
        passthrough_indices = np.flatnonzero(~_flag_duplicate_windows(windows))
        windows["hash"][passthrough_indices] = 0
        shuffle_keys[passthrough_indices] = _hash_document_keys(
            windows.take(passthrough_indices)
        )
        yield from to.pack(windows, shuffle_keys)


def _find_duplicate_windows(
    parts: Iterator[Records], to: Exchange
) -> Iterator[pa.RecordBatch]:
    seen = []
    for chunk in iter_chunks(parts):
        windows = Records.concat([*seen, chunk])
        seen = [windows.take(_flag_duplicate_windows(windows))]
        duplicates = windows.take(windows["place"] & 1 == 1)
        yield from to.pack(duplicates, _hash_document_keys(duplicates))


def _merge_duplicate_windows(
    parts: Iterator[Records], window: int
) -> Iterator[pa.RecordBatch]:
    duplicates = Records.concat(parts)
    starts = duplicates["place"] >> 1
    start_indices, ends = arrays.merge_intervals(
        [duplicates["id"], duplicates["version"]], starts, starts + window
    )
    ids = duplicates["id"][start_indices]
    versions = duplicates["version"][start_indices]
    doc_offsets = np.flatnonzero(arrays.run_start_mask(ids, versions))
    interval_structs = arrays.struct_array(start=starts[start_indices], end=ends)
    intervals = arrays.list_array(
        interval_structs, np.diff(doc_offsets, append=len(ids))
    )
    yield pa.record_batch(
        {"id": ids[doc_offsets], "version": versions[doc_offsets], "removed": intervals}
    )


def _remove_word_intervals(texts: TextBatch, removed: pa.Array) -> pa.Array:
    words = texts.words()
    interval_counts = arrays.list_lengths(removed)
    intervals = removed.flatten()
    doc_indices = arrays.lengths_to_segment_ids(interval_counts)
    word_starts, word_ends = (
        intervals.field(name).to_numpy() + words.offsets[doc_indices]
        for name in ("start", "end")
    )
    # Trailing whitespace is removed along with the preceding word.
    byte_starts = words.starts[word_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[word_ends],
        texts.offsets[doc_indices + 1],
    )
    kept_bytes = texts.data[
        ~arrays.coverage_mask(len(texts.data), byte_starts, byte_ends)
    ]
    n_removed_bytes = np.bincount(
        doc_indices, byte_ends - byte_starts, len(texts)
    ).astype(np.int64)
    return arrays.struct_array(
        text=arrays.binary_array(
            kept_bytes, np.diff(texts.offsets) - n_removed_bytes
        ).view(pa.string()),
        n_words=words.counts,
        n_removed=np.bincount(doc_indices, word_ends - word_starts, len(texts)).astype(
            np.int64
        ),
        removed=arrays.list_array(intervals, interval_counts),
    )
