"""Remove byte substrings that also occur in an earlier document, using suffix arrays over shards of the corpus."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from airtally.llm import arrays
from airtally.llm.bwt import min_owner_per_substring
from airtally.llm.corpus import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    Corpus,
    sanitize_text,
    with_result_columns,
)
from airtally.llm.session import checkpoint
from airtally.llm.suffix_shards import shard_regions
from airtally.llm.texts import TextBatch, iter_blocks, make_text_udf

_INDEX_BYTES = 1 << 17
_RESULT_SCHEMA = "struct<kept_bytes: binary, n_bytes: long, removed: array<struct<start: long, end: long>>>"


def remove_earlier_substrings(
    docs: DataFrame, min_length: int = 50, crowd: int = 128
) -> DataFrame:
    """Remove every `min_length`-byte substring of `text` that also occurs in a document with a smaller `doc_id`.

    The earliest document containing a passage keeps it. Duplicates are detected on the original input and never span
    document boundaries. Returns every input row with `kept_bytes` (binary, because a removal may split a UTF-8
    character), `n_bytes` (before removal) and `removed`, the maximal half-open byte intervals [`start`, `end`). These
    columns overwrite input columns with the same names. `crowd` only controls how many occurrences of a substring are
    indexed together and does not affect the result.

    A null text is treated as empty. Rows with the same id, including duplicate rows, are not deduplicated against each
    other, and null ids sort last. Long texts are indexed in overlapping chunks. Empty input returns an empty DataFrame.
    """
    if min_length < 1 or crowd < 1:
        raise ValueError("min_length and crowd must be positive")
    corpus = Corpus.of(docs)
    matches = (
        shard_regions(corpus, min_length, crowd)
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_match_shards, length=min_length),
            "id long, version long, start long, end long",
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_list(struct("start", "end")).alias("matches"))
    )
    joined_df = corpus.rows.join(checkpoint(matches), DOC_KEY_COLUMNS, "left")
    return with_result_columns(
        joined_df,
        make_text_udf(_remove_byte_intervals, _RESULT_SCHEMA)(
            sanitize_text("row.text"), col("matches")
        ),
    )


def _match_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate intervals in complete shards, batching small shards together. Cross-shard matches are valid too."""
    pending_batches = []
    for block in iter_blocks(batches, _INDEX_BYTES):
        shards = block["shard"].to_numpy()
        last_shard_start = int(np.searchsorted(shards, shards[-1]))
        if last_shard_start or (
            pending_batches and pending_batches[0]["shard"][0].as_py() != shards[0]
        ):
            yield _find_duplicate_intervals(
                pa.concat_batches([*pending_batches, block[:last_shard_start]]), length
            )
            pending_batches = []
        pending_batches.append(block[last_shard_start:])
    if pending_batches:
        yield _find_duplicate_intervals(pa.concat_batches(pending_batches), length)


def _find_duplicate_intervals(regions: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the byte intervals covered by `length`-byte substrings that also occur in a region with a smaller id."""
    ids = regions["id"].to_numpy()
    encoded_texts = regions["text"].dictionary_encode()
    texts = TextBatch.of(encoded_texts.dictionary)
    text_indices = encoded_texts.indices.to_numpy()
    n_windows = np.diff(texts.offsets) - length + 1
    min_id_per_text = np.full(len(texts), NULL_ID_SENTINEL)
    np.minimum.at(min_id_per_text, text_indices, ids)
    # Substrings that cross a region boundary belong to no document, so they keep the sentinel id.
    owner_ids = np.full(len(texts.data), NULL_ID_SENTINEL)
    owner_ids[arrays.concat_ranges(texts.offsets[:-1], n_windows)] = np.repeat(
        min_id_per_text, n_windows
    )
    min_owner_ids = min_owner_per_substring(texts.data, owner_ids, length)

    region_indices = arrays.lengths_to_segment_ids(n_windows[text_indices])
    positions = arrays.concat_ranges(0, n_windows[text_indices])
    is_duplicate = (
        min_owner_ids[texts.offsets[text_indices][region_indices] + positions]
        < ids[region_indices]
    )
    is_run_start = arrays.run_start_mask(region_indices, is_duplicate)
    run_starts = np.flatnonzero(is_run_start & is_duplicate)
    run_ends = np.flatnonzero(np.roll(is_run_start, -1) & is_duplicate)
    matched_regions = regions.select([*DOC_KEY_COLUMNS, "offset"]).take(
        region_indices[run_starts]
    )
    offsets = matched_regions["offset"].to_numpy()
    intervals = {
        "start": offsets + positions[run_starts],
        "end": offsets + positions[run_ends] + length,
    }
    return pa.record_batch(
        {name: matched_regions[name] for name in DOC_KEY_COLUMNS} | intervals
    )


def _remove_byte_intervals(texts: TextBatch, matches: pa.Array) -> pa.Array:
    doc_indices = arrays.lengths_to_segment_ids(arrays.list_lengths(matches))
    starts, ends = (
        matches.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    start_indices, ends = arrays.merge_intervals([doc_indices], starts, ends)
    doc_indices = doc_indices[start_indices]
    starts = starts[start_indices]
    n_bytes = np.diff(texts.offsets)
    kept_bytes = texts.data[
        ~arrays.coverage_mask(
            len(texts.data),
            texts.offsets[doc_indices] + starts,
            texts.offsets[doc_indices] + ends,
        )
    ]
    intervals = arrays.struct_array(start=starts, end=ends)
    return arrays.struct_array(
        kept_bytes=arrays.binary_array(
            kept_bytes,
            n_bytes
            - np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64),
        ),
        n_bytes=n_bytes,
        removed=arrays.list_array(
            intervals, np.bincount(doc_indices, minlength=len(texts))
        ),
    )
