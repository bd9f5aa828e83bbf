"""Distributed reading and writing of a corpus as a single Huffman-coded stream of token ids.

A token directory holds two Parquet tables, so it works on any file system and a failed task leaves no partial output:

- `code`: every `token_id` that occurs and its code length in `bits`, which is enough to rebuild a canonical code.
- `segments`: the stream in order, split at document boundaries. Each row has the stream positions `first_token` and
  `end_token`, its `doc_ids` and their `doc_tokens`, the encoded `payload`, and `checkpoints`: the bit offset of each
  block of `block_ids` ids. Decoding can start at any checkpoint.

Ids are returned as binary values of little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from airtally.llm.arrays import binary_array, list_array, lengths_to_offsets
from airtally.llm.corpus import sanitize_text
from airtally.llm.huffman import HuffmanCode
from airtally.llm.session import checkpoint
from airtally.llm.texts import TextBatch, iter_blocks
from airtally.llm.tokenizer import TokenizerFile

_DOCUMENT_FIELDS = "doc_ids array<long>, doc_tokens array<long>"
_RAW_SEGMENT_SCHEMA = (
    f"part long, first_token long, n_tokens long, {_DOCUMENT_FIELDS}, ids binary"
)
_ENCODED_SEGMENT_SCHEMA = f"first_token long, end_token long, {_DOCUMENT_FIELDS}, block_ids long, checkpoints array<long>, payload binary"
# Rows are large, so Parquet must check the row group size after every row.
_WRITER_OPTIONS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = 18,
    ids_per_block: int = 256,
) -> None:
    """Tokenize `text`, append `end_id` to each document, and write the ids in ascending `doc_id` order to a new `path`.

    The Huffman code is built from corpus-wide token counts and uses at most `max_bits` bits per id. Null or empty text
    yields only `end_id`. Null `doc_id`s sort last, ties are broken by a hash of the text, and duplicate rows are
    preserved. Other columns are ignored. Empty input produces a directory that reads back as empty.
    """
    spark = docs.sparkSession
    sorted_docs = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sorted_docs = sorted_docs.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    raw_segments = checkpoint(
        _tokenize(sorted_docs, TokenizerFile(spark, tokenizer_path), end_id)
    )

    # Small enough to collect: one row per vocabulary id and one row per partition.
    token_counts = (
        raw_segments.mapInArrow(_count_ids, "token_id long, n long")
        .groupBy("token_id")
        .sum("n")
        .toArrow()
    )
    partition_sizes = sorted(raw_segments.groupBy("part").sum("n_tokens").collect())
    partition_offsets = dict(
        zip(
            [partition_id for partition_id, _ in partition_sizes],
            lengths_to_offsets([size for _, size in partition_sizes]).tolist(),
        )
    )
    code = HuffmanCode.from_counts(
        token_counts[0].to_numpy(), token_counts[1].to_numpy(), max_bits
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            ids = _unpack_raw_ids(segment)
            payload, checkpoints = code.encode(ids, ids_per_block)
            first_token = (
                partition_offsets[segment["part"].as_py()]
                + segment["first_token"].as_py()
            )
            yield pa.record_batch(
                {
                    "first_token": [first_token],
                    "end_token": [first_token + len(ids)],
                    "doc_ids": _single_list_array(segment["doc_ids"].values),
                    "doc_tokens": _single_list_array(segment["doc_tokens"].values),
                    "block_ids": [ids_per_block],
                    "checkpoints": _single_list_array(checkpoints),
                    "payload": [payload],
                }
            )

    raw_segments.mapInArrow(encode, _ENCODED_SEGMENT_SCHEMA).write.options(
        **_WRITER_OPTIONS
    ).parquet(f"{path}/segments")
    # Write the code table last, so that a readable directory is always complete.
    code_lengths = pa.table(
        {"token_id": code.symbols.astype(np.int64), "bits": code.lengths}
    )
    spark.createDataFrame(code_lengths).coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as one row per document: `doc_id`, `start` (stream offset), `n_tokens` and `ids`."""
    code = _read_huffman_code(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            doc_lengths = segment["doc_tokens"].values.to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["first_token"].as_py()
                    + lengths_to_offsets(doc_lengths)[:-1],
                    "n_tokens": doc_lengths,
                    "ids": binary_array(
                        _decode_segment(code, segment, 0, doc_lengths.sum()),
                        doc_lengths,
                    ),
                }
            )

    segments = spark.read.schema(_ENCODED_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    return segments.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read stream positions `[start, end)` as rows of `start` and `ids`, decoding only the overlapping blocks."""
    code = _read_huffman_code(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            first_token = segment["first_token"].as_py()
            overlap_start = max(start, first_token)
            overlap_end = min(end, segment["end_token"].as_py())
            if overlap_start < overlap_end:
                ids = _decode_segment(
                    code,
                    segment,
                    overlap_start - first_token,
                    overlap_end - first_token,
                )
                yield pa.record_batch(
                    {"start": [overlap_start], "ids": [ids.tobytes()]}
                )

    segments = spark.read.schema(_ENCODED_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    overlapping_segments = segments.filter(
        (col("first_token") < end) & (col("end_token") > start)
    )
    return overlapping_segments.mapInArrow(decode, "start long, ids binary")


def _tokenize(docs: DataFrame, tokenizer: TokenizerFile, end_id: int) -> DataFrame:
    """Tokenize into segments of raw ids, using the smallest integer type that fits and partition-relative positions."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for block in iter_blocks(batches):
            ids, doc_lengths = tokenizer.load().encode(
                TextBatch.of(block["text"]), end_id
            )
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "first_token": [position],
                    "n_tokens": [len(ids)],
                    "doc_ids": _single_list_array(block["doc_id"]),
                    "doc_tokens": _single_list_array(doc_lengths),
                    "ids": [ids.astype(np.min_scalar_type(ids.max())).tobytes()],
                }
            )
            position += len(ids)

    return docs.mapInArrow(tokenize, _RAW_SEGMENT_SCHEMA)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for segment in _iter_rows(batches):
        counts = np.bincount(_unpack_raw_ids(segment), minlength=len(totals))
        counts[: len(totals)] += totals
        totals = counts
    yield pa.record_batch({"token_id": np.flatnonzero(totals), "n": totals[totals > 0]})


def _read_huffman_code(spark: SparkSession, path: str) -> HuffmanCode:
    code_lengths = spark.read.parquet(f"{path}/code").toArrow()
    return HuffmanCode.from_lengths(
        code_lengths["token_id"].to_numpy(), code_lengths["bits"].to_numpy()
    )


def _decode_segment(
    code: HuffmanCode, segment: pa.StructScalar, start: int, end: int
) -> np.ndarray:
    ids_per_block = segment["block_ids"].as_py()
    checkpoints = segment["checkpoints"].values.to_numpy()[
        start // ids_per_block : (end - 1) // ids_per_block + 1
    ]
    return code.decode(segment["payload"].as_py(), checkpoints, ids_per_block)[
        start % ids_per_block :
    ][: end - start]


def _unpack_raw_ids(segment: pa.StructScalar) -> np.ndarray:
    data = segment["ids"].as_buffer()
    return np.frombuffer(data, f"u{data.size // segment['n_tokens'].as_py()}")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return list_array(values, [len(values)])
