"""Distributed byte-level BPE encoding using a tree merge, and the corresponding decoding.

A long text is split recursively at its midpoint, regardless of token boundaries, and the leaves are encoded by separate
tasks. Tokens near a split may be wrong, so two halves are merged by re-encoding a window around the split. The window
doubles until the new tokens at both of its edges match the existing ones. Tokens outside the window then cannot change:
a token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    first,
    octet_length,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from airtally.llm.arrays import (
    binary_array,
    list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    struct_array,
)
from airtally.llm.corpus import sanitize_text, with_result_columns
from airtally.llm.texts import TextBatch, iter_blocks, make_text_udf
from airtally.llm.tokenizer import Encoder, TokenizerFile

_INITIAL_WINDOW_SIZE = 32
_MIN_MATCHING_TOKENS = 8


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_bytes: int = 16384,
    levels_per_shuffle: int = 6,
) -> DataFrame:
    """Return each row's `doc_id` and `ids`, matching the tokenizer library on the whole `text` with no special tokens added.

    The tokenizer must be byte-level and must not normalize. Texts are halved until each leaf is at most about
    `leaf_bytes`, and each task merges `levels_per_shuffle` levels of the tree; neither setting affects the result.

    Null or empty text yields no ids. Null and duplicate `doc_id`s are passed through, duplicate rows are preserved, and
    other columns are ignored. Empty input yields an empty result.
    """
    if leaf_bytes < 1 or levels_per_shuffle < 1:
        raise ValueError("leaf_bytes and levels_per_shuffle must be positive")
    tokenizer = TokenizerFile(docs.sparkSession, tokenizer_path)

    def encode_leaves(texts: TextBatch) -> pa.Array:
        ids, counts = tokenizer.load().encode(texts)
        return list_array(ids.view(np.int32), counts)

    @arrow_udf("array<int>")
    def merge_subtrees(sibling_groups: pa.Array) -> pa.Array:
        roots = [
            _merge_all_encodings(
                tokenizer.load(), [node.values.to_numpy() for node in siblings.values]
            )
            for siblings in sibling_groups
        ]
        return pa.array(roots, pa.list_(pa.int32()))

    encode_udf = make_text_udf(encode_leaves, "array<int>")
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    text_bytes = octet_length("text")
    max_text_bytes = texts.agg(F.max(text_bytes)).first()[0] or 0
    encoded = texts.filter(text_bytes <= leaf_bytes).select(
        "doc_id", encode_udf("text").alias("ids")
    )

    # Bucket texts by the number of shuffles their trees need, so one huge text adds no shuffles for the others.
    n_shuffles, lower_bound = 1, leaf_bytes
    while lower_bound < max_text_bytes:
        nodes = (
            texts.filter(
                (text_bytes > lower_bound)
                & (text_bytes <= lower_bound << levels_per_shuffle)
            )
            .withColumn("version", xxhash64("text"))
            .mapInArrow(
                partial(_split_into_leaves, leaf_bytes=leaf_bytes),
                "doc_id long, version long, node long, text binary",
            )
            .groupBy("doc_id", "version", "node")
            .agg(first("text").alias("text"), count("*").alias("copies"))
            .withColumn("ids", encode_udf("text"))
        )
        for _ in range(n_shuffles):
            nodes = (
                nodes.groupBy(
                    "doc_id",
                    "version",
                    "copies",
                    shiftright("node", levels_per_shuffle).alias("parent"),
                )
                .agg(
                    sort_array(collect_list(struct("node", "ids")))["ids"].alias(
                        "family"
                    )
                )
                .withColumns({"node": col("parent"), "ids": merge_subtrees("family")})
            )
        roots = nodes.withColumn("copy", expr("explode(sequence(1, copies))"))
        encoded = encoded.union(roots.select("doc_id", merge_subtrees("family")))
        n_shuffles = n_shuffles + 1
        lower_bound = lower_bound << levels_per_shuffle
    return encoded


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids`, including special tokens, into a `text` column, replacing any existing one.

    As in the tokenizer library, unknown ids are skipped and invalid UTF-8 becomes replacement characters. Null ids are
    also skipped, and a null array decodes to an empty string.
    """
    tokenizer = TokenizerFile(encoded.sparkSession, tokenizer_path)

    # Passing the ids through makes this UDF their only consumer, so Spark can encode and decode in one Python worker.
    @arrow_udf("struct<ids: array<int>, text: string>")
    def decode(id_lists: pa.Array) -> pa.Array:
        token_bytes = _ids_to_bytes(
            tokenizer.load(), id_lists.flatten().fill_null(-1).to_numpy()
        )
        texts = binary_array(
            token_bytes.data,
            np.diff(token_bytes.offsets[lengths_to_offsets(list_lengths(id_lists))]),
        ).to_pylist()
        return struct_array(
            ids=id_lists,
            text=pa.array(
                [text.decode(errors="replace") for text in texts], pa.string()
            ),
        )

    other_columns = [encoded[f"`{name}`"] for name in encoded.columns if name != "ids"]
    return with_result_columns(
        encoded.select(struct(*other_columns).alias("row"), "ids"), decode("ids")
    )


def merge_encodings(
    encoder: Encoder, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the encoding of the concatenation of two texts, given the encoding of each."""
    ids = np.concatenate([left, right])
    radius = _INITIAL_WINDOW_SIZE
    vocabulary = encoder.token_bytes

    def splits_character(index: int) -> bool:
        return (
            0 < index < len(ids)
            and vocabulary.data[vocabulary.offsets[ids[index]]] >> 6 == 0b10
        )

    while True:
        start = max(len(left) - radius, 0)
        end = min(len(left) + radius, len(ids))
        while splits_character(start):
            start -= 1
        while splits_character(end):
            end += 1
        old_ids = ids[start:end]
        new_ids = encoder.encode_text(
            _ids_to_bytes(encoder, old_ids).data.tobytes().decode()
        ).astype(ids.dtype)
        left_matches = start == 0 or np.array_equal(
            new_ids[:_MIN_MATCHING_TOKENS], old_ids[:_MIN_MATCHING_TOKENS]
        )
        right_matches = end == len(ids) or np.array_equal(
            new_ids[-_MIN_MATCHING_TOKENS:], old_ids[-_MIN_MATCHING_TOKENS:]
        )
        if left_matches and right_matches:
            return np.concatenate([ids[:start], new_ids, ids[end:]])
        radius *= 2


def _merge_all_encodings(encoder: Encoder, nodes: list[np.ndarray]) -> np.ndarray:
    if len(nodes) == 1:
        return nodes[0]
    middle = len(nodes) // 2
    return merge_encodings(
        encoder,
        _merge_all_encodings(encoder, nodes[:middle]),
        _merge_all_encodings(encoder, nodes[middle:]),
    )


def _split_into_leaves(
    batches: Iterator[pa.RecordBatch], leaf_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each text into numbered leaves, moving split points back to the nearest UTF-8 character boundary."""
    for block in iter_blocks(batches):
        texts = TextBatch.of(block["text"])
        sizes = np.diff(texts.offsets)
        n_leaves = 1 << np.ceil(np.log2(sizes / leaf_bytes)).astype(np.int64)
        text_indices, leaf_indices = lengths_to_segment_ids(n_leaves), concat_ranges(
            0, n_leaves
        )
        split_points = (
            texts.offsets[text_indices]
            + sizes[text_indices] * leaf_indices // n_leaves[text_indices]
        )
        while (is_continuation := texts.data[split_points] >> 6 == 0b10).any():
            split_points -= is_continuation
        leaves = {
            "node": leaf_indices,
            "text": binary_array(
                texts.data, np.diff(split_points, append=len(texts.data))
            ),
        }
        yield pa.record_batch(
            {name: block[name].take(text_indices) for name in ("doc_id", "version")}
            | leaves
        )


def _ids_to_bytes(encoder: Encoder, ids: np.ndarray) -> TextBatch:
    """Look up the bytes of each token id. Out-of-vocabulary ids map to empty bytes."""
    vocabulary = encoder.token_bytes
    starts = vocabulary.offsets.take(ids, mode="clip")
    ends = vocabulary.offsets.take(ids + np.int64(1), mode="clip")
    return TextBatch(
        vocabulary.data[concat_ranges(starts, ends - starts)],
        lengths_to_offsets(ends - starts),
    )
