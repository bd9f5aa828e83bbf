"""Harmonic bin packing of tokenized documents into training sequences.

A piece longer than 1 / (k + 1) of the capacity and at most 1 / k of it belongs to size class k, and a sequence of that
class holds exactly k pieces. A piece's rank within its class therefore determines its sequence, so each partition is
packed independently with two window functions and no search (Lee and Lee, "A simple on-line bin-packing algorithm",
1985).

Standard harmonic packing can leave half of a sequence empty. To reduce padding, a document that underfills its slot is
split so that the first piece exactly fills a slot of the next class, and each partition's leftover pieces from
incomplete sequences are concatenated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from airtally.llm.arrays import binary_array, lengths_to_offsets, lengths_to_segment_ids
from airtally.llm.corpus import sanitize_text
from airtally.llm.texts import TextBatch, iter_blocks
from airtally.llm.tokenizer import TokenizerFile

_ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    slack: int = 16,
) -> DataFrame:
    """Tokenize `text`, append `end_id` to each document, and pack the tokens into sequences of up to `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` (within the document), `length`, `ids` (little-endian uint32),
    `doc_tokens`, `sequence_id` (unique but not consecutive) and `offset` (within the sequence, contiguous from 0). No
    piece leaves more than `slack` tokens of its slot unused; with `slack=capacity`, only documents that exceed the
    capacity and leftover pieces are split. Each input partition is packed independently, so the layout depends on the
    partitioning and there are no hot keys.

    A null or empty text produces only `end_id`. Null and duplicate document ids are passed through, duplicate rows are
    packed once per occurrence, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    if capacity < 1 or slack < 0:
        raise ValueError("the capacity must be positive and the slack not negative")
    tokenizer = TokenizerFile(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_count = 0
        for block in iter_blocks(batches):
            token_ids, doc_tokens = tokenizer.load().encode(
                TextBatch.of(block["text"]), end_id
            )
            doc_indices, lengths = split_harmonic_pieces(doc_tokens, capacity, slack)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_indices),
                    "worker": block["worker"].take(doc_indices),
                    "arrival": piece_count + np.arange(len(doc_indices)),
                    "start": lengths_to_offsets(lengths)[:-1]
                    - lengths_to_offsets(doc_tokens)[doc_indices],
                    "length": lengths,
                    "ids": binary_array(token_ids, lengths),
                    "doc_tokens": doc_tokens[doc_indices],
                }
            )
            piece_count += len(doc_indices)

    partition_id = spark_partition_id().alias("worker")
    texts = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), partition_id
    )
    schema = "doc_id long, worker int, arrival long, start long, length long, ids binary, doc_tokens long"
    return _fill_sequences(texts.mapInArrow(tokenize_and_split, schema), capacity)


def split_harmonic_pieces(
    doc_tokens: np.ndarray, capacity: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split documents into pieces and return each piece's document index and length, in document order.

    Every piece is within `slack` tokens of the maximum length for its size class.
    """
    doc_indices = [lengths_to_segment_ids(doc_tokens // capacity)]
    lengths = [np.full(len(doc_indices[0]), capacity)]
    remainders = doc_tokens % capacity
    while len(pending_docs := np.flatnonzero(remainders)):
        remainder = remainders[pending_docs]
        size_class = capacity // remainder
        length = np.where(
            capacity // size_class - remainder <= slack,
            remainder,
            capacity // (size_class + 1),
        )
        remainders[pending_docs] -= length
        doc_indices.append(pending_docs)
        lengths.append(length)
    order = np.argsort(np.concatenate(doc_indices), kind="stable")
    return np.concatenate(doc_indices)[order], np.concatenate(lengths)[order]


def _fill_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    # Every window is partitioned by `worker` first, so they all share a single shuffle.
    class_window = Window.partitionBy("worker", "class").orderBy("arrival")
    full_class_window = class_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = (
        Window.partitionBy("worker")
        .orderBy("class", "arrival")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = (
        pieces.repartition("worker")
        .withColumn("class", expr(f"{capacity} DIV length"))
        .withColumns(
            {
                "rank": row_number().over(class_window) - 1,
                "in_class": count("*").over(full_class_window),
            }
        )
        .withColumn("leftover", expr("rank >= in_class - in_class % class"))
        .withColumn("opens", expr("rank % class = 0 AND NOT leftover"))
        .withColumns(
            {
                "opened": count_if("opens").over(cumulative_window),
                "before": F.sum("length").over(cumulative_window) - col("length"),
                "left_before": F.sum(expr("if(leftover, length, 0)")).over(
                    cumulative_window
                )
                - col("length"),
            }
        )
        .withColumn(
            "sequence_start",
            F.max(expr("if(opens, before, 0)")).over(cumulative_window),
        )
        .withColumn("place", expr("if(leftover, left_before, before - sequence_start)"))
    )
    # Only leftover pieces can span two sequences. Leftover sequences get odd ids and complete sequences get even ids.
    split_df = (
        ranked_df.selectExpr(
            "*",
            f"explode(sequence(place DIV {capacity}, (place + length - 1) DIV {capacity})) AS lap",
        )
        .withColumn("skipped", expr(f"greatest(lap * {capacity} - place, 0)"))
        .withColumn(
            "taken", expr(f"least(length, (lap + 1) * {capacity} - place) - skipped")
        )
    )
    return split_df.selectExpr(
        "doc_id",
        "start + skipped AS start",
        "taken AS length",
        f"substring(ids, int(skipped * {_ID_BYTES} + 1), int(taken * {_ID_BYTES})) AS ids",
        "doc_tokens",
        "shiftleft(bigint(worker), 32) + if(leftover, 2 * lap + 1, 2 * (opened - 1)) AS sequence_id",
        f"(place + skipped) % {capacity} AS offset",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence: `sequence_id`, `n_tokens`, piece `offsets`, `ids`.

    `ids` is padded to `capacity` with `pad_id`, unless `n_tokens` is a power of two, which can be batched as is.
    """
    pad_hex = pad_id.to_bytes(_ID_BYTES, "little").hex()
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    pad_count_expr = f"int(if(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens))"
    concat_ids_expr = (
        "aggregate(pieces.ids, X'', (whole, piece) -> concat(whole, piece))"
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.offset AS offsets",
        f"concat({concat_ids_expr}, unhex(repeat('{pad_hex}', {pad_count_expr}))) AS ids",
    )
