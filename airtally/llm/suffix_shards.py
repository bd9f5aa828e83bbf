"""Partition a corpus into shards small enough for one suffix array each, co-locating duplicates with their source.

Every window of `length` bytes has an anchor (its minimizer): the n-gram with the smallest hash in the window. Equal
windows have equal anchors, and adjacent windows usually share one, so only about one anchor per ten bytes is shuffled.
Windows whose anchor occurs in no other document cannot be duplicated there and need no index. All others are assigned
to the shard of an earlier document with that anchor, called their leader. Adjacent windows usually have the same
leader, so a duplicated passage stays contiguous.

A hot (crowded) anchor would skew one shard with all the different contexts it occurs in. Its windows go through a
second pass that uses the whole window as the anchor. Equal windows can be split across shards freely: some of their
documents become leaders for the next few, and each leader is also added to the previous leader's shard.

Hashes only determine what is indexed together. The index does the exact byte comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, inline, lit, sequence, substring

from airtally.llm import arrays
from airtally.llm.corpus import DOC_KEY_COLUMNS, Corpus
from airtally.llm.exchange import (
    PACKED_SCHEMA,
    Exchange,
    Records,
    estimate_num_buckets,
    iter_chunks,
)
from airtally.llm.session import checkpoint
from airtally.llm.texts import TextBatch, iter_blocks

_PIECE_KEY_COLUMNS = (*DOC_KEY_COLUMNS, "offset")
_PIECE_BYTES = 1 << 18
_SHARD_STRIDE = 2048
_ANCHORS_PER_BLOCK = 400_000
# Odd multiplier that mixes an n-gram's last byte into the high bits of its hash.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64((1 << 24) - 1)
# Sentinel `shard` values for unassigned and hot anchors. Real shard ids are positive.
_OPEN, _CROWDED = -1, 0
# Sentinel `hash` for anchors that are already assigned and only pass through a bucket. Real hashes are odd.
_PASSING = 0


def shard_regions(corpus: Corpus, length: int, crowd: int) -> DataFrame:
    """Return document regions (`id`, `version`, byte `offset` and binary `text`), each assigned to a `shard`.

    Any window of `length` bytes that also occurs under a smaller id shares a shard with such an occurrence. A shard
    holds the text that at most about `crowd` documents have in common with two kilobytes of its leader.
    """
    pieces = (
        corpus.texts.select(*DOC_KEY_COLUMNS, col("text").cast("binary"))
        .filter(F.length("text") >= length)
        .withColumn(
            "offset",
            explode(sequence(lit(0), F.length("text") - length, lit(_PIECE_BYTES))),
        )
        .withColumn(
            "text", substring("text", col("offset") + 1, _PIECE_BYTES + length - 1)
        )
        .withColumn("offset", col("offset").cast("long"))
    )
    regions = checkpoint(
        _AnchorPass(length, (2 * length + 2) // 3, crowd, corpus.n_bytes).regions(
            pieces
        )
    )
    hot_regions = regions.filter(col("shard") == _CROWDED).drop("shard")
    hot_bytes = hot_regions.agg(F.sum(F.length("text"))).first()[0] or 0
    return regions.filter(col("shard") != _CROWDED).unionByName(
        _AnchorPass(length, length, crowd, hot_bytes).regions(hot_regions)
    )


def _hash_piece_keys(anchors: Records) -> np.ndarray:
    return arrays.splitmix64(
        arrays.splitmix64(anchors["id"] ^ anchors["version"])
        + anchors["offset"].view(np.uint64)
    )


@dataclass(frozen=True)
class _AnchorPass:
    """One sharding pass over `n_bytes` of document pieces, using anchors of `gram` bytes.

    Each anchor record represents `count` consecutive windows, the first at position `start` in its piece.
    """

    length: int
    gram: int
    crowd: int
    n_bytes: int

    @property
    def bytes_per_anchor(self) -> float:
        return (self.length - self.gram + 2) / 2

    @property
    def by_piece(self) -> Exchange:
        return Exchange(
            (*_PIECE_KEY_COLUMNS, "start", "count", "shard"),
            estimate_num_buckets(self.n_bytes / self.bytes_per_anchor),
        )

    @property
    def by_hash(self) -> Exchange:
        return Exchange((*self.by_piece.columns, "hash"), self.by_piece.buckets)

    def regions(self, pieces: DataFrame) -> DataFrame:
        # Sort so that a retried task builds the same blocks and therefore assigns the same anchors map-side.
        anchors = pieces.sortWithinPartitions(*_PIECE_KEY_COLUMNS).mapInArrow(
            self._send_anchors, PACKED_SCHEMA
        )
        assigned = self.by_hash.reduce(anchors, self._assign_bucket, PACKED_SCHEMA)
        schema = "id long, version long, offset long, cuts array<struct<shard: long, start: long, end: long>>"
        cuts = checkpoint(self.by_piece.reduce(assigned, self._merge_cuts, schema))
        return (
            pieces.join(cuts, list(_PIECE_KEY_COLUMNS))
            .select(*_PIECE_KEY_COLUMNS, "text", inline("cuts"))
            .select(
                *DOC_KEY_COLUMNS,
                "shard",
                (col("offset") + col("start")).alias("offset"),
                expr("substring(text, int(start + 1), int(end - start))").alias("text"),
            )
        )

    def _send_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for anchors in iter_chunks(
            map(self._anchors, iter_blocks(batches, _PIECE_BYTES)), _ANCHORS_PER_BLOCK
        ):
            assigned, pending = self._assign(anchors, last=False)
            assigned["hash"][:] = _PASSING
            shuffle_keys = np.concatenate(
                [_hash_piece_keys(assigned), arrays.splitmix64(pending["hash"])]
            )
            yield from self.by_hash.pack(
                Records.concat([assigned, pending]), shuffle_keys
            )

    def _anchors(self, block: pa.RecordBatch) -> Records:
        texts = TextBatch.of(block["text"])
        hashes = arrays.rolling_hashes(texts.data, self.gram)
        hashes *= _HASH_MULTIPLIER
        # Pack positions into the low bits, so a window's minimum identifies its leftmost n-gram with the smallest hash.
        minimizers = hashes & ~_POSITION_MASK
        minimizers |= np.arange(len(hashes), dtype=np.uint64)
        grams_covered = 1
        grams_per_window = self.length - self.gram + 1
        while grams_covered < grams_per_window:
            step = min(grams_covered, grams_per_window - grams_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            grams_covered = grams_covered + step
        # A run of windows ends when the anchor changes, or at the last window that fits entirely in its piece.
        window_limits = texts.offsets[1:] - self.length + 1
        is_boundary = np.append(arrays.run_start_mask(minimizers), True)
        is_boundary[texts.offsets[:-1]] = is_boundary[window_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        first_runs = np.searchsorted(boundaries, texts.offsets[:-1])
        n_runs = np.searchsorted(boundaries, window_limits) - first_runs
        runs = arrays.concat_ranges(first_runs, n_runs)
        starts = boundaries[runs]
        return Records.of(
            **{
                name: np.repeat(block[name].to_numpy(), n_runs)
                for name in _PIECE_KEY_COLUMNS
            },
            start=starts - np.repeat(texts.offsets[:-1], n_runs),
            count=boundaries[runs + 1] - starts,
            shard=_OPEN,
            hash=hashes[minimizers[starts] & _POSITION_MASK] | 1,
        )

    def _assign_bucket(self, parts: Iterator[Records]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for chunk, next_chunk in pairwise(chain(iter_chunks(parts), [None])):
            is_passthrough = chunk["hash"] == _PASSING
            assigned, pending = self._assign(
                Records.concat([*carryover, chunk.take(~is_passthrough)]),
                last=next_chunk is None,
            )
            carryover = [pending]
            assigned = Records.concat([chunk.take(is_passthrough), assigned])
            yield from self.by_piece.pack(assigned, _hash_piece_keys(assigned))

    def _assign(self, anchors: Records, last: bool) -> tuple[Records, Records]:
        """Split anchors into those with a final shard and those that must still be compared with later anchors."""
        is_duplicate, _ = arrays.find_duplicates(anchors["hash"])
        singletons, anchors = anchors.take(~is_duplicate), anchors.take(is_duplicate)
        anchors = anchors.take(
            np.lexsort(
                [
                    anchors[name]
                    for name in ("start", *reversed(_PIECE_KEY_COLUMNS), "hash")
                ]
            )
        )
        is_group_start = arrays.run_start_mask(anchors["hash"])
        group_ids = np.cumsum(is_group_start) - 1
        in_first_document = anchors["id"] == anchors["id"][is_group_start][group_ids]
        is_shared = np.bincount(group_ids, ~in_first_document)[group_ids] > 0
        if self.gram == self.length:
            assigned = self._follow_leaders(anchors.take(is_shared), chained=True)
            return assigned, Records.concat(
                [singletons, anchors.take(in_first_document)]
            )

        # Keep one anchor per hot hash pending, so that later anchors with that hash are also marked as hot.
        is_hot = (
            np.bincount(
                group_ids, np.where(anchors["shard"] == _CROWDED, self.crowd + 1, 1)
            )[group_ids]
            > self.crowd
        )
        anchors["shard"][is_hot] = _CROWDED
        assigned = [anchors.take(is_hot)]
        if last:
            assigned.append(
                self._follow_leaders(anchors.take(is_shared & ~is_hot), chained=False)
            )
        return Records.concat(assigned), Records.concat(
            [singletons, anchors.take(is_group_start | ~is_hot)]
        )

    def _follow_leaders(self, anchors: Records, chained: bool) -> Records:
        """Assign anchors, sorted by hash and id, to their leader's shard, and each leader to its own shard as well."""
        row_indices = np.arange(anchors.size)
        is_group_start = arrays.run_start_mask(anchors["hash"])
        doc_starts = np.flatnonzero(
            arrays.run_start_mask(anchors["hash"], anchors["id"])
        )
        occurrences = np.diff(doc_starts, append=anchors.size)
        is_leader = is_group_start.copy()
        if chained:
            # Sample leaders by id so that adjacent windows agree, weighted by the window's count in the document.
            is_leader[doc_starts] |= (
                arrays.splitmix64(anchors["id"][doc_starts]) % self.crowd
            ).astype(np.int64) < occurrences
        latest_leader = np.maximum.accumulate(np.where(is_leader, row_indices, 0))
        leaders = np.repeat(
            np.where(
                is_group_start[doc_starts], doc_starts, latest_leader[doc_starts - 1]
            ),
            occurrences,
        )
        chained_leaders = row_indices[is_leader & ~is_group_start]
        stride_index = (anchors["offset"] + anchors["start"]) // _SHARD_STRIDE
        shards = (_hash_piece_keys(Records(anchors, offset=stride_index)) >> 33).astype(
            np.int64
        ) + 1
        return Records(
            anchors.take(np.concatenate([row_indices, chained_leaders])),
            shard=shards[np.concatenate([leaders, chained_leaders])],
        )

    def _merge_cuts(self, parts: Iterator[Records]) -> Iterator[pa.RecordBatch]:
        anchors = Records.concat(parts)
        ends = anchors["start"] + anchors["count"] + self.length - 1
        first_rows, ends = arrays.merge_intervals(
            [anchors[name] for name in (*_PIECE_KEY_COLUMNS, "shard")],
            anchors["start"],
            ends,
        )
        cuts = anchors.take(first_rows)
        piece_starts = np.flatnonzero(
            arrays.run_start_mask(*[cuts[name] for name in _PIECE_KEY_COLUMNS])
        )
        cut_structs = arrays.struct_array(
            shard=cuts["shard"], start=cuts["start"], end=ends
        )
        piece_keys = {name: cuts[name][piece_starts] for name in _PIECE_KEY_COLUMNS}
        yield pa.record_batch(
            piece_keys
            | {
                "cuts": arrays.list_array(
                    cut_structs, np.diff(piece_starts, append=cuts.size)
                )
            }
        )
