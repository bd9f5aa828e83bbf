"""Near-duplicate detection with MinHash LSH: banded buckets, star-graph candidate edges and exact Jaccard verification.

Documents with identical shingle sets collapse into one node. In each bucket, one node is chosen as the centre and
compared with the others, which resolves a bucket of duplicates with one comparison per member.

A single star would miss two members that are similar to each other but not to the centre. Buckets that still span
multiple connected components therefore get further star comparisons, until every pair is either connected or known to
be dissimilar. Before that, an exact upper bound prunes members that share too few shingles with other components to
match any of them. This eliminates the large buckets of unrelated documents caused by shared boilerplate.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    nullif,
    sort_array,
    struct,
    xxhash64,
)

from airtally.llm import arrays, minhash
from airtally.llm.components import (
    connected_components,
    label_components,
    with_component,
)
from airtally.llm.corpus import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    Corpus,
    with_result_columns,
)
from airtally.llm.session import Store, checkpoint, scratch_tables
from airtally.llm.texts import TextBatch, make_text_udf

BLOCK_SHINGLES = 50_000


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents match when their shingle sets have a Jaccard similarity of at least `threshold`.

    Each shingle is `shingle_words` words long. A pair with similarity s shares no bucket (a false negative) with
    probability (1 - s ** band_rows) ** bands: by default 2 in 100,000 at the threshold and 1 in 8 million at 0.8.
    When lowering the threshold, lower `band_rows` as well.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the other settings positive"
            )

    @cached_property
    def overlap(self) -> Fraction:
        """The minimum ratio of intersection size to the sum of both set sizes required for a match."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return threshold / (1 + threshold)

    def links[T: (np.ndarray, Column)](
        self, size: T, other_size: T, intersection_size: T
    ) -> T:
        """Return whether sets with these sizes and intersection meet the threshold, using exact int64 arithmetic."""
        return (
            intersection_size * self.overlap.denominator
            >= (size + other_size) * self.overlap.numerator
        )

    def sketch(self, text: Column) -> Column:
        """Return a struct of `n_shingles`, the shingle set's 128-bit `digest` (null if empty) and its LSH `buckets`."""

        def compute_sketches(texts: TextBatch) -> pa.Array:
            shingles, sizes = minhash.compute_shingle_sets(texts, self.shingle_words)
            band_keys = minhash.compute_band_keys(
                minhash.compute_signatures(
                    shingles, sizes, self.bands * self.band_rows
                ),
                self.bands,
            )
            bounds = pairwise(arrays.lengths_to_offsets(sizes).tolist())
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end]) if start < end else None
                for start, end in bounds
            ]
            buckets = arrays.list_array(
                band_keys.ravel().view(np.int64), np.full(len(texts), self.bands)
            )
            return arrays.struct_array(
                n_shingles=sizes, digest=pa.array(digests, pa.binary()), buckets=buckets
            )

        return make_text_udf(
            compute_sketches,
            "struct<n_shingles: long, digest: binary, buckets: array<long>>",
        )(text)

    def shingles(self, text: Column) -> Column:
        """Return the full set of shingle hashes for `text`."""

        def compute_shingles(texts: TextBatch) -> pa.Array:
            shingles, sizes = minhash.compute_shingle_sets(texts, self.shingle_words)
            return arrays.list_array(shingles.view(np.int64), sizes)

        return make_text_udf(compute_shingles, "array<long>")(text)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning every input row with `n_shingles`, `component_id` and `kept`.

    `component_id` is the minimum `doc_id` in the row's connected component, and `kept` is true when the row has that
    id. These columns overwrite input columns with the same names.

    Null texts and texts without words have no shingles and match nothing. Rows that share an id are matched on text
    only. Rows with a null id are matched as usual but never kept; a component containing only such rows has a null id.
    Duplicate rows get the same result, and empty input returns an empty DataFrame.
    """
    corpus = Corpus.of(docs)
    component_id = nullif(col("component_id"), lit(NULL_ID_SENTINEL))
    is_kept = coalesce(col("id") == component_id, lit(False))
    joined_df = corpus.rows.join(
        _assign_components(corpus, similarity), DOC_KEY_COLUMNS
    )
    return with_result_columns(
        joined_df,
        struct("n_shingles", component_id.alias("component_id"), is_kept.alias("kept")),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unchanged row per `group_near_duplicates` group, choosing the minimum id (nulls last).

    Rows without words belong to no group and are deduplicated by id and text only.
    """
    corpus = Corpus.of(docs)
    representatives = corpus.rows.join(
        _assign_components(corpus, similarity)
        .filter("is_first")
        .select(*DOC_KEY_COLUMNS),
        DOC_KEY_COLUMNS,
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("id"))
    return (
        representatives.withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )


def _assign_components(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    """Return `n_shingles`, `component_id` and `is_first` (the component's representative) for each document key.

    Every aggregate is materialized before it is joined back, so that Spark can split skewed join keys.
    """
    text = col("text")
    with scratch_tables(corpus.texts.sparkSession) as store:
        sketches = store(
            corpus.texts.select(
                *DOC_KEY_COLUMNS, similarity.sketch(text).alias("sketch")
            ).select(*DOC_KEY_COLUMNS, "sketch.*")
        )
        nodes = store(
            sketches.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min(struct(*DOC_KEY_COLUMNS)).alias("first_id"),
                first("buckets").alias("buckets"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        members = _find_candidate_buckets(nodes, store)
        candidates = corpus.texts.join(
            nodes.join(members, "node", "semi").select("node", "first_id.*"),
            DOC_KEY_COLUMNS,
        )
        shingle_sets = candidates.select("node", similarity.shingles(text).alias("set"))
        shingle_sets = store(
            shingle_sets.withColumn("size", F.size("set").cast("long"))
        )

        components = connected_components(
            _build_initial_edges(members, shingle_sets, similarity), store
        )
        unresolved = _find_unresolved_members(
            with_component(members.drop("centre"), components),
            shingle_sets,
            similarity,
            store,
        )
        components = connected_components(
            _build_cross_component_edges(
                unresolved, shingle_sets, similarity, store
            ).union(components),
            store,
        )

        component_labels = label_components(nodes.drop("buckets"), components, store)
        first_key = coalesce("component_id", struct(*DOC_KEY_COLUMNS))
        return checkpoint(
            sketches.join(component_labels, "digest", "left").select(
                *DOC_KEY_COLUMNS,
                "n_shingles",
                first_key["id"].alias("component_id"),
                (first_key == struct(*DOC_KEY_COLUMNS)).alias("is_first"),
            )
        )


def _find_candidate_buckets(nodes: DataFrame, store: Store) -> DataFrame:
    """Return a (`bucket`, `node`, `centre`) row for each member of an LSH bucket with more than one node."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), count("*").alias("size")
    )
    return store(
        members.join(store(bucket_stats.filter("size > 1").drop("size")), "bucket")
    )


def _build_initial_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges from each bucket centre `a` to the members `b` whose exact similarity meets the threshold."""
    candidate_pairs = (
        members.filter("node != centre")
        .selectExpr("centre AS a", "node AS b")
        .distinct()
    )
    pairs_with_sets = candidate_pairs.join(
        shingle_sets.toDF("a", "set_a", "size_a"), "a"
    ).join(shingle_sets.toDF("b", "set_b", "size_b"), "b")
    intersection_size = F.size(array_intersect("set_a", "set_b")).cast("long")
    return pairs_with_sets.filter(
        similarity.links(col("size_a"), col("size_b"), intersection_size)
    ).select("a", "b")


def _filter_multi_component_keys(df: DataFrame, key: str, store: Store) -> DataFrame:
    multi_component_keys = (
        df.groupBy(key)
        .agg(expr("min(component) < max(component) AS mixed"))
        .filter("mixed")
    )
    return df.join(store(multi_component_keys.select(key)), key, "semi")


def _find_unresolved_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Return the members that could still match another component in their bucket, with their shingle set `size`.

    Only shingles that occur in multiple components can contribute to such a match. `exposed` counts them per member,
    giving an upper bound on the intersection size.
    """
    members = store(_filter_multi_component_keys(members, "bucket", store))
    nodes = store(
        shingle_sets.join(members.select("node", "component").distinct(), "node")
    )
    shared_shingles = _filter_multi_component_keys(
        nodes.withColumn("set", explode("set")), "set", store
    )
    overlap_bounds = shared_shingles.groupBy("node").agg(
        first("size").alias("size"), count("*").alias("exposed")
    )
    size = col("size")
    max_overlap = col("exposed")
    members = store(
        members.join(
            overlap_bounds.filter(similarity.links(size, max_overlap, max_overlap)),
            "node",
        )
    )
    min_sizes = store(members.groupBy("bucket").agg(F.min(size).alias("smallest")))
    return (
        members.join(min_sizes, "bucket")
        .filter(similarity.links(size, col("smallest"), max_overlap))
        .drop("smallest")
    )


def _build_cross_component_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Return edges (`a`, `b`) that connect components with similar members in the same bucket.

    A bucket's largest component and its remaining members are hash-partitioned separately into blocks of about
    `BLOCK_SHINGLES` shingles. Each task compares a pair of blocks (a tile), at least one of them from outside the
    largest component, so no bucket has to fit in a single task.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("size").alias("weight")
    )
    block_counts = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil(F.max("weight") / BLOCK_SHINGLES).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias("outer"),
    )
    tiles = (
        members.join(store(block_counts.filter("outer > 0")), "bucket")
        .withColumn("draw", xxhash64("node"))
        .withColumn(
            "block",
            expr(
                "if(component = largest, outer + pmod(draw, inner), pmod(draw, outer))"
            ),
        )
        .withColumn(
            "other",
            expr("explode(sequence(0, outer - 1 + if(component = largest, 0, inner)))"),
        )
        .filter("block != other")
        .select(
            "bucket",
            sort_array(array("block", "other")).alias("blocks"),
            "node",
            "component",
            "exposed",
        )
    )
    grouped = tiles.join(shingle_sets, "node").groupBy("bucket", "blocks")
    return grouped.applyInArrow(
        lambda tile: _find_tile_edges(tile, similarity), "a long, b long"
    )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges between components by comparing each member with the later members not yet connected to it."""
    components, sizes, max_overlaps = (
        tile[name].to_numpy().copy() for name in ("component", "size", "exposed")
    )
    unique_shingles, shingle_ids = np.unique(
        tile["set"].combine_chunks().flatten().to_numpy(), return_inverse=True
    )
    offsets = arrays.lengths_to_offsets(sizes)
    in_centre = np.zeros(len(unique_shingles), bool)
    initial_components = components.copy()
    for centre in range(len(tile) - 1):
        remaining = np.arange(centre + 1, len(tile))
        can_match = similarity.links(
            sizes[centre],
            sizes[remaining],
            np.minimum(max_overlaps[centre], max_overlaps[remaining]),
        )
        candidates = remaining[
            can_match & (components[remaining] != components[centre])
        ]
        if len(candidates):
            centre_shingles = shingle_ids[offsets[centre] : offsets[centre + 1]]
            in_centre[centre_shingles] = True
            is_shared = in_centre[
                shingle_ids[
                    arrays.concat_ranges(offsets[candidates], sizes[candidates])
                ]
            ]
            in_centre[centre_shingles] = False
            intersection_sizes = np.add.reduceat(
                is_shared,
                arrays.lengths_to_offsets(sizes[candidates])[:-1],
                dtype=np.int64,
            )
            matched_components = components[
                candidates[
                    similarity.links(
                        sizes[centre], sizes[candidates], intersection_sizes
                    )
                ]
            ]
            components[np.isin(components, matched_components)] = components[centre]
    src, dst = np.unique(
        np.column_stack([initial_components, components])[
            initial_components != components
        ],
        axis=0,
    ).T
    return pa.table({"a": src, "b": dst})
