"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated into a single point. The upper levels of each label's tree are DataFrames: Spark
partitions each oversized cell around a few pivots sampled from it, then traverses cell pairs with joins, pruning pairs
whose bounding balls are too far apart. Each leaf cell has its own cover tree, and each remaining pair of leaves is
traversed within a task. This distributes a label of any size across the cluster.

Radius-based pruning works well on data that is clustered or has a low intrinsic dimension. It is ineffective on
uniformly distributed high-dimensional vectors, where the cost is quadratic in a label's size, as for any exact method.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_position,
    array_repeat,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from airtally.llm.arrays import (
    coverage_mask,
    list_array,
    lengths_to_segment_ids,
    concat_ranges,
    struct_array,
)
from airtally.llm.components import (
    connected_components,
    label_components,
    compute_star_edges,
)
from airtally.llm.corpus import with_result_columns
from airtally.llm.cover_tree import (
    MARGIN,
    CoverTree,
    build_cover_tree,
    chord_distance,
    find_similar_node_pairs,
)
from airtally.llm.session import Store, checkpoint, scratch_tables
from airtally.operators.joins import join_group_summary

_MAX_CHILDREN = 16
_TREE_SCHEMA = "struct<nodes: array<long>, copies: array<long>, births: array<long>, points: binary>"


def group_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.93, cell_size: int = 2048
) -> DataFrame:
    """Group rows with the same `label` whose `embedding`s have a cosine similarity of at least `threshold`.

    Similarity is computed in double precision. Returns every input row with `n_links` (the number of other rows
    directly linked to it), `component_id` (the minimum `vec_id` in its connected component) and `kept` (whether that is
    its own id). These overwrite input columns of the same names. `cell_size` limits the number of points per tree, and
    therefore task memory; it does not affect the result.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null, infinite or NaN
    element. Vectors of different dimensions are never linked. Duplicate rows are linked to each other. A row with a
    null id is linked like any other but is never kept. Empty input produces an empty result.
    """
    with scratch_tables(embeddings.sparkSession) as store:
        rows, points = _deduplicate_points(embeddings, store)
        tree_pairs = _build_candidate_tree_pairs(points, threshold, cell_size, store)
        count_edges = partial(_count_edges, threshold=threshold)
        edge_counts = store(
            tree_pairs.mapInArrow(count_edges, "node long, root long, n_close long")
        )
        components = connected_components(
            edge_counts.filter("node != root").selectExpr("node AS a", "root AS b"),
            store,
        )
        # Subtract one because every point matches itself.
        degrees = edge_counts.groupBy("node").agg(
            (F.sum("n_close") - 1).alias("n_links")
        )
        labelled = label_components(
            points.select("point", "node", "first_id").join(degrees, "node"),
            components,
            store,
        )
        results = checkpoint(labelled)
    component_id = coalesce("component_id", "id")
    return with_result_columns(
        rows.join(results, "point", "left"),
        struct(
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            coalesce(col("id") == component_id, lit(False)).alias("kept"),
        ),
    )


def find_similar_pairs(
    embeddings: DataFrame, threshold: float = 0.93, cell_size: int = 2048
) -> DataFrame:
    """Return `left_id`, `right_id` and `cosine` once for each pair of distinct, similar vectors.

    Uses the same matching rules as `group_similar_embeddings`. Identical vectors are represented by their minimum
    `vec_id`. A dense cluster produces a very large number of pairs, which `group_similar_embeddings` only counts.
    """
    with scratch_tables(embeddings.sparkSession) as store:
        _, points = _deduplicate_points(embeddings, store)
        tree_pairs = _build_candidate_tree_pairs(points, threshold, cell_size, store)
        edges = tree_pairs.mapInArrow(
            partial(_emit_edges, threshold=threshold), "a long, b long, cosine double"
        )
        id_lookup = points.select("node", "first_id")
        sorted_ids = array_sort(array("id_a", "id_b"))
        id_pairs = edges.join(id_lookup.toDF("a", "id_a"), "a").join(
            id_lookup.toDF("b", "id_b"), "b"
        )
        return checkpoint(
            id_pairs.select(
                sorted_ids[0].alias("left_id"),
                sorted_ids[1].alias("right_id"),
                "cosine",
            )
        )


def _dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _distance(left: str, right: str) -> Column:
    return sqrt(greatest(2 - 2 * _dot(left, right), lit(0.0)))


def _divide(vector: str, divisor: Column) -> Column:
    # Referencing the divisor inside the lambda would re-evaluate it for every element.
    return zip_with(vector, array_repeat(divisor, size(vector)), lambda x, y: x / y)


def _deduplicate_points(
    embeddings: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a `point` hash (null if invalid), and distinct points with `unit`, `node` and `copies`."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    digest = struct(
        *[xxhash64(lit(half), "label", vector).alias(half) for half in ("high", "low")]
    )
    rows = embeddings.select(
        struct("*").alias("row"),
        col("vec_id").cast("long").alias("id"),
        when(is_valid, digest).alias("point"),
        xxhash64("label", size(vector)).alias("cell"),
        vector.alias("unit"),
    )
    points = (
        rows.filter("point IS NOT NULL")
        .groupBy("point", "cell")
        .agg(
            first("unit").alias("unit"),
            F.min("id").alias("first_id"),
            count("*").alias("copies"),
        )
        .withColumn(
            "unit", _divide("unit", greatest(array_max("unit"), -array_min("unit")))
        )
        .withColumn("unit", _divide("unit", sqrt(_dot("unit", "unit"))))
        .withColumn("node", monotonically_increasing_id())
    )
    return rows.select("row", "id", "point"), store(points)


def _partition_into_cells(
    points: DataFrame, cell_size: int, store: Store
) -> tuple[DataFrame, int]:
    """Assign each point a `cell` of at most `cell_size` points and its `path` from the root; also return the depth."""
    points = points.select(
        "node", "copies", "unit", "cell", array("cell").alias("path")
    )
    depth = 0
    while (
        not (cell_counts := points.groupBy("cell").count())
        .filter(col("count") > cell_size)
        .isEmpty()
    ):
        depth += 1
        n_pivots = when(
            col("count") > cell_size, ceil(1.5 * col("count") / cell_size)
        ).otherwise(0)
        pivots = (
            points.groupBy(
                "cell", pmod(xxhash64("node", lit(depth)), _MAX_CHILDREN).alias("slot")
            )
            .agg(min_by("unit", "node").alias("unit"))
            .groupBy("cell")
            .agg(
                sort_array(collect_list(struct("slot", "unit")))["unit"].alias("pivots")
            )
            .join(cell_counts, "cell")
            .select(
                "cell",
                F.slice(
                    "pivots", 1, least(n_pivots, lit(_MAX_CHILDREN)).cast("int")
                ).alias("pivots"),
            )
        )
        # Jitter separates points that differ only in magnitude. Any assignment is valid, as radii are computed later.
        similarities = transform(
            "pivots",
            lambda pivot, i: _dot("unit", pivot) + F.hash("node", "cell", i) * 1e-21,
        )
        points = store(
            join_group_summary(points, pivots, ["cell"], max_broadcast_rows=0)
            .withColumn("closeness", similarities)
            .withColumn(
                "cell",
                xxhash64("cell", array_position("closeness", array_max("closeness"))),
            )
            .select(
                "node",
                "copies",
                "unit",
                "cell",
                array_append("path", col("cell")).alias("path"),
            )
        )
    return points, depth


def _build_candidate_tree_pairs(
    points: DataFrame, threshold: float, cell_size: int, store: Store
) -> DataFrame:
    """Return the `left` and `right` trees of each cell pair that may contain a match; `same` flags self-pairs."""
    if not -1 < threshold <= 1 - MARGIN or cell_size < 1:
        raise ValueError(
            "the threshold must lie between -1 and 1, and the cell size be positive"
        )
    points, depth = _partition_into_cells(points, cell_size, store)
    schema = f"cell long, path array<long>, centre array<double>, radius double, tree {_TREE_SCHEMA}"
    leaves = store(points.groupBy("cell").applyInArrow(_build_tree, schema))

    # Bottom-up: a cell's bounding ball is centred on one of its few children and encloses all of their balls.
    balls, levels = leaves.drop("tree"), []
    for level in reversed(range(depth)):
        balls = balls.withColumn("parent", col("path")[level])
        levels.insert(0, balls.select("parent", "cell", "centre", "radius"))
        balls = (
            balls.withColumn(
                "middle",
                first("centre").over(Window.partitionBy("parent").orderBy("cell")),
            )
            .groupBy(col("parent").alias("cell"))
            .agg(
                first("path").alias("path"),
                first("middle").alias("centre"),
                F.max(_distance("middle", "centre") + col("radius") + MARGIN).alias(
                    "radius"
                ),
            )
        )

    # Top-down: expand each cell pair into child pairs, pruning those whose bounding balls are too far apart.
    cell_pairs = balls.selectExpr("cell AS a", "cell AS b")
    min_distance = _distance("centre_a", "centre_b") - col("radius_a") - col("radius_b")
    for children in levels:
        cell_pairs = (
            cell_pairs.join(children.toDF("a", "child_a", "centre_a", "radius_a"), "a")
            .join(children.toDF("b", "child_b", "centre_b", "radius_b"), "b")
            .filter(
                expr("a != b OR child_a <= child_b")
                & (min_distance <= float(chord_distance(threshold)) + MARGIN)
            )
            .selectExpr("child_a AS a", "child_b AS b")
        )
    trees = leaves.select("cell", "tree")
    tree_pairs = cell_pairs.join(trees.toDF("a", "left"), "a").join(
        trees.toDF("b", "right"), "b"
    )
    return tree_pairs.select("left", "right", expr("a = b AS same"))


def _build_tree(cell: pa.Table) -> pa.Table:
    cell = cell.sort_by("node")
    points = cell["unit"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
    order, births = build_cover_tree(points)
    arrays = {
        "nodes": cell["node"].to_numpy()[order],
        "copies": cell["copies"].to_numpy()[order],
        "births": births,
    }
    tree_fields = {
        name: list_array(values, [len(cell)]) for name, values in arrays.items()
    }
    return pa.table(
        {
            "cell": cell["cell"][:1],
            "path": [cell["path"][0].as_py()],
            "centre": [points[0]],
            "radius": [np.linalg.norm(points - points[0], axis=1).max()],
            "tree": struct_array(
                **tree_fields, points=pa.array([points[order].tobytes()])
            ),
        }
    )


class _Cell(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    tree: CoverTree


def _iter_cell_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_Cell, _Cell, bool]]:
    def deserialize_cell(tree: pa.StructScalar) -> _Cell:
        nodes, copies, births = (
            tree[name].values.to_numpy() for name in ("nodes", "copies", "births")
        )
        return _Cell(
            nodes,
            copies,
            CoverTree(
                np.frombuffer(tree["points"].as_py()).reshape(len(nodes), -1), births
            ),
        )

    for batch in batches:
        for left, right, is_self_pair in zip(*batch.columns):
            yield deserialize_cell(left), deserialize_cell(right), is_self_pair.as_py()


def _count_edges(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each cell pair, yield each matched point's count of similar rows and its component `root` within the pair."""
    for left, right, is_self_pair in _iter_cell_pairs(batches):
        nodes = (
            left.nodes if is_self_pair else np.concatenate([left.nodes, right.nodes])
        )
        row_offsets = np.cumsum(np.concatenate([[0], left.copies, right.copies]))
        right_offset = len(nodes) - len(right.nodes)
        count_deltas, edges = np.zeros(len(nodes) + 1, np.int64), []
        for lhs, rhs in find_similar_node_pairs(left.tree, right.tree, threshold):
            rhs = (rhs.starts + right_offset, rhs.ends + right_offset)
            # A self-pair already yields each edge in both directions.
            for (starts, ends), (other_starts, other_ends) in [(lhs, rhs), (rhs, lhs)][
                : 2 - is_self_pair
            ]:
                match_counts = row_offsets[other_ends] - row_offsets[other_starts]
                np.add.at(count_deltas, starts, match_counts)
                np.add.at(count_deltas, ends, -match_counts)
                linked_to_next = np.flatnonzero(
                    coverage_mask(len(nodes), starts, ends - 1)
                )
                edges.append((linked_to_next, linked_to_next + 1))
            edges.append(compute_star_edges(lhs.starts, rhs[0]))
        members, root_indices = compute_star_edges(
            *(np.concatenate(endpoints) for endpoints in zip(*edges))
        )
        root_nodes = nodes.copy()
        n_close = np.cumsum(count_deltas[:-1])
        root_nodes[members] = nodes[root_indices]
        yield pa.record_batch(
            {"node": nodes, "root": root_nodes, "n_close": n_close}
        ).filter(n_close > 0)


def _emit_edges(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for left, right, is_self_pair in _iter_cell_pairs(batches):
        for lhs, rhs in find_similar_node_pairs(left.tree, right.tree, threshold):
            widths = rhs.ends - rhs.starts
            block_sizes = (lhs.ends - lhs.starts) * widths
            block = lengths_to_segment_ids(block_sizes)
            offset = concat_ranges(0, block_sizes)
            a = lhs.starts[block] + offset // widths[block]
            b = rhs.starts[block] + offset % widths[block]
            if is_self_pair:
                a, b = a[a < b], b[a < b]
            (rows, row_idx), (cols, col_idx) = np.unique(
                a, return_inverse=True
            ), np.unique(b, return_inverse=True)
            cosines = (left.tree.points[rows] @ right.tree.points[cols].T)[
                row_idx, col_idx
            ]
            yield pa.record_batch(
                {"a": left.nodes[a], "b": right.nodes[b], "cosine": cosines}
            )
