"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from airtally.llm.session import Store

EDGES_PER_TASK = 250_000


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest that connects each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[leaves], nodes[roots[leaves]]


def connected_components(
    input_edges: DataFrame, store: Store, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `component`, the smallest reachable node, given edges in the long columns `a` and `b`.

    The smallest node of each component is omitted. Each task contracts an evenly sized partition of about
    `edges_per_task` edges, so high-degree nodes cause no skew. Hooking and pointer jumping then merge across partitions.
    """
    edges = store(
        input_edges.select(col("a").alias("node"), col("b").alias("component"))
    )
    while True:
        n_partitions = edges.count() // edges_per_task + 1
        edges = store(
            edges.repartition(n_partitions).mapInArrow(
                _contract_partition, "node long, component long"
            )
        )
        if n_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = store(_hook_and_jump(edges, store))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        nodes, roots = compute_star_edges(
            *[column.to_numpy() for column in pa.concat_batches(batch_list).columns]
        )
        yield pa.record_batch({"node": nodes, "component": roots})


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, component, 0, 1) AS (node, parents, is_parent)"
    )
    return (
        roles.groupBy("node")
        .agg(expr("sum(parents) + max(is_parent) AS roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _hook_and_jump(edges: DataFrame, store: Store) -> DataFrame:
    """Hook each node's other parents to its smallest parent, and point the node at that parent's smallest parent."""
    min_parents = store(edges.groupBy("node").agg(F.min("component").alias("parent")))
    other_parents = edges.join(min_parents, "node").filter("component != parent")
    hooked = other_parents.selectExpr("component AS node", "parent AS component")
    jumped = min_parents.join(
        min_parents.toDF("parent", "grandparent"), "parent", "left"
    )
    return hooked.unionByName(
        jumped.selectExpr("node", "coalesce(grandparent, parent) AS component")
    )


def label_components(
    nodes: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Add `component_id`, the minimum `first_id` per component, to `nodes` (with columns `node` and `first_id`)."""
    assigned_nodes = with_component(nodes, components)
    component_ids = assigned_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    # Materialize first so both sides of the join are shuffled and Spark can split a giant component's skewed partition.
    return assigned_nodes.join(store(component_ids), "component").drop("component")


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each `node`, defaulting to the node itself if it has no row in `components`."""
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
