import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airtally.llm import queries
from airtally.llm.cover_tree import (
    CoverTree,
    Runs,
    build_cover_tree,
    find_similar_node_pairs,
)
from airtally.llm.embedding_dedup import group_similar_embeddings, find_similar_pairs
from tests.llm.support import (
    count_rows,
    find_connected_components,
    create_df_with_conflicting_columns,
)

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def create_vectors_df(spark, rows):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    columns = {
        name: pa.array([row[n] for row in rows], types[name])
        for n, name in enumerate(types)
    }
    return create_df_with_conflicting_columns(spark, columns)


def all_links(rows):
    unit_vectors = {
        n: np.array(vector) / math.hypot(*vector)
        for n, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and any(vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    blocking_keys = {
        n: (rows[n][2], len(unit_vector)) for n, unit_vector in unit_vectors.items()
    }
    candidate_pairs = (
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if blocking_keys[a] == blocking_keys[b]
    )
    return [
        (a, b) for a, b in candidate_pairs if unit_vectors[a] @ unit_vectors[b] >= 0.93
    ]


def brute_force_dedup(rows):
    edges = all_links(rows)
    degrees = Counter(node for edge in edges for node in edge)
    results = Counter()
    for n, component in enumerate(find_connected_components(len(rows), edges)):
        component_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        results[
            rows[n][0],
            degrees[n],
            component_id,
            component_id is not None and rows[n][0] == component_id,
        ] += 1
    return results


def generate_clustered_vectors(seed, size, dimensions):
    """Generate unit vectors in clusters with widely varying spreads."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, dimensions))
    cluster_ids = rng.integers(12, size=size)
    points = (
        centroids[cluster_ids]
        + rng.normal(size=(size, dimensions))
        * np.geomspace(1e-3, 1, 12)[cluster_ids, None]
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def tree_of(points):
    order, insertion_levels = build_cover_tree(points)
    return CoverTree(points[order], insertion_levels)


def test_covering_radii_halve_at_each_level():
    tree = tree_of(generate_clustered_vectors(1, 300, 5))
    nodes = Runs(np.array([0]), np.array([300]))
    for level in range(tree.births.max() + 1):
        nodes, _, radii = tree.children(nodes, level)
        assert radii.max() <= 2 / 2**level + 1e-9
    assert len(nodes.starts) == 300


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_traversal_reports_each_similar_pair_once_and_mostly_in_bulk(dimensions):
    points = generate_clustered_vectors(2, 500, dimensions)
    left = tree_of(points[:300])
    right = tree_of(points[300:])
    pair_counts = np.zeros((300, 200), int)
    n_node_pairs = 0
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, 0.93):
        for left_start, left_end, right_start, right_end in zip(
            *left_nodes, *right_nodes
        ):
            pair_counts[left_start:left_end, right_start:right_end] += 1
            n_node_pairs += 1
    assert np.array_equal(pair_counts, left.points @ right.points.T >= 0.93)
    assert n_node_pairs < pair_counts.sum() / 4


def test_groups_and_pairs_match_brute_force_when_labels_span_many_cells(spark):
    rows = [
        (n, point.tolist(), int(n % 5 == 0))
        for n, point in enumerate(generate_clustered_vectors(3, 600, 6))
    ]
    rows += [(1000 + n, [n + 1.0] * 6, 0) for n in range(60)]
    assert count_rows(
        group_similar_embeddings(create_vectors_df(spark, rows), cell_size=25), *COLUMNS
    ) == brute_force_dedup(rows)
    pairs_df = find_similar_pairs(create_vectors_df(spark, rows), cell_size=200)
    assert count_rows(pairs_df, "left_id", "right_id") == Counter(
        (rows[a][0], rows[b][0]) for a, b in all_links(rows)
    )


INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]]
EDGE_CASE_ROWS = [
    (1, [1.0, 0.0], 0),
    (1, [1.0, 0.0], 0),
    (2, [1e300, 1e299], 0),
    (3, [1e-300, -0.0], 0),
    (None, [1.0, 0.1], 0),
    (None, [-1.0, 0.1], 0),
    (4, [1.0, 0.0], 1),
    (5, [1.0, 0.0], None),
    (6, [1.0, 0.0], None),
    (7, [1.0, 0.0, 0.0], 0),
    *[(10 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2)],
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_inputs(spark, rows):
    assert count_rows(
        group_similar_embeddings(create_vectors_df(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    assert count_rows(
        queries.embedding_near_dedup(spark, sample_dir)
    ) == brute_force_dedup(rows)
