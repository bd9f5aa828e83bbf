"""Cover trees over unit vectors, with a dual-tree traversal that finds all similar pairs between two trees.

For unit vectors, cosine similarity >= t is equivalent to Euclidean distance <= sqrt(2 - 2t). The triangle inequality
then bounds the distance between points of two nodes using the distance between their centres and their covering radii.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

from airtally.llm.arrays import lengths_to_segment_ids, concat_ranges, run_start_mask

# Exceeds the rounding error of distances derived from dot products. Pairs within this margin are compared pointwise.
MARGIN = 1e-6


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def build_cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree, returning a point order and, in that order, the level at which each point becomes a centre.

    Every node is a contiguous range of the order, starting with its centre. The first point covers all points at level
    0. Each level halves the radius and greedily promotes the uncovered points within each node to centres. A centre
    remains a centre at all deeper levels.
    """
    distances = chord_distance(points @ points.T)
    indices = np.arange(len(points))
    centres = np.zeros(len(points), np.int64)
    radius = distances[0].max()
    level_centres = [centres]
    insertion_levels = np.zeros(len(points), np.int64)
    while (centres != indices).any():
        parents = centres
        centres = centres.copy()
        radius = radius / 2
        if radius < MARGIN:
            centres = indices
        uncovered = (distances[indices, centres] > radius) & (centres != indices)
        for point in np.flatnonzero(uncovered).tolist():
            if uncovered[point]:
                newly_covered = (
                    uncovered
                    & (parents == parents[point])
                    & (distances[point] <= radius)
                )
                centres[newly_covered], uncovered[newly_covered] = point, False
        insertion_levels[(centres == indices) & (parents != indices)] = len(
            level_centres
        )
        level_centres.append(centres)
    # The child that shares its parent's centre sorts before its siblings.
    keys = [
        np.where(curr == prev, -1, curr)
        for prev, curr in zip([level_centres[0], *level_centres], level_centres)
    ]
    order = np.lexsort(keys[::-1])
    return order, insertion_levels[order]


class Runs(NamedTuple):
    """Tree nodes represented as contiguous ranges of point indices."""

    starts: np.ndarray
    ends: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        """Select nodes by boolean mask or index array."""
        return Runs(self.starts[indexer], self.ends[indexer])


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored as `points` and their insertion levels (`births`), in the order from `build_cover_tree`."""

    points: np.ndarray
    births: np.ndarray

    def children(self, nodes: Runs, level: int) -> tuple[Runs, np.ndarray, np.ndarray]:
        """Return the children of `nodes` at `level`, with each child's parent index and covering radius."""
        members = concat_ranges(nodes.starts, nodes.ends - nodes.starts)
        parents = lengths_to_segment_ids(nodes.ends - nodes.starts)
        child_offsets = np.flatnonzero(
            (self.births[members] <= level) | run_start_mask(parents)
        )
        starts = members[child_offsets]
        sizes = np.diff(child_offsets, append=len(members))
        distances = np.linalg.norm(
            self.points[members] - self.points[np.repeat(starts, sizes)], axis=1
        )
        return (
            Runs(starts, starts + sizes),
            parents[child_offsets],
            np.maximum.reduceat(distances, child_offsets),
        )


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[Runs, Runs]]:
    """Yield node pairs in which every left point has cosine similarity of at least `threshold` with every right point.

    Each similar pair of points appears in exactly one node pair. Both trees are traversed level by level. A node pair
    is pruned if its lower distance bound is too large, emitted if its upper bound is small enough, or else expanded.
    """
    max_distance = chord_distance(threshold)
    rows, columns = (
        Runs(np.array([0]), np.array([len(tree.points)])) for tree in (left, right)
    )
    undecided = np.ones((1, 1), bool)
    for level in count():
        rows, row_parents, row_radii = left.children(rows, level)
        columns, column_parents, column_radii = right.children(columns, level)
        cosines = left.points[rows.starts] @ right.points[columns.starts].T
        is_candidate = (
            chord_distance(cosines) - row_radii[:, None]
            <= column_radii + max_distance + MARGIN
        )
        row_idx, column_idx = np.nonzero(
            undecided[row_parents][:, column_parents] & is_candidate
        )

        cosines = cosines[row_idx, column_idx]
        is_leaf_pair = (rows.ends - rows.starts == 1)[row_idx] & (
            columns.ends - columns.starts == 1
        )[column_idx]
        upper_bound = (
            chord_distance(cosines) + row_radii[row_idx] + column_radii[column_idx]
        )
        is_match = np.where(
            is_leaf_pair, cosines >= threshold, upper_bound < max_distance - MARGIN
        )
        yield rows.take(row_idx[is_match]), columns.take(column_idx[is_match])

        undecided = np.zeros(is_candidate.shape, bool)
        undecided[row_idx, column_idx] = ~is_match & ~is_leaf_pair
        active_rows = undecided.any(axis=1)
        active_columns = undecided.any(axis=0)
        if not active_rows.any():
            return
        rows = rows.take(active_rows)
        columns = columns.take(active_columns)
        undecided = undecided[active_rows][:, active_columns]
