"""Cover trees over unit vectors, with a dual-tree search for all pairs within a distance threshold.

Based on Beygelzimer, Kakade and Langford (2006). Each level covers a node's points with balls of
half its radius, the first of which shares the node's centre. A node pair is pruned if the distance
between its centres exceeds the threshold plus both radii. If that distance is at most the threshold
minus both radii, all of its point pairs match. Only the remaining node pairs are expanded.
"""

import math
from collections.abc import Iterator, Mapping
from typing import Self

import numpy as np

from tablewright.llm.arrays import lengths_to_offsets, concat_ranges

# Safety margin for bounds: distances derived from dot products are only accurate to about 1e-8.
ROUNDING_TOLERANCE = 1e-6
CHUNK_ROWS = 128
# In high dimensions, balls with a larger radius are rarely far enough apart to be pruned.
WIDE_RADIUS = 0.25


def chord(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree:
    """Array-backed cover tree, root first. A leaf holds one point and is its own only child.

    Node ``n`` is centred on point ``centres[n]``, contains the ``sizes[n]`` points starting at
    ``order[starts[n]]``, and has ``n_children[n]`` children starting at node ``first_children[n]``.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.arange(len(points))
        starts = [0]
        sizes = [len(points)]
        radii = []
        first_children = []
        n_children = []
        for node, start in enumerate(starts):
            radius, child_sizes = (
                self._split(start, sizes[node]) if sizes[node] > 1 else (0.0, [])
            )
            radii.append(radius)
            first_children.append(len(starts) if child_sizes else node)
            n_children.append(len(child_sizes) or 1)
            if child_sizes:
                starts.extend((start + lengths_to_offsets(child_sizes)[:-1]).tolist())
                sizes.extend(child_sizes)
        self.starts = np.array(starts)
        self.sizes = np.array(sizes)
        self.radii = np.array(radii)
        self.first_children = np.array(first_children)
        self.n_children = np.array(n_children)
        self.centres = self.order[self.starts]

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> Self:
        """Restore a tree from its attribute arrays, as returned by ``vars(tree)``."""
        tree = cls.__new__(cls)
        vars(tree).update(arrays)
        return tree

    def cover(self, max_radius: float) -> np.ndarray:
        """Return the topmost nodes within ``max_radius``, in tree order. They partition the points."""
        nodes = np.zeros(1, int)
        while (is_wide := self.radii[nodes] > max_radius).any():
            nodes = np.concatenate((nodes[~is_wide], self.children(nodes[is_wide])))
        return nodes[np.argsort(self.starts[nodes])]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_children[nodes], self.n_children[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return self.order[concat_ranges(self.starts[nodes], self.sizes[nodes])]

    def sum_up(self, point_values: np.ndarray) -> np.ndarray:
        """Return, for each node, the sum of ``point_values`` over its points."""
        prefix_sums = lengths_to_offsets(point_values[self.order])
        return prefix_sums[self.starts + self.sizes] - prefix_sums[self.starts]

    def push_down(self, node_values: np.ndarray) -> np.ndarray:
        """Return, for each point, the sum of ``node_values`` over the nodes that contain it."""
        totals = np.zeros(len(self.points), np.int64)
        nodes = np.flatnonzero(node_values)
        np.add.at(
            totals,
            self.members(nodes),
            np.repeat(node_values[nodes], self.sizes[nodes]),
        )
        return totals

    def _split(self, start: int, size: int) -> tuple[float, list[int]]:
        """Sort a node's points by child, centres first, and return its radius and child sizes."""
        members = self.order[start : start + size]
        points = self.points[members]
        radius = float(chord((points @ points[0]).min())) + ROUNDING_TOLERANCE
        if radius < 4 * ROUNDING_TOLERANCE:
            return radius, [1] * size
        scale = 2.0 ** math.floor(math.log2(radius - 2 * ROUNDING_TOLERANCE))
        assignments = np.full(size, -1)
        for chunk in _iter_chunks(np.arange(size)):
            chunk = chunk[assignments[chunk] < 0]
            for centre, covered in zip(
                chunk, points[chunk] @ points.T >= 1 - scale**2 / 2
            ):
                if assignments[centre] < 0:
                    assignments[covered & (assignments < 0)] = centre
        members[:] = members[np.argsort(assignments, kind="stable")]
        return radius, np.unique(assignments, return_counts=True)[1].tolist()


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs that cover every point pair with cosine >= ``min_cosine`` exactly once.

    Nodes wider than ``WIDE_RADIUS`` are expanded up front. Every other node is compared with all
    of its remaining candidates in a single matrix product.
    """
    limit = chord(min_cosine)
    stack = [(left.cover(WIDE_RADIUS), right.cover(WIDE_RADIUS))]
    while stack:
        for chunk, candidates in _prune_distant_pairs(left, right, *stack.pop(), limit):
            cosines = (
                left.points[left.centres[chunk]]
                @ right.points[right.centres[candidates]].T
            )
            distances = chord(cosines)
            radii = left.radii[chunk, None] + right.radii[candidates]
            fully_linked = np.where(
                radii > 0, distances + radii <= limit, cosines >= min_cosine
            )
            rows, columns = np.nonzero(fully_linked)
            if len(rows):
                yield chunk[rows], candidates[columns]

            undecided = ~fully_linked & (radii > 0) & (distances - radii <= limit)
            is_leaf = left.sizes[chunk] == 1
            for row in np.flatnonzero(~is_leaf & undecided.any(axis=1)):
                right_children = right.children(candidates[undecided[row]])
                stack.append((left.children(chunk[[row]]), right_children))
            undecided = undecided[is_leaf]
            leaves = chunk[is_leaf]
            for column in np.flatnonzero(undecided.any(axis=0)):
                stack.append(
                    (leaves[undecided[:, column]], right.children(candidates[[column]]))
                )


def _prune_distant_pairs(
    left: CoverTree,
    right: CoverTree,
    nodes: np.ndarray,
    candidates: np.ndarray,
    limit: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of ``nodes`` with their candidates, dropping any that clearly have no match.

    Two centres are within ``search_radius + radius`` if
    ``cosine + (search_radius + radius)**2 / 2 >= 1``, which is a single dot product. It is computed
    in single precision, with a margin larger than its worst-case rounding error.
    """
    if min(len(nodes), len(candidates)) < CHUNK_ROWS:
        yield from ((chunk, candidates) for chunk in _iter_chunks(nodes))
        return
    search_radii = limit + left.radii[nodes]
    radii = right.radii[candidates]
    lhs = (
        left.points[left.centres[nodes]],
        search_radii**2 / 2,
        search_radii,
        np.ones(len(nodes)),
    )
    rhs = (
        right.points[right.centres[candidates]],
        np.ones(len(candidates)),
        radii,
        radii**2 / 2,
    )
    lhs, rhs = (np.column_stack(side).astype(np.float32) for side in (lhs, rhs))
    max_score = 1 + (search_radii.max() + radii.max()) ** 2 / 2
    threshold = 1 - 4 * lhs.shape[1] * max_score * np.finfo(np.float32).eps
    for chunk, lhs_chunk in zip(_iter_chunks(nodes), _iter_chunks(lhs)):
        scores = lhs_chunk @ rhs.T
        is_near = scores.max(axis=1) >= threshold
        if is_near.any():
            yield chunk[is_near], candidates[scores[is_near].max(axis=0) >= threshold]


def _iter_chunks(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + CHUNK_ROWS]
        for start in range(0, len(values), CHUNK_ROWS)
    )
