"""Test cover trees and the distributed traversal against all-pairs cosine similarity."""

import math
from itertools import product

import numpy as np
import pytest

from tablewright.llm import cover_tree
from tablewright.llm.cover_tree import CoverTree, find_linked_node_pairs
from tablewright.llm.embedding_dedup import dedup_embeddings
from tests.comparing import assert_same_rows
from tests.llm.corpora import smallest_reachable

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(seed, n, dimensions):
    """Generate unit vectors in clusters ranging from near-identical to widely dispersed."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(0, 6, n)
    spread = np.array([1e-9, 1e-3, 0.05, 0.2, 0.4, 2])[cluster_ids, None]
    points = rng.normal(size=(6, dimensions))[cluster_ids] + spread * rng.normal(
        size=(n, dimensions)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_cover_tree_levels_are_nested_with_halving_radii():
    tree = CoverTree(make_clustered_vectors(0, 500, 3))
    for node in np.flatnonzero(tree.radii > 1e-4):
        children = tree.children(np.array([node]))
        members = tree.members(np.array([node]))
        distances = np.linalg.norm(
            tree.points[members] - tree.points[tree.centres[node]], axis=1
        )
        assert distances.max() <= tree.radii[node]
        assert tree.centres[children[0]] == tree.centres[node]
        assert sorted(tree.members(children)) == sorted(members)
        assert (
            tree.radii[children].max()
            <= 2 ** math.floor(math.log2(tree.radii[node])) + 1e-5
        )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(2, 0.93), (8, 0.93), (64, 0.5), (3, -0.5)]
)
def test_traversal_returns_each_similar_pair_once(dimensions, min_cosine):
    a, b = np.split(make_clustered_vectors(dimensions, 700, dimensions), [400])
    left, right = CoverTree(a), CoverTree(b)
    pairs = [
        pair
        for nodes in find_linked_node_pairs(left, right, min_cosine)
        for left_node, right_node in np.transpose(nodes)[:, :, None]
        for pair in product(
            left.members(left_node).tolist(), right.members(right_node).tolist()
        )
    ]
    assert sorted(pairs) == list(
        map(tuple, np.argwhere(a @ b.T >= min_cosine).tolist())
    )


@pytest.mark.parametrize("cell_points", [40, 2_048])
def test_neighbour_counts_and_components_match_brute_force(frame, cell_points):
    rng = np.random.default_rng(1)
    unit_vectors = make_clustered_vectors(1, 600, 5)
    unit_vectors[:60] = unit_vectors[0]
    ids = rng.permutation(600).tolist()
    labels = (rng.random(600) < 0.2).astype(int)
    vectors = unit_vectors * 2.0 ** rng.integers(-900, 900, (600, 1))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None])
    roots = smallest_reachable(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    expected = [
        (vec_id, n - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n in zip(ids, adjacency.sum(axis=1))
    ]
    df = frame(zip(ids, vectors.tolist(), labels.tolist()), SCHEMA)
    assert_same_rows(dedup_embeddings(df, 0.93, cell_points), expected)


def test_traversal_prunes_distant_vectors_and_is_exact_near_threshold(monkeypatch):
    rng = np.random.default_rng(2)
    a, orthogonal = np.linalg.qr(rng.normal(size=(3_000, 64, 2)))[0].transpose(2, 0, 1)
    cosines = 0.93 + np.resize([1e-12, -1e-12], (3_000, 1))
    left = CoverTree(a)
    right = CoverTree(a * cosines + orthogonal * np.sqrt(1 - cosines**2))
    distance_counts = []
    original_chord = cover_tree.chord
    monkeypatch.setattr(
        cover_tree,
        "chord",
        lambda c: distance_counts.append(np.size(c)) or original_chord(c),
    )
    pairs = [
        pair
        for left_nodes, right_nodes in find_linked_node_pairs(left, right, 0.93)
        for pair in zip(left.members(left_nodes), right.members(right_nodes))
    ]
    assert sorted(pairs) == [(i, i) for i in range(0, 3_000, 2)]
    assert sum(distance_counts) < 3_000**2 / 10


def test_dense_cluster_is_resolved_without_splitting_while_other_cells_split(frame):
    cluster = [[-1.0, 1e-4 * i] for i in range(100)]
    arc = [[math.cos(angle), math.sin(angle)] for angle in np.arange(-50, 50) * 0.02]
    df = frame(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(cluster + arc)], SCHEMA
    )
    # On the arc, a cosine threshold of 0.93 matches up to 18 neighbours on each side.
    expected = [(i, 99, 0, i == 0) for i in range(100)]
    expected += [
        (100 + i, min(i, 18) + min(99 - i, 18), 100, i == 0) for i in range(100)
    ]
    assert_same_rows(dedup_embeddings(df, 0.93, cell_points=30), expected)


def test_invalid_vectors_have_no_matches(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    unmatched_rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    unmatched_rows += [
        (30, [1.0, 3.0], None),
        (31, [1.0, 3.0], None),
        (32, [1.0, 3.0, 0.0], 1),
    ]
    duplicate_rows = [
        (1, [1.0, 3.0], 1),
        (1, [1.0, 3.0], 1),
        (2, [2.0, 6.0], 1),
        (None, [1.0, 3.0], 1),
    ]
    df = frame(unmatched_rows + duplicate_rows, SCHEMA).selectExpr(
        "*", "1 AS cell", "2 AS count", "3 AS kept"
    )
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *[(vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched_rows],
    ]
    assert_same_rows(dedup_embeddings(df, 1.0), expected)


def test_empty_input_returns_no_rows(frame):
    assert dedup_embeddings(frame([], SCHEMA), 0.93).collect() == []
