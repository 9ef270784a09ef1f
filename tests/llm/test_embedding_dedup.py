"""Test embedding deduplication against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest

from gablemark.llm import embedding_dedup
from gablemark.llm.embedding_dedup import PigeonholeJoin, cluster_embeddings
from gablemark.llm.subspaces import KdTree, Subspaces, range_join
from tests.llm.support import (
    count_compared_pairs,
    find_connected_components,
    collect_sorted_tuples,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(dimension, seed):
    """Generate clusters straddling the cosine threshold, a dense cluster, duplicates and outliers."""
    rng = np.random.default_rng(seed)
    clusters = [
        rng.standard_normal(dimension)
        + noise_std * rng.standard_normal((size, dimension))
        for size, noise_std in [(300, 0.02), (150, 0.33), (80, 0.4), *[(6, 0.35)] * 30]
    ]
    vectors = np.concatenate([*clusters, rng.standard_normal((300, dimension))])
    vectors = np.concatenate([vectors, vectors[::9], vectors[::27], 3 * vectors[::40]])
    return rng.permutation(vectors).astype(np.float32)


def brute_force_dedup(vectors, threshold):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = find_connected_components(np.argwhere(adjacency).tolist())
    return [
        (n, degree, component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, degree in enumerate(adjacency.sum(1))
    ]


@pytest.mark.parametrize(
    ("dimension", "join"),
    [
        (64, PigeonholeJoin()),
        (21, PigeonholeJoin(cell_rows=100, tile_rows=250, sample_components=5000)),
        (3, PigeonholeJoin(0.99, block_size=2, cell_rows=30)),
    ],
)
def test_edge_counts_and_clusters_match_brute_force(table, dimension, join):
    vectors = make_clustered_vectors(dimension, seed=dimension)
    result_df = cluster_embeddings(
        table(VECTORS_SCHEMA, enumerate(vectors.tolist())), join
    )
    assert collect_sorted_tuples(result_df) == brute_force_dedup(
        vectors, join.threshold
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(table, monkeypatch):
    pair_counts = count_compared_pairs(embedding_dedup, monkeypatch)
    rng = np.random.default_rng(1)
    centroid = rng.standard_normal(16)
    noise_stds = np.repeat([0.02, 0.4], [2000, 40])
    vectors = (centroid + noise_stds[:, None] * rng.standard_normal((2040, 16))).astype(
        np.float32
    )
    result_df = cluster_embeddings(table(VECTORS_SCHEMA, enumerate(vectors.tolist())))
    assert collect_sorted_tuples(result_df) == brute_force_dedup(vectors, 0.9)
    assert sum(pair_counts) <= 2 * 40 * 2040


def test_handles_edge_case_vectors_duplicate_ids_and_column_collisions(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = list(enumerate(invalid_vectors + invalid_vectors))
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-310, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (22, [0.0, 1.0]),
        (24, [0.0, 2.0]),
    ]
    schema = "vec_id long, embedding array<double>, id string, n_links string"
    actual = collect_sorted_tuples(
        cluster_embeddings(table(schema, [(*row, "x", "y") for row in rows]))
    )
    assert actual == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 1, 20, False),
        (22, 3, 20, False),
        (23, 0, 23, True),
        (24, 1, 20, False),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(table):
    assert collect_sorted_tuples(cluster_embeddings(table(VECTORS_SCHEMA, []))) == []


def test_range_join_is_exact_and_prunes_most_pairs():
    subspaces = Subspaces(64, 0.9, block_size=8, seed=1)
    points = subspaces.project(np.random.default_rng(2).standard_normal((3000, 64)))[
        :, :8
    ].astype(int)
    squared_norms = (points**2).sum(axis=1)
    expected = (
        squared_norms[:, None] + squared_norms - 2 * points @ points.T
        <= subspaces.budgets[0]
    )
    actual, n_compared = np.zeros_like(expected), 0
    for rows, columns, is_close in range_join(points, points, subspaces.budgets[0]):
        actual[np.ix_(rows, columns)] = is_close
        n_compared += is_close.size
    assert (actual == expected).all()
    assert n_compared < 0.5 * expected.size

    kd_tree = KdTree(points, depth=10)
    visited = set(zip(*kd_tree.within(points, subspaces.budgets[0])))
    rows, neighbours = np.nonzero(expected)
    assert set(zip(rows, kd_tree.home(points)[neighbours])) <= visited
    assert len(visited) < 0.2 * len(points) * 2**10
