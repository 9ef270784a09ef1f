"""Range joins over low-dimensional blocks of rotated unit vectors.

If two unit vectors are within a squared distance ``B``, then in at least one block of ``b`` of
their ``d`` dimensions they are within ``B * b / d``. Running a range join on every block with that
bound therefore has no false negatives. A random rotation first balances variance across blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# Quantization steps per unit for rotated unit vectors. Squared distances are then integers below
# 2**24, which are exact in single precision, so comparisons are consistent across tasks.
GRID = 1024
_LEAF_POINTS = 128
# Sample size for dense cluster detection, and the minimum fraction of the sample in a cluster.
_CLUSTER_SAMPLE_SIZE = 2048
_DENSE_CLUSTER_FRACTION = 0.005
_ROUNDING_TOLERANCE = 1e-9


class Subspaces:
    """Random rotation and block partitioning for a given dimension and cosine threshold."""

    def __init__(self, dimension: int, threshold: float, block_size: int, seed: int):
        self._signs = np.random.default_rng([seed, dimension]).choice(
            [-1.0, 1.0], (3, dimension)
        )
        edges = (
            np.linspace(0, dimension, math.ceil(dimension / block_size) + 1)
            .round()
            .astype(int)
        )
        self.blocks = [slice(start, stop) for start, stop in pairwise(edges)]
        # Quantization changes a difference by at most one step in each dimension.
        radius = GRID * math.sqrt((2 - 2 * threshold) / dimension) + 1.001
        self.budgets = np.floor(np.diff(edges) * radius**2)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate (matrix-free, via sign flips and Hartley transforms) and quantize."""
        unit_vectors = _l2_normalize(vectors)
        for signs in self._signs:
            spectrum = np.fft.fft(unit_vectors * signs, norm="ortho")
            unit_vectors = spectrum.real - spectrum.imag
        return np.rint(GRID * unit_vectors).astype(np.int16)


class KdTree:
    """A k-d tree that partitions one block's space into cells with balanced sample counts."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        # The children of node n are 2n and 2n + 1, and the split axis cycles by level.
        self._cuts = np.zeros(2**depth)
        partitions = [sample]
        for level in range(depth):
            children = []
            for node, part in enumerate(partitions, start=2**level):
                coords = part[:, level % sample.shape[1]]
                self._cuts[node] = np.median(coords) if len(coords) else 0
                children += [
                    part[coords <= self._cuts[node]],
                    part[coords > self._cuts[node]],
                ]
            partitions = children

    def home(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        for level in range(self.depth):
            nodes = 2 * nodes + (points[:, level % points.shape[1]] > self._cuts[nodes])
        return nodes

    def within(
        self, points: np.ndarray, max_sq_dist: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point index, leaf cell) pairs within the squared distance ``max_sq_dist``."""
        point_idx = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        sq_dists = np.zeros(points.shape)
        for level in range(self.depth):
            axis = level % points.shape[1]
            offsets = points[point_idx, axis] - self._cuts[nodes]
            far_sq_dists = sq_dists.copy()
            far_sq_dists[:, axis] = np.maximum(sq_dists[:, axis], offsets**2)
            far_in_range = far_sq_dists.sum(axis=1) <= max_sq_dist
            near_child = 2 * nodes + (offsets > 0)
            point_idx = np.concatenate([point_idx, point_idx[far_in_range]])
            nodes = np.concatenate([near_child, near_child[far_in_range] ^ 1])
            sq_dists = np.concatenate([sq_dists, far_sq_dists[far_in_range]])
        return point_idx, nodes


class DenseClusters:
    """Balls around a sample's densest regions, in which every pair meets the cosine threshold."""

    def __init__(self, sample: np.ndarray, threshold: float):
        angle = math.acos(threshold)
        vectors = _l2_normalize(sample[:_CLUSTER_SAMPLE_SIZE])
        self._inside = math.cos(angle / 2) + _ROUNDING_TOLERANCE
        self._in_reach = math.cos(min(1.5 * angle, math.pi)) - _ROUNDING_TOLERANCE
        adjacency = vectors @ vectors.T >= self._inside
        centroids = [vectors[:0]]
        while adjacency.sum(axis=1).max(initial=0) >= max(
            4, _DENSE_CLUSTER_FRACTION * len(vectors)
        ):
            members = np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
            centroids.append(_l2_normalize(vectors[members].sum(axis=0, keepdims=True)))
            adjacency[members] = adjacency[:, members] = False
        self._centres = np.concatenate(centroids)

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return 1-based cluster ids (0 if none) and a mask of higher-id clusters in range."""
        cosines = _l2_normalize(vectors) @ self._centres.T
        cluster_ids = np.arange(1, len(self._centres) + 1)
        labels = (cluster_ids * (cosines >= self._inside)).max(axis=1, initial=0)
        return labels, (cosines >= self._in_reach) & (cluster_ids > labels[:, None])


def range_join(
    left: np.ndarray, right: np.ndarray, max_sq_dist: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find all pairs of grid points within the squared distance ``max_sq_dist``.

    For each k-d leaf, yields row indices into ``left``, row indices into ``right`` and a mask of
    matching pairs. Left points are pruned from subtrees whose bounding box is out of range.
    """
    left = left.astype(np.float32)
    right = right.astype(np.float32)
    # The product of these augmented matrices gives the pairwise squared distances.
    left_aug = np.column_stack(
        [left, _squared_norms(left), np.ones(len(left), np.float32)]
    )
    right_aug = np.column_stack(
        [-2 * right, np.ones(len(right), np.float32), _squared_norms(right)]
    )
    stack = [(np.arange(len(left)), np.arange(len(right)))]
    while stack:
        left_idx, right_idx = stack.pop()
        right_points, left_points = right.take(right_idx, axis=0), left.take(
            left_idx, axis=0
        )
        low = right_points.min(axis=0)
        high = right_points.max(axis=0)
        left_idx = left_idx[
            _squared_norms(left_points - left_points.clip(low, high)) <= max_sq_dist
        ]
        if not len(left_idx):
            continue
        if len(right_idx) <= _LEAF_POINTS:
            yield left_idx, right_idx, left_aug.take(left_idx, axis=0) @ right_aug[
                right_idx
            ].T <= np.float32(max_sq_dist)
        else:
            order = np.argpartition(
                right_points[:, right_points.var(axis=0).argmax()],
                len(right_points) // 2,
            )
            stack += [
                (left_idx, half)
                for half in np.split(right_idx[order], [len(right_points) // 2])
            ]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)
