"""Histogram-based gradient boosting on many cells, with one distributed aggregation per tree level.

Spark ML stores new objects for every point in every iteration, which dominates its runtime on
millions of points. Here each task holds its partition of the cells in a few arrays and aggregates
their residuals by node, feature and bin. Only these histograms are sent to the driver, which
selects splits using Spark ML's criterion. The trees are identical, except where floating-point
rounding breaks ties between equally good splits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this depth, node IDs fit in a byte and the histograms of a whole level stay small.
MAX_DEPTH = 7
# Residuals are persisted again after this many trees. In between, each pass applies the new trees.
_TREES_PER_CHECKPOINT = 10
# Sized so that a block's arrays stay in the CPU cache during aggregation.
_CELLS_PER_BLOCK = 2**15


class Tree(NamedTuple):
    """A tree with weight ``rate``. Its root is node 1, and node n has children 2n and 2n + 1.

    ``splits`` maps each internal node to its feature and last left-side bin, parents first.
    ``sums`` maps each node to its row count and the row-weighted sums of its cells' residuals and
    squared residuals.
    """

    rate: float
    splits: dict[int, tuple[int, int]]
    sums: dict[int, np.ndarray]


# A chunk of a partition's cells: bin indices by feature, row counts and residuals.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# The parts of a tree needed on the executors: its splits and each node's weighted prediction.
BoostingStep = tuple[dict[int, tuple[int, int]], np.ndarray]


def boost(
    cells_df: DataFrame, n_bins: list[int], rates: Sequence[float], depth: int
) -> list[Tree]:
    """Fit one tree per learning rate on cells with a bin per feature, a row count and a mean label.

    The session must have a checkpoint directory.
    """
    bin_type = np.min_scalar_type(max(n_bins) - 1)
    packed_df = cells_df.mapInArrow(
        partial(_pack_blocks, bin_type), "bins binary, rows binary, prices binary"
    )
    base_rdd = packed_df.rdd.map(partial(_unpack_block, bin_type)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    base_rdd.checkpoint()
    trees = []
    try:
        for batch_rates in batched(rates, _TREES_PER_CHECKPOINT):
            residuals_rdd = base_rdd.map(
                partial(_update_residuals, [*map(_to_boosting_step, trees)])
            )
            trees += _grow_next_trees(residuals_rdd, n_bins, batch_rates, depth)
        squares = base_rdd.map(
            partial(
                _sum_leaf_squared_residuals, [*map(_to_boosting_step, trees)], depth
            )
        ).reduce(np.add)
    finally:
        base_rdd.unpersist()
    return [*map(_with_sums_of_squares, trees, squares)]


def _with_sums_of_squares(tree: Tree, squares: np.ndarray) -> Tree:
    """Roll up leaf sums of squares to all nodes. This runs last, as no split depends on them."""
    for node in reversed(tree.splits):
        squares[node] = squares[2 * node] + squares[2 * node + 1]
    sums = {
        node: np.append(node_sums, squares[node])
        for node, node_sums in tree.sums.items()
    }
    return tree._replace(sums=sums)


def _grow_next_trees(
    residuals_rdd: RDD, n_bins: list[int], rates: Sequence[float], depth: int
) -> list[Tree]:
    residuals_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    trees = []
    try:
        for rate in rates:
            blocks_rdd = residuals_rdd.map(
                partial(_update_residuals, [*map(_to_boosting_step, trees)])
            )
            trees.append(_grow_tree(blocks_rdd, n_bins, rate, depth))
    finally:
        residuals_rdd.unpersist()
    return trees


def _grow_tree(blocks_rdd: RDD, n_bins: list[int], rate: float, depth: int) -> Tree:
    tree, nodes = Tree(rate, {}, {}), [1]
    while nodes:
        histograms = blocks_rdd.map(
            partial(_compute_histograms, n_bins, tree.splits, nodes)
        ).reduce(np.add)
        for node, histogram in zip(nodes, histograms, strict=True):
            feature_histograms = np.split(histogram, np.cumsum(n_bins)[:-1])
            tree.sums.setdefault(node, feature_histograms[0].sum(axis=0))
            if depth and (split := _find_best_split(feature_histograms)):
                feature, split_bin = tree.splits[node] = split
                tree.sums[2 * node] = feature_histograms[feature][: split_bin + 1].sum(
                    axis=0
                )
                tree.sums[2 * node + 1] = feature_histograms[feature][
                    split_bin + 1 :
                ].sum(axis=0)
        nodes = [node for node in tree.sums if nodes[-1] < node < 2**depth]
    return tree


def _find_best_split(
    feature_histograms: Sequence[np.ndarray],
) -> tuple[int, int] | None:
    """Return the first split with the highest gain, or None if no split has a positive gain."""
    best_split, best_gain = None, 0.0
    for feature, histogram in enumerate(feature_histograms):
        nonempty_bins = np.flatnonzero(histogram[:, 0])
        left = histogram[nonempty_bins].cumsum(axis=0)
        gains = gain(left[:-1].T, (left[-1] - left[:-1]).T)
        if gains.max(initial=0.0) > best_gain:
            best_split = (feature, int(nonempty_bins[gains.argmax()]))
            best_gain = gains.max()
    return best_split


def gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a split's variance reduction from the row count and sum on each side."""
    mean_diff = left[1] / left[0] - right[1] / right[0]
    return left[0] * right[0] * (mean_diff / (left[0] + right[0])) ** 2


def _to_boosting_step(tree: Tree) -> BoostingStep:
    predictions = np.zeros(max(tree.sums) + 1)
    for node, (n_rows, residual_sum) in tree.sums.items():
        predictions[node] = tree.rate * residual_sum / n_rows
    return tree.splits, predictions


def _pack_blocks(
    bin_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    for block in (
        pa.Table.from_batches(batches).combine_chunks().to_batches(_CELLS_PER_BLOCK)
    ):
        *bins, counts, labels = map(np.asarray, block.columns)
        arrays = {
            "bins": np.array(bins, bin_type),
            "rows": counts.astype(float),
            "prices": labels,
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _unpack_block(bin_type: np.dtype, packed: Row) -> Block:
    counts = np.frombuffer(packed.rows)
    labels = np.frombuffer(packed.prices)
    return np.frombuffer(packed.bins, bin_type).reshape(-1, len(counts)), counts, labels


def _assign_leaves(bins: np.ndarray, splits: dict[int, tuple[int, int]]) -> np.ndarray:
    node_ids = np.ones(bins.shape[1], np.uint8)
    for node, (feature, split_bin) in splits.items():
        node_ids += (node_ids == node) * (np.uint8(node) + (bins[feature] > split_bin))
    return node_ids


def _update_residuals(steps: Sequence[BoostingStep], block: Block) -> Block:
    bins, counts, residuals = block
    for splits, predictions in steps:
        residuals = residuals - predictions.take(_assign_leaves(bins, splits))
    return bins, counts, residuals


def _sum_leaf_squared_residuals(
    steps: Sequence[BoostingStep], depth: int, block: Block
) -> np.ndarray:
    """Return, per tree and leaf, the sum of squares of the residuals the tree was fitted on."""
    bins, counts, residuals = block
    squares = []
    for splits, predictions in steps:
        leaf_ids = _assign_leaves(bins, splits)
        squares.append(np.bincount(leaf_ids, counts * residuals**2, 2 ** (depth + 1)))
        residuals = residuals - predictions.take(leaf_ids)
    return np.array(squares)


def _compute_histograms(
    n_bins: list[int],
    splits: dict[int, tuple[int, int]],
    nodes: list[int],
    block: Block,
) -> np.ndarray:
    """Return row counts and residual sums by node and bin, with all features' bins concatenated."""
    bins, counts, residuals = block
    # Pack both statistics into one complex number to accumulate them in a single pass.
    packed_stats = np.stack([counts, counts * residuals], axis=1).view(complex).ravel()
    max_bins = max(n_bins)
    n_nodes = nodes[-1] + 1
    feature_histograms = []
    offsets = _assign_leaves(bins, splits).astype(np.intp) * max_bins
    for feature_bins, size in zip(bins, n_bins, strict=True):
        sums = np.zeros(n_nodes * max_bins, complex)
        np.add.at(sums, offsets + feature_bins, packed_stats)
        feature_histograms.append(
            sums.view(float).reshape(n_nodes, max_bins, 2)[nodes, :size]
        )
    return np.concatenate(feature_histograms, axis=1)
