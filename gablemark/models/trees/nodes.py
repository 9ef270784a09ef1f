"""Per-task tree operations: find splits from histograms, grow a subtree and predict with it.

A slot is a global bin index across all features (terms). A cell is a binned feature vector, with
one slot per feature.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from gablemark.models.trees.tiers import Tier, add, split_tiers, filled, take_unchecked

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Splits whose gains are within this relative tolerance are tied, and the first one is chosen.
_TIE_TOLERANCE = 1e-9
# A child's relative deviation from the node mean is treated as rounding error below this value.
_NOISE_TOLERANCE = 1e-13
# Maximum number of traversal steps before cells that have reached a leaf are filtered out.
_STEPS_PER_PASS = 5


class Nodes(NamedTuple):
    """Tree nodes as parallel arrays, parents first, with each node's sampled label statistics.

    Cells go ``left`` if their slot for feature ``term`` is at most ``last``. A leaf's term is -1.
    """

    depth: np.ndarray
    n_rows: np.ndarray
    total: np.ndarray
    squares: np.ndarray
    gain: np.ndarray
    term: np.ndarray
    last: np.ndarray
    left: np.ndarray
    right: np.ndarray


def leaves(depth: np.ndarray | int, sums: np.ndarray) -> Nodes:
    """Create one leaf per column of ``sums``: row count, label sum and optional sum of squares."""
    n_leaves = sums.shape[1]
    sums = [*sums, np.full(n_leaves, np.nan)][:3]
    return Nodes(
        np.full(n_leaves, depth),
        *sums,
        np.full(n_leaves, -1.0),
        *np.full((4, n_leaves), -1),
    )


def concat_nodes(*parts: Nodes) -> Nodes:
    return Nodes(*map(np.concatenate, zip(*parts, strict=True)))


def find_best_splits(
    slot_counts: np.ndarray, sums: np.ndarray, n_features: int, min_rows: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes worth splitting, their threshold indices and their variance reductions.

    ``sums`` concatenates the non-empty slots of all nodes, ``slot_counts`` for each, with the row
    count and label sum packed into one complex number. It is overwritten in place.
    """
    offsets = slot_counts.cumsum() - slot_counts
    node_sums = np.add.reduceat(sums, offsets)
    scale = np.add.reduceat(abs(sums.imag), offsets)
    scale[scale == 0] = 1.0
    # Centered on the node mean, each feature sums to zero, so one cumulative sum covers them all.
    centered = sums.imag - sums.real * (node_sums.imag / node_sums.real).repeat(
        slot_counts
    )
    np.divide(centered, scale.repeat(slot_counts), out=sums.imag)
    sums.cumsum(out=sums)
    # Reset the sum at each node so that rounding error from earlier nodes cannot break ties.
    sums -= np.append(0, sums[offsets[1:] - 1]).repeat(slot_counts)
    denominator = (node_sums.real / n_features).repeat(slot_counts)
    n_left = sums.real.copy()
    gains = sums.imag.copy()
    n_left -= np.floor(n_left / denominator) * denominator
    denominator -= n_left
    denominator *= n_left
    gains *= gains
    gains *= denominator > 0
    gains /= denominator.clip(1.0, np.inf, out=denominator)
    candidates = np.flatnonzero(
        gains
        >= (np.maximum.reduceat(gains, offsets) * (1 - _TIE_TOLERANCE)).repeat(
            slot_counts
        )
    )
    best_idx = candidates[candidates.searchsorted(offsets)]
    has_gain = (gains[best_idx] > 0) & (abs(sums.imag[best_idx]) > _NOISE_TOLERANCE)
    split_idx = np.flatnonzero(has_gain & (node_sums.real >= min_rows * n_features))
    return (
        split_idx,
        best_idx[split_idx],
        gains[best_idx[split_idx]] * scale[split_idx] ** 2,
    )


def _set_splits(
    tree: Nodes,
    ids: np.ndarray,
    thresholds: np.ndarray,
    gains: np.ndarray,
    slot_features: np.ndarray,
    next_id: int,
) -> None:
    """Set splits in place, numbering all left children from ``next_id``, then all right ones."""
    tree.term[ids], tree.last[ids], tree.gain[ids] = (
        slot_features[thresholds],
        thresholds,
        gains,
    )
    tree.left[ids], tree.right[ids] = next_id + np.arange(2 * len(ids)).reshape(2, -1)


def grow_level(
    tree: Nodes, frontier: np.ndarray, sums: np.ndarray, slot_features: np.ndarray
) -> Nodes:
    """Return the tree grown by one level, given histograms of same-depth ``frontier`` leaves."""
    tree, (node, slot) = concat_nodes(tree), np.nonzero(sums[0])
    counts, totals = sums[:2, node, slot]
    split_idx, best_idx, gains = find_best_splits(
        np.bincount(node), counts + 1j * totals, slot_features[-1] + 1
    )
    _set_splits(
        tree, frontier[split_idx], slot[best_idx], gains, slot_features, len(tree.depth)
    )
    in_feature = slot_features == slot_features[slot[best_idx], None]
    is_left = np.arange(len(slot_features)) <= slot[best_idx, None]
    child_sums = [
        sums[:, split_idx].sum(axis=2, where=in_feature & mask)
        for mask in (is_left, ~is_left)
    ]
    return concat_nodes(
        tree, leaves(tree.depth[frontier[0]] + 1, np.hstack(child_sums))
    )


def unpaired(sums: Sequence[np.ndarray]) -> np.ndarray:
    """Unpack the complex first array into row counts and label sums, followed by any other sums."""
    return np.array([sums[0].real, sums[0].imag, *sums[1:]])


class TrainingCells(NamedTuple):
    """A task's training cells: one row of slots per cell, and tiers of non-constant features."""

    slots: np.ndarray
    tiers: Sequence[Tier]


def grow_branch(
    base_tree: Nodes,
    root: int,
    cells: TrainingCells,
    sums: Sequence[np.ndarray],
    slot_features: np.ndarray,
    limits: tuple[int, int],
) -> Nodes:
    """Return ``base_tree`` with a subtree grown at leaf ``root`` from its cells and their sums.

    ``limits`` holds the maximum depth and the minimum row count required to split a node.
    """
    n_base = len(base_tree.depth)
    leaf_ids = np.full(len(cells.slots), root)
    n_levels = limits[0] - base_tree.depth[root]
    split_batches = [
        *_levels(cells, sums[0], slot_features, leaf_ids, n_base, (n_levels, limits[1]))
    ]
    # Preallocate for the worst case of one leaf per cell.
    tree, next_id = (
        concat_nodes(base_tree, leaves(0, np.zeros((3, 2 * len(leaf_ids))))),
        n_base,
    )

    def apply_splits(ids: np.ndarray, thresholds: np.ndarray, gains: np.ndarray) -> int:
        _set_splits(tree, ids, thresholds, gains, slot_features, next_id)
        tree.depth[next_id : next_id + 2 * len(ids)] = np.tile(tree.depth[ids] + 1, 2)
        return 2 * len(ids)

    for batch in split_batches:
        next_id += apply_splits(*batch)
    split_batches.append(
        _split_two_cell_nodes(tree, cells.slots, sums[0], leaf_ids, next_id, limits)
    )
    n_nodes = next_id = next_id + apply_splits(*split_batches[-1])
    # Aggregate bottom-up: leaves sum their cells, and internal nodes sum their children.
    node_sums = [np.zeros(n_nodes, stat.dtype) for stat in sums]
    add(node_sums, leaf_ids, sums)
    for ids, *_ in reversed(split_batches):
        next_id -= 2 * len(ids)
        for stat in node_sums:
            stat[ids] = np.add(*stat[next_id : next_id + 2 * len(ids)].reshape(2, -1))
    for column, stat in zip(
        tree[1:4], [*unpaired(node_sums)[:, n_base:], np.nan], strict=False
    ):
        column[n_base:n_nodes] = stat
    return Nodes(*(column[:n_nodes] for column in tree))


def _levels(
    cells: TrainingCells,
    sums: np.ndarray,
    slot_features: np.ndarray,
    leaf_ids: np.ndarray,
    next_id: int,
    limits: tuple[int, int],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each level's split node IDs, threshold slots and gains, updating ``leaf_ids`` in place.

    Only the non-empty slots of frontier nodes are kept, so many small nodes do not make a level
    more expensive. Two-cell nodes, a third of all nodes, are left to ``_split_two_cell_nodes``.
    """
    tiers, flat_slots = cells.tiers, cells.slots.ravel()
    if not (n_features := sum(len(tier.slots) for tier in tiers)):
        return
    offsets = np.arange(0, flat_slots.size, cells.slots.shape[1])
    node_idx = side = np.zeros(len(offsets), np.intp)
    frontier = leaf_ids[:1].copy()
    slot = np.arange(len(slot_features), dtype=flat_slots.dtype)
    ends = [len(slot_features)]
    for remaining_levels in reversed(range(limits[0])):
        tiers, (histogram,) = split_tiers(tiers, [sums], side, 2, len(slot))
        active_idx, index_map = filled(histogram)
        histogram = take_unchecked(histogram, active_idx)
        slot = take_unchecked(np.concatenate([slot, slot]), active_idx)
        slot_counts = np.diff(active_idx.searchsorted(ends), prepend=0)
        split_idx, best_idx, gains = find_best_splits(
            slot_counts, histogram, n_features, limits[1]
        )
        yield frontier[split_idx], slot[best_idx], gains

        thresholds = np.zeros(len(frontier), flat_slots.dtype)
        thresholds[split_idx] = slot[best_idx]
        side = (
            take_unchecked(
                flat_slots,
                offsets + take_unchecked(slot_features[thresholds], node_idx),
            )
            > take_unchecked(thresholds, node_idx)
        ).astype(np.intp)
        node_idx, children = node_idx + side * len(frontier), np.concatenate(
            [split_idx, split_idx + len(frontier)]
        )
        ids = np.concatenate([frontier, frontier])
        frontier_idx = np.full(2 * len(frontier), -1)
        ids[children] = np.arange(next_id, next_id := next_id + len(children))
        children = (
            children[np.bincount(node_idx, minlength=len(ids))[children] > 2]
            if remaining_levels
            else []
        )
        if not len(children):
            leaf_ids[offsets // cells.slots.shape[1]] = ids[node_idx]
            return

        frontier_idx[children] = np.arange(len(children))
        frontier = ids[children]
        ends = np.concatenate([slot_counts, slot_counts]).cumsum()[children]
        child_idx, node_idx = node_idx, take_unchecked(frontier_idx, node_idx)
        if len(finished_idx := np.flatnonzero(is_finished := node_idx < 0)):
            leaf_ids[offsets[finished_idx] // cells.slots.shape[1]] = ids[
                child_idx[finished_idx]
            ]
            active_idx = np.flatnonzero(~is_finished)
            node_idx, side, offsets, sums = (
                take_unchecked(array, active_idx)
                for array in (node_idx, side, offsets, sums)
            )
            tiers[0] = tiers[0].take(active_idx)
        tiers = [
            Tier(take_unchecked(index_map, tier.slots), tier.group) for tier in tiers
        ]


def _split_two_cell_nodes(
    tree: Nodes,
    slots: np.ndarray,
    sums: np.ndarray,
    leaf_ids: np.ndarray,
    next_id: int,
    limits: tuple[int, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``_levels``, but for two-cell nodes, where the first differing feature is optimal."""
    is_pair = (np.bincount(leaf_ids, minlength=next_id) == 2) & (
        tree.depth[:next_id] < limits[0]
    )
    paired_cells = np.flatnonzero(is_pair[leaf_ids])
    cell_by_node = np.empty(next_id, np.intp)
    cell_by_node[leaf_ids[paired_cells]] = paired_cells
    cells_a = paired_cells.compress(
        cell_by_node[leaf_ids[paired_cells]] != paired_cells
    )
    cells_b = cell_by_node[leaf_ids[cells_a]]
    (slots_a, slots_b), pair_sums = slots.take([cells_a, cells_b], axis=0), sums.take(
        [cells_a, cells_b]
    )
    counts, totals = pair_sums.real, pair_sums.imag
    first_diff_idx = np.arange(0, slots_a.size, slots.shape[1]) + (
        slots_a != slots_b
    ).argmax(axis=1)
    slots_a = slots_a.take(first_diff_idx)
    slots_b = slots_b.take(first_diff_idx)
    centered = totals[0] - counts[0] * (totals.sum(axis=0) / counts.sum(axis=0))
    has_gain = abs(centered) > _NOISE_TOLERANCE * slots.shape[1] * abs(totals).sum(
        axis=0
    )
    split_idx = np.flatnonzero(
        has_gain & (slots_a != slots_b) & (counts.sum(axis=0) >= limits[1])
    )
    ids = leaf_ids[cells_a[split_idx]]
    is_right = (slots_a > slots_b)[split_idx]
    leaf_ids[cells_a[split_idx]] = next_id + np.arange(len(ids)) + is_right * len(ids)
    leaf_ids[cells_b[split_idx]] = next_id + np.arange(len(ids)) + ~is_right * len(ids)
    return (
        ids,
        np.minimum(slots_a, slots_b)[split_idx],
        (centered * centered / counts.prod(axis=0))[split_idx],
    )


def reaches_node(tree: Nodes, node: int, slots: np.ndarray) -> np.ndarray:
    """Return a mask of the cells whose decision path includes the node."""
    mask = np.ones(slots.shape[1], bool)
    while node:
        parent = ((tree.left == node) | (tree.right == node)).argmax()
        is_left = slots[tree.term[parent]] <= int(tree.last[parent])
        mask &= is_left if tree.left[parent] == node else ~is_left
        node = parent
    return mask


def iter_leaf_masks(tree: Nodes, slots: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf reached by at least one cell, with a mask of the cells that reach it."""
    stack = [(0, np.ones(slots.shape[1], bool))]
    while stack:
        node, mask = stack.pop()
        if tree.term[node] < 0:
            yield int(node), mask
        else:
            is_left = mask & (slots[tree.term[node]] <= int(tree.last[node]))
            children = (tree.left[node], is_left), (tree.right[node], mask ^ is_left)
            stack += [child for child in children if child[1].any()]


def prices(
    tree: Nodes, root: int, slots: np.ndarray, limits: Collection[tuple[int, int]]
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield predictions per ``(max_depth, min_rows)`` for a node's cells, one row of slots each.

    Cells traverse the tree once, then backtrack wherever a limit would have stopped them earlier.
    """
    ids, split_ids = np.arange(len(tree.depth)), np.flatnonzero(
        is_split := tree.term >= 0
    )
    children = ids.repeat(2)
    parents = np.zeros_like(ids)
    for side, child_ids in enumerate([tree.left[split_ids], tree.right[split_ids]]):
        children[2 * split_ids + side], parents[child_ids] = child_ids, split_ids
    flat_slots = slots.ravel()
    means = tree.total / tree.n_rows
    thresholds = tree.last.astype(slots.dtype)
    parent_counts = np.append(np.inf, take_unchecked(tree.n_rows, parents[1:]))
    cell_nodes = np.full(len(slots), root)
    depth = tree.depth[root]
    for max_depth, min_rows in sorted(limits):
        while depth < max_depth and len(
            active_idx := np.flatnonzero(take_unchecked(is_split, cell_nodes))
        ):
            nodes = take_unchecked(cell_nodes, active_idx)
            offsets = active_idx * slots.shape[1]
            for _ in range(n_steps := min(max_depth - depth, _STEPS_PER_PASS)):
                is_right = take_unchecked(
                    flat_slots, offsets + take_unchecked(tree.term, nodes)
                ) > take_unchecked(thresholds, nodes)
                nodes = take_unchecked(children, 2 * nodes + is_right)
            cell_nodes[active_idx], depth = nodes, depth + n_steps
        final_nodes = cell_nodes.copy()
        for _ in range(max_depth, tree.depth[root]):
            final_nodes = take_unchecked(parents, final_nodes)
        active_idx = np.flatnonzero(
            take_unchecked(parent_counts, final_nodes) < min_rows
        )
        while len(active_idx):
            final_nodes[active_idx] = parent_ids = take_unchecked(
                parents, take_unchecked(final_nodes, active_idx)
            )
            active_idx = active_idx.compress(
                take_unchecked(parent_counts, parent_ids) < min_rows
            )
        yield (max_depth, min_rows), take_unchecked(means, final_nodes)
