"""Random forest training for large datasets, using distributed histograms and a single shuffle.

Spark ML scans all rows for every few thousand active nodes and sends the statistics of all their
bins, including empty ones. This module does that only for the large nodes at the top of each tree
(the trunk). Rows are then shuffled by subtree (branch), and each task grows its branches locally.
Every tree has its own trunk and its own row-level bootstrap sample. A row's bootstrap counts are
derived from a hash, so one shuffled copy of the row serves many trees.
"""

from __future__ import annotations

import io
import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    monotonically_increasing_id,
    var_pop,
    xxhash64,
)

from gablemark.models.trees import cells, points
from gablemark.models.trees.nodes import (
    TrainingCells,
    Nodes,
    reaches_node,
    leaves,
    prices,
    iter_leaf_masks,
    unpaired,
    grow_branch,
    grow_level,
)
from gablemark.models.trees.points import LABEL, WEIGHT
from gablemark.models.trees.tiers import add, split_tiers, take_unchecked, build_tiers
from gablemark.settings import Forest, Settings
from gablemark.sources.files import staged
from gablemark.sources.workspace import checkpoint_reliably

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_OF_ONE_TASK = 2**14
# Maximum sampled rows per branch, as a count and as a fraction of the tree's rows.
_MOST_BRANCH_ROWS = 2**18
_MOST_BRANCH_SHARE = 1 / 3
_TREES_OF_ONE_TASK = 40
# Rows are sampled in blocks that fit in the CPU cache.
_BLOCK_ROWS, _BLOCK_HEIGHT = 2**14, 16
# Lookup table from 16 random bits to a row's bootstrap count, which is Poisson with mean 1.
_CHANCES = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
_TIMES_DRAWN = _CHANCES.searchsorted((np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)
_LISTS = "draws array<long>, prices array<double>"
_NODES = (
    "depth long, n_rows double, total double, squares double, gain double, term long, last long, "
    "left long, right long, id long, threshold double, tree long, branch long, n_trunk long"
)


class _ForestParams(NamedTuple):
    """The ``Forest`` hyperparameters needed on the executors."""

    n_trees: int
    max_depth: int
    min_split_rows: int


def _size(forest: Forest) -> _ForestParams:
    return _ForestParams(forest.n_trees, forest.max_depth, forest.min_split_rows)


class _BinLayout(NamedTuple):
    """The bin columns with their upper edges, and an odd sampling seed for each tree.

    Splits do not depend on squared labels, so these are summed only for trees that will be saved.
    """

    bins: dict[str, np.ndarray]
    seeds: np.ndarray
    is_stored: bool

    @property
    def terms(self) -> np.ndarray:
        """The feature index of each slot, where a slot is a bin's index across all features."""
        return np.arange(len(self.bins)).repeat([*map(len, self.bins.values())])

    def slots(self, table: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the cells' slot indices by feature, in the smallest dtype that fits."""
        offsets = self.terms.searchsorted(np.arange(len(self.bins)))
        slots = (
            np.array([np.asarray(table[name]) for name in self.bins]) + offsets[:, None]
        )
        return slots.astype(np.min_scalar_type(len(self.terms)))

    def samples(self, table: pa.Table, trees: Iterable[int]) -> Iterator[np.ndarray]:
        """Iterate over each tree's bootstrap sample, as row counts and label sums per cell."""
        return map(unpaired, map(self.sampler(table), trees))

    def sampler(self, table: pa.Table) -> Callable[[int], list[np.ndarray]]:
        """Return a per-tree sampler that packs row count and label sum into one complex number."""
        list_arrays = [table[name].combine_chunks() for name in ("draws", "prices")]
        hashes, labels = (np.asarray(array.flatten()) for array in list_arrays)
        cell_ids, block_indices = _build_row_blocks(
            np.asarray(list_arrays[0].value_lengths())
        )
        blocks = [(hashes[idx].view(np.uint64), labels[idx]) for idx in block_indices]
        dtypes = (complex, float) if self.is_stored else (complex,)

        def sample(tree: int) -> list[np.ndarray]:
            partials = [np.empty(len(cell_ids), dtype) for dtype in dtypes]
            end = 0
            for hashes, labels in blocks:
                counts = take_unchecked(
                    _TIMES_DRAWN, ((hashes * self.seeds[tree]) >> 48).view(np.int64)
                )
                weighted, span = counts.astype(float), slice(
                    end, end := end + counts.shape[1]
                )
                partials[0].real[span] = weighted.sum(axis=0)
                for part in (partials[0].imag, *partials[1:]):
                    part[span] = np.multiply(weighted, labels, out=weighted).sum(axis=0)
            add(
                sums := [np.zeros(len(table), part.dtype) for part in partials],
                cell_ids,
                partials,
            )
            return sums

        return sample


def _build_row_blocks(sizes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Arrange row indices into 2D blocks in which each column belongs to a single cell.

    Return the cell index of each column, and the blocks. Summing a block along its first axis is
    much faster than adding each row to its cell individually.
    """
    column_cells = [np.zeros(0, np.intp)]
    blocks = []
    offsets = sizes.cumsum() - sizes
    cell_ids = np.arange(len(sizes)).repeat(sizes)
    starts = np.flatnonzero(
        (np.arange(len(cell_ids)) - offsets[cell_ids]) % _BLOCK_HEIGHT == 0
    )
    heights = np.diff(starts, append=len(cell_ids))
    for height in np.unique(heights):
        matching = starts[heights == height]
        for chunk in np.array_split(
            matching, math.ceil(len(matching) * height / _BLOCK_ROWS)
        ):
            column_cells.append(cell_ids[chunk])
            blocks.append(chunk + np.arange(height)[:, None])
    return np.concatenate(column_cells), blocks


class _Trunks(NamedTuple):
    """Trees grown down to nodes of ``most_rows``, and each task's branches as ``{tree: node}``."""

    layout: _BinLayout
    forest: _ForestParams
    most_rows: float
    trees: Sequence[Nodes]
    tasks: Sequence[dict[int, int]]

    def grows_on(self, tree: int, node: int) -> bool:
        trunk, forest = self.trees[tree], self.forest
        can_deepen = trunk.depth[node] < forest.max_depth
        return (
            can_deepen
            and max(forest.min_split_rows, 2) <= trunk.n_rows[node] <= self.most_rows
        )


def errors(
    train_df: DataFrame,
    test_df: DataFrame,
    forest: Forest,
    grid: Sequence[Forest],
    settings: Settings,
) -> list[float]:
    """Return the test MSE of each configuration in ``grid``, none of which may exceed ``forest``.

    Test rows are shuffled to the branches with the training rows, so no branch has to be stored.
    """
    packed_df, trunks = _prepare_cells_and_trunks(
        train_df, forest, settings, is_stored=False
    )
    bins = trunks.layout.bins
    sum_cols = [f"sum_{i}" for i in range(len(grid))]
    binned_df = cells.bin_rows(test_df, [*bins.values()], settings.features)
    aggs = {WEIGHT: count("*"), LABEL: avg(LABEL), "within": var_pop(LABEL)}
    test_cells_df = checkpoint_reliably(
        binned_df.groupBy(*bins).agg(*(c.alias(n) for n, c in aggs.items()))
    )
    combined_df = packed_df.unionByName(
        test_cells_df.select(*bins), allowMissingColumns=True
    )
    schema = ", ".join(
        [*(f"{c} int" for c in bins), *(f"{c} double" for c in sum_cols)]
    )
    predict = partial(_predict_test_cells, trunks, [*map(_size, grid)], sum_cols)
    predictions_df = _partition_by_branch(combined_df, trunks).mapInArrow(
        predict, schema
    )
    totals_df = (
        predictions_df.groupBy(*bins)
        .agg(*(F.sum(c).alias(c) for c in sum_cols))
        .join(test_cells_df, [*bins])
    )
    residuals = (
        f"{LABEL} - {name} / {params.n_trees}"
        for name, params in zip(sum_cols, grid, strict=True)
    )
    mse_exprs = (
        f"sum({WEIGHT} * (within + pow({residual}, 2))) / sum({WEIGHT})"
        for residual in residuals
    )
    return list(totals_df.selectExpr(*mse_exprs).first())


def grow_forest_nodes(rows: DataFrame, forest: Forest, settings: Settings) -> DataFrame:
    """Return all ``Nodes`` with their ``tree``, ``threshold`` and ``id`` (0 at each root)."""
    packed_df, trunks = _prepare_cells_and_trunks(
        rows, forest, settings, is_stored=True
    )
    trunk_batches = []
    for tree, trunk in enumerate(trunks.trees):
        is_final = [
            feature >= 0 or not trunks.grows_on(tree, node)
            for node, feature in enumerate(trunk.term)
        ]
        trunk_batches.append(
            _node_batch(trunks, tree, -1, trunk, np.flatnonzero(is_final))
        )
    trunk_df = rows.sparkSession.createDataFrame(
        pa.Table.from_batches(trunk_batches), _NODES
    ).coalesce(1)
    branch_df = _partition_by_branch(packed_df, trunks).mapInArrow(
        partial(_iter_node_batches, trunks), _NODES
    )
    nodes_df = staged(branch_df.union(trunk_df))
    sizes_df = nodes_df.groupBy("tree", "branch").agg(
        expr("count_if(id >= n_trunk) as size")
    )
    offset = F.sum("size").over(Window.partitionBy("tree").orderBy("branch")) - col(
        "size"
    )
    offsets_df = staged(sizes_df.withColumn("shift", offset))
    id_cols = {
        c: expr(f"`{c}` + if(`{c}` < n_trunk, 0, shift)")
        for c in ("id", "left", "right")
    }
    return nodes_df.join(offsets_df, ["tree", "branch"]).withColumns(id_cols)


def _prepare_cells_and_trunks(
    rows: DataFrame, forest: Forest, settings: Settings, is_stored: bool
) -> tuple[DataFrame, _Trunks]:
    """Pack rows into cells with ``draws`` and ``prices`` arrays, and grow the trunks on them."""
    n_rows = rows.count()
    seed = settings.training.seed
    bin_edges = cells.compute_bin_edges(rows, n_rows, forest.bins, settings)
    seeds = np.random.default_rng(seed).integers(
        2**64, size=forest.n_trees, dtype=np.uint64
    )
    layout = _BinLayout(cells.bin_columns(bin_edges), seeds | 1, is_stored)
    sorted_df = points.repartition_and_sort(
        rows, n_rows, _ROWS_OF_ONE_TASK, points.get_row_key_columns(rows, settings)
    )
    # Hash the position in a deterministic order so that duplicate rows are sampled independently.
    row_hash = xxhash64(monotonically_increasing_id())
    hashed_df = cells.bin_rows(sorted_df, bin_edges, settings.features).withColumn(
        "draw", row_hash
    )
    sort_keys = [*layout.bins, "draw"]
    partitioned_df = hashed_df.repartitionByRange(
        points.compute_num_partitions(n_rows, _ROWS_OF_ONE_TASK), *sort_keys
    )
    schema = ", ".join([*(f"{c} int" for c in layout.bins), _LISTS])
    packed_df = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        partial(_pack_cells, layout), schema
    )
    packed_df = checkpoint_reliably(packed_df)
    max_rows = min(_MOST_BRANCH_ROWS, n_rows * _MOST_BRANCH_SHARE)
    trees = _grow_trunks(packed_df, layout, forest, max_rows)
    return packed_df, _Trunks(
        layout, _size(forest), max_rows, trees, _assign_branches_to_tasks(trees)
    )


def _grow_trunks(
    packed_df: DataFrame, layout: _BinLayout, forest: Forest, max_rows: float
) -> list[Nodes]:
    """Grow all trees down to nodes of ``max_rows``, with one distributed aggregation per level."""
    trees = [leaves(0, np.zeros((3, 1))) for _ in layout.seeds]
    active_nodes = {tree: np.array([0]) for tree in range(len(trees))}
    while active_nodes:
        level = {tree: (trees[tree], nodes) for tree, nodes in active_nodes.items()}
        partials_df = packed_df.mapInArrow(
            partial(_compute_histograms, layout, level), "tree long, sums binary"
        )
        histograms_rdd = partials_df.rdd.mapValues(np.frombuffer).reduceByKey(np.add)
        split, active_nodes = (
            partial(_split_level, layout, level, forest.min_split_rows),
            {},
        )
        for tree, grown in histograms_rdd.map(split).collect():
            is_large = (grown.n_rows > max_rows) & (
                grown.n_rows >= forest.min_split_rows
            )
            nodes = np.flatnonzero(is_large & (grown.depth < forest.max_depth))
            if len(new_nodes := nodes[nodes >= len(trees[tree].depth)]):
                active_nodes[tree] = new_nodes
            trees[tree] = (
                grown if forest.max_depth else leaves(0, np.array(grown[1:4])[:, :1])
            )
    return trees


def _assign_branches_to_tasks(trees: Sequence[Nodes]) -> list[dict[int, int]]:
    """Group branches with the same path from the root into a task, as they tend to share rows."""
    tasks = defaultdict(dict)
    for tree, trunk in enumerate(trees):
        paths = {0: ""}
        for node, (left, right) in enumerate(zip(trunk.left, trunk.right, strict=True)):
            if left < 0:
                tasks[tree // _TREES_OF_ONE_TASK, paths[node]][tree] = node
            else:
                paths |= {left: f"{paths[node]}l", right: f"{paths[node]}r"}
    return sorted(
        tasks.values(),
        key=lambda task: -sum(trees[tree].n_rows[task[tree]] for tree in task),
    )


def _partition_by_branch(packed_df: DataFrame, trunks: _Trunks) -> DataFrame:
    """Shuffle into one partition per task, holding the cells that reach any of its branches."""
    routed_df = packed_df.mapInArrow(
        partial(_route_cells, trunks), "task int, cells binary"
    )
    return routed_df.repartitionById(len(trunks.tasks), "task")


def _pack_cells(
    layout: _BinLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(np.diff(layout.slots(batch), prepend=-1).any(axis=0))
        packed = batch.select([*layout.bins]).take(starts)
        offsets = pa.array(np.append(starts, len(batch)), pa.int32())
        for name, column in {"draws": "draw", "prices": LABEL}.items():
            packed = packed.append_column(
                name, pa.ListArray.from_arrays(offsets, batch[column])
            )
        yield packed


def _compute_histograms(
    layout: _BinLayout,
    level: dict[int, tuple[Nodes, np.ndarray]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's histograms for each tree, indexed by active node and slot."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    n_slots = len(layout.terms)
    slots = layout.slots(table)
    sample = layout.sampler(table)
    tiers = build_tiers(
        slots, 1 + max(len(active_nodes) for _, active_nodes in level.values())
    )
    for tree, (trunk, active_nodes) in level.items():
        # Group 0 collects the cells of inactive nodes.
        group_ids = np.zeros(len(table), np.min_scalar_type(len(active_nodes)))
        group_by_node = {node: i for i, node in enumerate(active_nodes.tolist(), 1)}
        for node, leaf_mask in iter_leaf_masks(trunk, slots):
            group_ids += leaf_mask * group_ids.dtype.type(group_by_node.get(node, 0))
        if group_ids.any():
            _, sums = split_tiers(
                tiers,
                sample(tree),
                group_ids.astype(np.intp),
                1 + len(active_nodes),
                n_slots,
            )
            yield pa.record_batch(
                {"tree": [tree], "sums": [unpaired(sums)[:, n_slots:].tobytes()]}
            )


def _split_level(
    layout: _BinLayout,
    level: dict[int, tuple[Nodes, np.ndarray]],
    min_rows: int,
    summed: tuple[int, np.ndarray],
) -> tuple[int, Nodes]:
    tree, sums = summed
    trunk, active_nodes = level[tree]
    sums = sums.reshape(-1, len(active_nodes), len(layout.terms))
    if not active_nodes[0]:
        trunk = leaves(0, sums[:, :, layout.terms == 0].sum(axis=2))
    can_split = trunk.n_rows[0] >= max(min_rows, 2)
    return tree, (
        grow_level(trunk, active_nodes, sums, layout.terms) if can_split else trunk
    )


def _route_cells(
    trunks: _Trunks, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route test cells to every branch they reach, and training cells only to those still growing.

    Each batch's cells for a task are serialized as one binary value to avoid Spark row conversion.
    """
    task_lookup = [{} for _ in trunks.trees]
    for task, branches in enumerate(trunks.tasks):
        for tree, node in branches.items():
            task_lookup[tree][node] = task
    for batch in batches:
        slots = trunks.layout.slots(batch)
        is_test = np.asarray(batch["draws"].is_null())
        for trees in batched(range(len(trunks.trees)), _TREES_OF_ONE_TASK):
            task_masks = defaultdict(partial(np.zeros, len(batch), bool))
            for tree in trees:
                for node, leaf_mask in iter_leaf_masks(trunks.trees[tree], slots):
                    mask = (
                        leaf_mask
                        if trunks.grows_on(tree, node)
                        else leaf_mask & is_test
                    )
                    task_masks[task_lookup[tree][node]] |= mask
            for task in (task for task, mask in task_masks.items() if mask.any()):
                with pa.ipc.new_stream(buffer := io.BytesIO(), batch.schema) as stream:
                    stream.write_batch(batch.filter(task_masks[task]))
                yield pa.record_batch(
                    {"task": np.int32([task]), "cells": [buffer.getvalue()]}
                )


def _unpack_routed_cells(
    trunks: _Trunks, batches: list[pa.RecordBatch]
) -> tuple[dict[int, int], pa.Table]:
    """Return a task's branches and the deserialized cells that were routed to it."""
    buffers = (value.as_buffer() for batch in batches for value in batch["cells"])
    tables = [pa.ipc.open_stream(buffer).read_all() for buffer in buffers]
    return trunks.tasks[batches[0]["task"][0].as_py()], pa.concat_tables(tables)


def _grow_branches(
    trunks: _Trunks, branches: dict[int, int], table: pa.Table
) -> Iterator[tuple[int, int, Nodes]]:
    """Grow a task's branches, yielding the tree index, branch root and extended trunk for each."""
    layout = trunks.layout
    train = table.filter(table["draws"].is_valid())
    slots = layout.slots(train)
    limits = (trunks.forest.max_depth, trunks.forest.min_split_rows)
    slots_by_cell, (finest, *coarser) = slots.T.copy(), build_tiers(
        slots[np.diff(slots).any(axis=1)]
    )
    sample = layout.sampler(train)
    for tree, node in branches.items():
        grown = trunks.trees[tree]
        if trunks.grows_on(tree, node):
            sums = sample(tree)
            cell_ids = np.flatnonzero(
                reaches_node(grown, node, slots) & (sums[0].real > 0)
            )
            sampled_cells = TrainingCells(
                slots_by_cell.take(cell_ids, axis=0), [finest.take(cell_ids), *coarser]
            )
            sums = [take_unchecked(values, cell_ids) for values in sums]
            grown = grow_branch(grown, node, sampled_cells, sums, layout.terms, limits)
        yield tree, node, grown


def _predict_test_cells(
    trunks: _Trunks,
    grid: Sequence[_ForestParams],
    names: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's test cells with its branches' summed predictions per grid configuration."""
    if not (batches := list(batches)):
        return
    branches, table = _unpack_routed_cells(trunks, batches)
    test = (
        table.filter(table["draws"].is_null())
        .select([*trunks.layout.bins])
        .combine_chunks()
    )
    slots = trunks.layout.slots(test)
    sums = np.zeros((len(grid), len(test)))
    running_sums = {
        (params.max_depth, params.min_split_rows): np.zeros(len(test))
        for params in grid
    }
    last_trees = [
        max((tree for tree in branches if tree < params.n_trees), default=-1)
        for params in grid
    ]
    slots_by_cell = slots.T.copy()
    for tree, node, grown in _grow_branches(trunks, branches, table):
        cell_ids = np.flatnonzero(reaches_node(trunks.trees[tree], node, slots))
        for limits, predictions in prices(
            grown, node, slots_by_cell.take(cell_ids, axis=0), running_sums
        ):
            np.add.at(running_sums[limits], cell_ids, predictions)
        for config_sums, params, last_tree in zip(sums, grid, last_trees, strict=True):
            if tree == last_tree:
                config_sums[:] = running_sums[params.max_depth, params.min_split_rows]
    yield from pa.table(
        [*test.columns, *sums], [*test.column_names, *names]
    ).to_batches()


def _iter_node_batches(
    trunks: _Trunks, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        for tree, node, grown in _grow_branches(
            trunks, *_unpack_routed_cells(trunks, batches)
        ):
            if trunks.grows_on(tree, node):
                ids = np.append(
                    node, np.arange(len(trunks.trees[tree].depth), len(grown.depth))
                )
                yield _node_batch(trunks, tree, node, grown, ids)


def _node_batch(
    trunks: _Trunks, tree: int, branch: int, grown: Nodes, ids: np.ndarray
) -> pa.RecordBatch:
    bin_edges = np.concatenate([*trunks.layout.bins.values()])
    metadata = {
        "tree": tree,
        "branch": branch,
        "n_trunk": len(trunks.trees[tree].depth),
    }
    return pa.record_batch(
        {name: values[ids] for name, values in grown._asdict().items()}
        | {"id": ids, "threshold": bin_edges[grown.last[ids]]}
        | {name: np.full(len(ids), value) for name, value in metadata.items()}
    )
