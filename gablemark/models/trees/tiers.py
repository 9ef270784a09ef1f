"""Build per-slot histograms of a task's cells without scanning every cell for each feature.

Cells that differ only in features already aggregated form one group for the remaining features.
Groups are merged recursively, so most features are aggregated over only a few groups. If few cells
share values, there is a single tier.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Thresholds on mean group size, feature count and group capacity for another tier to be worthwhile.
_LEAST_GROUP_SIZE = 4
_LEAST_TERMS = 3
_LEAST_GROUPS = 2**8


class Tier(NamedTuple):
    """One aggregation level: its members' slots for its features, and their next-tier group IDs."""

    slots: np.ndarray
    group: np.ndarray | None

    def take(self, indices: np.ndarray) -> Tier:
        group = None if self.group is None else take_unchecked(self.group, indices)
        return Tier(take_unchecked(self.slots, indices), group)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[..., indices]`` faster by assuming that the indices are in bounds."""
    return values.take(indices, axis=-1, mode="wrap")


def build_tiers(slots: np.ndarray, n_subsets: int = 2) -> list[Tier]:
    """Build tiers from per-feature slots, for ``split_tiers`` with up to ``n_subsets`` subsets."""
    # Each group needs one sum per subset, so more subsets allow fewer groups.
    max_groups = slots.shape[1] / max(_LEAST_GROUP_SIZE, n_subsets / _LEAST_GROUP_SIZE)
    # Hashes only determine the feature order. The grouping itself is exact.
    hashes = slots * np.random.default_rng(0).integers(2**62, size=(len(slots), 1))
    n_bins = [np.count_nonzero(np.bincount(feature_slots)) for feature_slots in slots]
    selected, remaining = [], [*range(len(slots))]
    while len(remaining) > _LEAST_TERMS and max_groups >= _LEAST_GROUPS:
        cell_hashes = hashes[remaining].sum(axis=0)
        n_groups_without = {
            feature: 1
            + np.count_nonzero(np.diff(np.sort(cell_hashes - hashes[feature])))
            for feature in remaining
        }
        selected.append(
            min(
                remaining,
                key=lambda feature: n_groups_without[feature] / n_bins[feature],
            )
        )
        remaining.remove(selected[-1])
        if n_groups_without[selected[-1]] <= max_groups:
            order = np.lexsort(slots[remaining])
            group = np.empty(slots.shape[1], np.intp)
            sorted_slots = take_unchecked(slots[remaining], order)
            is_group_start = np.append(True, np.diff(sorted_slots).any(axis=0))
            group[order] = is_group_start.cumsum() - 1
            coarser_tiers = build_tiers(
                sorted_slots.compress(is_group_start, axis=1), n_subsets
            )
            return [Tier(slots[selected].astype(np.intp), group), *coarser_tiers]
    return [Tier(slots.astype(np.intp), None)]


def split_tiers(
    tiers: Sequence[Tier],
    sums: Sequence[np.ndarray],
    subset_ids: np.ndarray,
    n_subsets: int,
    n_slots: int,
) -> tuple[list[Tier], list[np.ndarray]]:
    """Return tiers with separate slots and groups per subset, and histograms over those slots.

    The first array in ``sums`` is complex, so row counts and label sums accumulate in one pass.
    """
    histograms = [np.zeros(n_subsets * n_slots, stat.dtype) for stat in sums]
    tier, new_tiers = tiers[0], []
    while True:
        slots = tier.slots + subset_ids * n_slots
        for feature_slots in slots:
            add(histograms, feature_slots, sums)
        if tier.group is None:
            return [*new_tiers, Tier(slots, None)], histograms
        next_tier = tiers[len(new_tiers) + 1]
        n_groups = next_tier.slots.shape[1]
        group = tier.group + subset_ids * n_groups
        add(
            group_sums := [np.zeros(n_subsets * n_groups, stat.dtype) for stat in sums],
            group,
            sums,
        )
        nonempty_idx, index_map = filled(group_sums[0])
        new_tiers.append(Tier(slots, take_unchecked(index_map, group)))
        subset_ids, sums = nonempty_idx // n_groups, [
            take_unchecked(stat, nonempty_idx) for stat in group_sums
        ]
        tier = next_tier.take(nonempty_idx - subset_ids * n_groups)


def filled(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of non-empty complex sums, and a map from those to compacted indices."""
    nonempty_idx = np.flatnonzero(sums.real > 0)
    index_map = np.empty(len(sums), np.intp)
    index_map[nonempty_idx] = np.arange(len(nonempty_idx))
    return nonempty_idx, index_map


def add(
    totals: Sequence[np.ndarray], indices: np.ndarray, increments: Sequence[np.ndarray]
) -> None:
    """Scatter-add each array of increments into its matching totals at ``indices``, in place."""
    for total, increment in zip(totals, increments, strict=True):
        np.add.at(total, indices, increment)
