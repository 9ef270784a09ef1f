"""Tests for tiered aggregation in deep forests.

Tiers should reduce work when homes share most feature values, without changing the trees.
"""

import numpy as np
import pytest
from pyspark.sql.functions import col

from gablemark.models.trees import branches, nodes
from gablemark.settings import DEFAULTS, Forest
from tests.test_forest_branches import (
    DEEP_FOREST,
    predict_reference_forests,
    predict_reference_tree,
)
from tests.test_histogram_boosting import sales

N_BINS = [40, 3, 2, 40, 4, 2]
TERMS = np.arange(len(N_BINS)).repeat(N_BINS)


def random_slots(n_cells, seed):
    bins = np.random.default_rng(seed).integers(N_BINS, size=(n_cells, len(N_BINS)))
    return (bins + np.cumsum(N_BINS) - N_BINS).astype(np.uint8)


def grow_tree(slots, counts, prices, limits=(30, 2)):
    root = nodes.leaves(0, np.array([[counts.sum()], [counts @ prices]]))
    cells = nodes.TrainingCells(slots, branches.build_tiers(slots.T))
    return nodes.grow_branch(
        root, 0, cells, [counts * (1 + 1j * prices)], TERMS, limits
    )


def test_cells_are_shuffled_in_batches(spark):
    packed_df, trunks = branches._prepare_cells_and_trunks(
        sales(spark, 0, 5000), Forest(4), DEFAULTS, is_stored=False
    )
    assert (
        branches._partition_by_branch(packed_df, trunks).count()
        < packed_df.count() / 100
    )


def test_tiers_compute_all_histograms_with_under_half_the_additions():
    slots = random_slots(20_000, 0).T
    rng = np.random.default_rng(1)
    node_ids = rng.integers(3, size=20_000)
    sums = 1 + 1j * rng.random(20_000)
    tiers, (actual,) = branches.split_tiers(
        branches.build_tiers(slots, 3), [sums], node_ids, 3, len(TERMS)
    )
    expected = np.zeros((3, len(TERMS)), complex)
    for feature_slots in slots:
        np.add.at(expected, (node_ids, feature_slots), sums)
    np.testing.assert_allclose(actual, expected.ravel(), rtol=1e-12)
    assert sum(np.size(array) for tier in tiers for array in tier) < slots.size / 2


@pytest.mark.parametrize("n_cells", [1, 2, 3, 50, 6000])
@pytest.mark.parametrize("limits", [(30, 2), (30, 5), (6, 2), (1, 2)])
def test_branch_matches_reference_with_limits_at_training_or_prediction(
    n_cells, limits
):
    slots = random_slots(n_cells, 2)
    test_slots = random_slots(40, 3)
    rng = np.random.default_rng(4)
    counts = rng.integers(1, 4, n_cells)
    prices = rng.normal(slots[:, 0] - 20.0, 9)
    expected = predict_reference_tree(
        slots.repeat(counts, axis=0), prices.repeat(counts), test_slots, *limits
    )
    for train_limits, predict_limits in [(limits, (30, 2)), ((30, 2), limits)]:
        actual = dict(
            nodes.prices(
                grow_tree(slots, counts, prices, train_limits),
                0,
                test_slots,
                [predict_limits],
            )
        )
        np.testing.assert_allclose(actual[predict_limits], expected, rtol=1e-10)


def test_split_tie_breaking_is_independent_of_other_nodes():
    sums = 1 + 1j * (4e5 + np.random.default_rng(5).normal(0, 0.1, (500, 2)))
    tied_histograms = np.hstack([sums, sums[:, ::-1]])
    individual_splits = [
        nodes.find_best_splits(np.array([4]), hist.copy(), 2)[1][0]
        for hist in tied_histograms
    ]
    _, batched_splits, _ = nodes.find_best_splits(
        np.full(500, 4), tied_histograms.ravel(), 2
    )
    assert (batched_splits % 4).tolist() == individual_splits


def test_errors_match_reference_with_skewed_cells(spark):
    skewed_df = sales(spark, 0, 2).crossJoin(spark.range(300))
    skewed_df = skewed_df.withColumn("price", col("price") + col("id") / 7).drop("id")
    train_df = sales(spark, 0, 12_000).union(skewed_df)
    test_df = sales(spark, 11_970, 60)
    grid = [Forest(*params, 16) for params in [(3, 30, 2), (2, 30, 5), (3, 10, 5)]]
    errors = branches.errors(train_df, test_df, DEEP_FOREST, grid, DEFAULTS)
    prices, predictions = predict_reference_forests(train_df, test_df, grid)
    assert errors == pytest.approx(
        [np.mean((prices - pred) ** 2) for pred in predictions], rel=1e-10
    )
