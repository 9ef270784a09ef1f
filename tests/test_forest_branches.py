"""Tests that branch-wise forest training, used for large datasets, matches reference trees."""

import numpy as np
import pyarrow as pa
import pytest
from gablemark.models.trees import branches, cells
from gablemark.settings import DEFAULTS, Forest
from tests.test_histogram_boosting import sales

DEEP_FOREST = Forest(3, max_depth=30, bins=16)


def predict_reference_tree(bins, prices, test_bins, max_depth, min_rows):
    """Predict test prices with a tree fitted by exhaustive split search on the sampled rows."""
    predictions = np.full(len(test_bins), prices.mean())
    splits = [
        (feature, threshold)
        for feature, col in enumerate(bins.T)
        for threshold in np.unique(col)[:-1]
    ]
    if max_depth and splits and len(prices) >= min_rows and len(test_bins):
        left_masks = [bins[:, feature] <= threshold for feature, threshold in splits]
        gains = np.array(
            [
                mask.var() * (prices[mask].mean() - prices[~mask].mean()) ** 2
                for mask in left_masks
            ]
        )
        feature, threshold = splits[(gains >= gains.max() * (1 - 1e-9)).argmax()]
        for compare in (np.less_equal, np.greater):
            train_mask = compare(bins[:, feature], threshold)
            test_mask = compare(test_bins[:, feature], threshold)
            predictions[test_mask] = predict_reference_tree(
                bins[train_mask],
                prices[train_mask],
                test_bins[test_mask],
                max_depth - 1,
                min_rows,
            )
    return predictions


def bin_and_bootstrap(train_df, forest):
    """Return the bin upper bounds, the binned rows with prices, and per-tree bootstrap counts."""
    packed_df, trunks = branches._prepare_cells_and_trunks(
        train_df, forest, DEFAULTS, is_stored=False
    )
    rows = packed_df.toPandas().explode(["draws", "prices"])
    layout = trunks.layout
    single_row_cells = pa.table(
        {name: [[value] for value in rows[name]] for name in ("draws", "prices")}
    )
    counts = np.array(
        [
            sample[0]
            for sample in layout.samples(single_row_cells, range(forest.n_trees))
        ],
        int,
    )
    return (
        [*layout.bins.values()],
        rows[[*layout.bins, "prices"]].to_numpy(float),
        counts,
    )


def predict_reference_forests(train_df, test_df, grid):
    """Return the actual test prices and reference predictions for each forest in ``grid``.

    Each forest must be a sub-forest of ``DEEP_FOREST``, whose bins and samples it reuses.
    """
    upper_bounds, rows, bootstrap_counts = bin_and_bootstrap(train_df, DEEP_FOREST)
    test_rows = (
        cells.bin_rows(test_df, upper_bounds, DEFAULTS.features)
        .toPandas()
        .to_numpy(float)
    )
    samples = [rows.repeat(counts, axis=0) for counts in bootstrap_counts]

    def predict_forest(forest):
        limits = forest.max_depth, forest.min_split_rows
        tree_samples = samples[: forest.n_trees]
        predictions = [
            predict_reference_tree(s[:, :-1], s[:, -1], test_rows[:, :-1], *limits)
            for s in tree_samples
        ]
        return np.mean(predictions, axis=0)

    return test_rows[:, -1], [*map(predict_forest, grid)]


def test_branch_errors_match_reference_regardless_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(branches, "_ROWS_OF_ONE_TASK", 50)
    monkeypatch.setattr(branches, "_TREES_OF_ONE_TASK", 2)
    train_df = sales(spark, 0, 400).union(sales(spark, 0, 50))
    test_df = sales(spark, 400, 200)
    grid = [
        Forest(*params, 16)
        for params in [(3, 30, 2), (2, 30, 9), (3, 4, 2), (1, 1, 2), (3, 9, 300)]
    ]
    errors = branches.errors(
        train_df.repartition(5), test_df, DEEP_FOREST, grid, DEFAULTS
    )
    prices, predictions = predict_reference_forests(train_df, test_df, grid)
    assert errors == pytest.approx(
        [np.mean((prices - pred) ** 2) for pred in predictions], rel=1e-10
    )


def test_duplicate_rows_are_sampled_independently_for_each_tree(spark):
    duplicates_df = sales(spark, 0, 1).crossJoin(spark.range(5000))
    *_, bootstrap_counts = bin_and_bootstrap(duplicates_df, Forest(40))
    frequencies = np.bincount(bootstrap_counts.ravel())[:4] / bootstrap_counts.size
    assert frequencies == pytest.approx(
        np.array([1, 1, 1 / 2, 1 / 6]) / np.e, abs=0.005
    )
    assert abs(np.corrcoef(bootstrap_counts) - np.eye(40)).max() < 0.07
