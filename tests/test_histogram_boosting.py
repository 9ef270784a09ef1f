"""Tests that histogram boosting, which aggregates many cells as arrays, matches Spark ML."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Row

from gablemark.models.design import filter_trainable_rows
from gablemark.models.trees import boosted, histograms, points
from gablemark.plans import discover_queries
from gablemark.settings import CANDIDATE_MODELS, DEFAULTS, Boosting
from gablemark.sources.workspace import get_checkpoint_dir
from tests.support import get_physical_plan
from tests.test_tree_models import fit_model, collect_predictions


def sales(spark, start_id, n_sales):
    """Generate synthetic sales that rarely share a cell (a combination of feature bins)."""
    homes_df = spark.range(start_id, start_id + n_sales, 1, 4).selectExpr(
        "id as home_id",
        "700 + pmod(xxhash64(id, 1), 3000) as square_feet",
        "2 + pmod(xxhash64(id, 2), 4) as bedrooms",
        "1 + pmod(xxhash64(id, 3), 8) / 4 as bathrooms",
        "pmod(xxhash64(id, 4), 80000000) / 1e6 as age",
        "elt(1 + int(pmod(xxhash64(id, 5), 3)), 'Downtown', 'Suburbs', 'Rural') as location",
    )
    price_expr = (
        "9e4 + if(location = 'Rural', 110, 150) * square_feet + 9e3 * bathrooms - 900 * age"
        " + pmod(xxhash64(home_id, 6), 50000) as price"
    )
    return filter_trainable_rows(homes_df.selectExpr("*", price_expr))


def force_histogram_boosting(monkeypatch):
    monkeypatch.setattr(boosted, "_MOST_UNPOOLED_ROWS", 0)
    monkeypatch.setattr(boosted, "_MOST_UNPACKED_CELLS", 0)
    monkeypatch.setattr(boosted, "_PACKED_CELLS_OF_ONE_TASK", 200)
    monkeypatch.setattr(GBTRegressor, "fit", None)


def test_uses_histogram_boosting_for_many_cells(spark, monkeypatch):
    monkeypatch.setattr(GBTRegressor, "fit", None)
    sales_df = sales(spark, 0, 300_000)
    model = fit_model(Boosting(2), sales_df)
    assert max(model.importances, key=model.importances.get) == "square_feet"
    assert "Python" not in get_physical_plan(model.predict(sales_df))


@pytest.mark.parametrize(
    "boosting",
    [Boosting(12), Boosting(2, 0.3, 2, bins=1024), Boosting(2, 0.3, 0, bins=4)],
)
def test_histogram_boosting_matches_spark_ml_trees(spark, monkeypatch, boosting):
    monkeypatch.setattr(boosted, "_MOST_UNPOOLED_ROWS", 0)
    train_data = boosted.prepare_boosting_dataset(
        sales(spark, 0, 3000), DEFAULTS, boosting.bins
    )
    expected = boosted.train_gbt(train_data, boosting, 42)
    force_histogram_boosting(monkeypatch)
    actual = boosted.train_gbt(train_data, boosting, 42)
    test_df = points.with_feature_vector(sales(spark, 3000, 3000), DEFAULTS.features)
    predictions = (
        model.transform(test_df).select(points.PREDICTION).collect()
        for model in (actual, expected)
    )
    np.testing.assert_allclose(*predictions, rtol=1e-10)
    assert actual.treeWeights == expected.treeWeights
    assert actual.totalNumNodes == expected.totalNumNodes
    np.testing.assert_allclose(
        *(model.featureImportances.toArray() for model in (actual, expected))
    )


def test_packed_cells_with_constant_price_produce_no_splits(plain_sales, monkeypatch):
    force_histogram_boosting(monkeypatch)
    constant_price_df = plain_sales.drop("price").selectExpr("*", "333333.33d as price")
    model = fit_model(Boosting(2), constant_price_df)
    assert set(model.importances.values()) == {0.0}
    np.testing.assert_allclose(
        collect_predictions(model, constant_price_df).predicted, 333_333.33
    )


@pytest.fixture
def assert_same_when_packed(spark, plain_dir, monkeypatch):
    """Return a check that a query's result on packed cells matches Spark ML on individual rows."""
    for candidates in (CANDIDATE_MODELS, DEFAULTS.training.candidates):
        monkeypatch.setitem(candidates, "GradientBoosting", Boosting(3, 0.3, 2, bins=4))

    def assert_results_match(name):
        query = discover_queries()[name]
        expected = query(spark, plain_dir).toPandas()
        force_histogram_boosting(monkeypatch)
        actual = query(spark, plain_dir).toPandas()
        sorted_results = (
            pdf.sort_values(list(pdf), ignore_index=True) for pdf in (actual, expected)
        )
        pd.testing.assert_frame_equal(*sorted_results, rtol=1e-9)
        assert len(actual)

    return assert_results_match


def test_aggregates_cells_in_small_blocks_without_sum_of_squares():
    # These synthetic cells all fall into the same bin.
    n_cells = 100_000
    batch = pa.record_batch(
        {"bin": [1] * n_cells, "rows": [2] * n_cells, "price": [3.0] * n_cells}
    )
    packed_rows = pa.Table.from_batches(
        histograms._pack_blocks(np.uint8, [batch])
    ).to_pylist()
    blocks = [histograms._unpack_block(np.uint8, Row(**row)) for row in packed_rows]
    assert max(len(row_counts) for _, row_counts, _ in blocks) < n_cells / 2
    sums = sum(histograms._compute_histograms([2], {}, [1], block) for block in blocks)
    assert sums.tolist() == [[[0, 0], [2 * n_cells, 6 * n_cells]]]


def test_every_node_has_sum_of_squared_residuals(spark, table):
    get_checkpoint_dir(spark)
    cells_df = table(
        "bin int, rows long, price double", [(0, 1, 2.0), (1, 3, 6.0), (2, 2, 20.0)]
    )
    first_tree, second_tree = histograms.boost(cells_df, [3], [1.0, 0.5], 1)
    assert [stats.tolist() for stats in first_tree.sums.values()] == [
        [6, 60, 912],
        [4, 20, 112],
        [2, 40, 800],
    ]
    assert [stats.tolist() for stats in second_tree.sums.values()] == [
        [6, 0, 12],
        [1, -3, 9],
        [5, 3, 3],
    ]
