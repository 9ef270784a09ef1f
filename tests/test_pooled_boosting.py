"""Tests that boosting pools large inputs into binned cells and matches a row-level fit."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor

from gablemark.models.design import filter_trainable_rows
from gablemark.models.trees import boosted
from gablemark.plans import discover_queries
from gablemark.settings import CANDIDATE_MODELS, DEFAULTS, Boosting
from tests.test_tree_models import fit_model, collect_predictions

N_SALES = 100_000
COARSE_BOOSTING = Boosting(3, bins=4)


@pytest.fixture(scope="module")
def many_sales(spark):
    """Generate synthetic sales with no duplicates."""
    homes_df = spark.range(0, N_SALES, 1, 4).selectExpr(
        "id as home_id",
        "700 + pmod(xxhash64(id, 1), 3000) as square_feet",
        "2 + pmod(xxhash64(id, 2), 4) as bedrooms",
        "1 + pmod(xxhash64(id, 3), 8) / 4 as bathrooms",
        "pmod(xxhash64(id, 4), 80000000) / 1e6 as age",
        "elt(1 + int(pmod(xxhash64(id, 5), 3)), 'Downtown', 'Suburbs', 'Rural') as location",
    )
    price_expr = "9e4 + 150 * square_feet - 900 * age + pmod(xxhash64(home_id, 6), 50000) as price"
    return filter_trainable_rows(homes_df.selectExpr("*", price_expr))


@pytest.fixture
def points_learned(monkeypatch):
    """Record the training row count of each fit; every level of every tree scans these rows."""
    row_counts, original_fit = [], GBTRegressor.fit

    def counting_fit(estimator, train_df):
        row_counts.append(train_df.count())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GBTRegressor, "fit", counting_fit)
    return row_counts


def test_large_input_is_pooled_before_training(many_sales, points_learned):
    model = fit_model(COARSE_BOOSTING, many_sales)
    assert max(points_learned) < N_SALES / 20
    assert max(model.importances, key=model.importances.get) == "square_feet"


@pytest.mark.parametrize("bins", [4, 256])
def test_pooling_preserves_predictions_and_importances(plain_sales, monkeypatch, bins):
    candidate = Boosting(6, 0.3, 2, bins=bins)
    train_df = plain_sales.where("home_id % 5 > 0")
    unpooled_model = fit_model(candidate, train_df)
    monkeypatch.setattr(boosted, "_MOST_UNPOOLED_ROWS", 0)
    pooled_model = fit_model(candidate, train_df.repartition(3))
    actual, expected = (
        collect_predictions(model, plain_sales).predicted
        for model in (pooled_model, unpooled_model)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-10)
    assert pooled_model.importances == pytest.approx(unpooled_model.importances)


def test_pooled_constant_target_produces_no_splits(many_sales):
    constant_price_df = many_sales.drop("price").selectExpr("*", "333333.33d as price")
    assert set(fit_model(COARSE_BOOSTING, constant_price_df).importances.values()) == {
        0.0
    }


@pytest.fixture
def points_pooled(spark, plain_dir, points_learned, monkeypatch):
    """Return a helper that asserts a query's pooled and unpooled results match.

    The helper returns the ratio of pooled to unpooled training rows for each fit.
    """
    for candidates in (CANDIDATE_MODELS, DEFAULTS.training.candidates):
        monkeypatch.setitem(candidates, "GradientBoosting", Boosting(3, 0.3, 2, bins=4))

    def compare_results(query_name):
        query = discover_queries()[query_name]
        expected = query(spark, plain_dir).toPandas()
        monkeypatch.setattr(boosted, "_MOST_UNPOOLED_ROWS", 0)
        actual = query(spark, plain_dir).toPandas()
        sorted_results = (
            pdf.sort_values(list(pdf), ignore_index=True) for pdf in (actual, expected)
        )
        pd.testing.assert_frame_equal(*sorted_results, rtol=1e-9)
        assert len(actual)
        n_rows, n_cells = np.sort(np.reshape(points_learned, (2, -1)))
        return n_cells / n_rows

    return compare_results
