"""Tests that a forest trained branch by branch saves, loads and scores like a standard forest."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

from gablemark.models.price_model import PriceModel
from gablemark.models.trees import forest
from gablemark.settings import Forest
from tests.support import get_physical_plan
from tests.test_forest_branches import DEEP_FOREST, predict_reference_forests
from tests.test_histogram_boosting import sales
from tests.test_tree_models import fit_model, collect_predictions


def test_large_input_is_not_rescanned_per_subforest(spark, monkeypatch):
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    constant_price_df = (
        sales(spark, 0, 70_000).drop("price").selectExpr("*", "333333.33d as price")
    )
    model = fit_model(Forest(9, max_depth=1), constant_price_df)
    assert set(model.importances.values()) == {0.0}
    np.testing.assert_allclose(
        collect_predictions(model, constant_price_df.limit(50)).predicted, 333_333.33
    )


def test_reloaded_forest_matches_reference_predictions(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(forest, "_MOST_UNSHUFFLED_ROWS", 0)
    train_df = sales(spark, 0, 400)
    test_df = sales(spark, 400, 200)
    candidate = replace(DEEP_FOREST, min_split_rows=4)
    model = PriceModel.load(
        spark, fit_model(candidate, train_df).save(spark, str(tmp_path))
    )
    _, (expected,) = predict_reference_forests(train_df, test_df, [candidate])
    np.testing.assert_allclose(
        collect_predictions(model, test_df).predicted, expected, rtol=1e-10
    )
    assert "Python" not in get_physical_plan(model.predict(test_df))
    subforests = model.regressor.groves
    rf_models = [
        RandomForestRegressionModel.load(subforest.folder) for subforest in subforests
    ]
    assert [rf.totalNumNodes for rf in rf_models] == [
        subforest.n_nodes for subforest in subforests
    ]
    mean_importances = np.mean(
        [rf.featureImportances.toArray() for rf in rf_models], axis=0
    )
    np.testing.assert_allclose(list(model.importances.values()), mean_importances)
