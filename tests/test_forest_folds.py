"""Tests that model comparison on a large table does not materialize a forest for each fold."""

import pytest
from pyspark.ml.regression import RandomForestRegressor

from gablemark.models.selection import Holdout, compare_models
from gablemark.settings import Forest, Settings, TrainingSettings
from tests.test_histogram_boosting import sales


def test_materializes_forest_only_for_full_training_set(spark, monkeypatch):
    row_counts = []
    original_fit = RandomForestRegressor.fit

    def counting_fit(estimator, df):
        row_counts.append(df.count())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", counting_fit)
    settings = Settings(
        training=TrainingSettings(folds=2, candidates={"Trees": Forest(2, max_depth=6)})
    )
    _, (metrics,) = compare_models(
        Holdout.draw(sales(spark, 0, 25_000), settings), settings
    )
    assert row_counts == [20_000, 20_000]
    assert metrics.cv_rmse_mean == pytest.approx(metrics.test_rmse, rel=0.05)
