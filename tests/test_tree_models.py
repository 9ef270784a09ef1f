"""Tests for tree ensembles against reference implementations and a least-squares holdout baseline."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit
from gablemark.models.price_model import PriceModel
from gablemark.models.trees import forest
from gablemark.settings import Boosting, Forest, Settings, TrainingSettings
from tests.support import (
    TERMS,
    fold_errors,
    get_physical_plan,
    rmse,
    with_terms,
)

SMALL_MODELS = [
    Boosting(8, 0.5, subsample=0.8),
    Forest(30, max_depth=6, min_split_rows=9),
]
WEAKEST_BOOSTING = {"learning_rate": [0.05], "max_depth": [3], "subsample": [0.8]}


def fit_model(candidate, train_df):
    return PriceModel.fit(
        "Trees",
        train_df,
        Settings(training=TrainingSettings(candidates={"Trees": candidate})),
    )


def collect_predictions(model, df):
    return model.predict(df).orderBy("home_id").toPandas()


def predict_reference_tree(features, target, depth):
    """Fit a regression tree by exhaustive split search and return each row's leaf mean."""
    split_masks = [
        feature <= threshold
        for feature in features
        for threshold in np.unique(feature)[:-1]
    ]
    predictions = np.full(len(target), target.mean())
    if depth and split_masks:
        left_mask = min(
            split_masks,
            key=lambda mask: sum(target[m].var() * m.sum() for m in (mask, ~mask)),
        )
        for child_mask in (left_mask, ~left_mask):
            predictions[child_mask] = predict_reference_tree(
                features[:, child_mask], target[child_mask], depth - 1
            )
    return predictions


@pytest.mark.parametrize("depth", [1, 3])
def test_boosting_matches_reference_with_no_shrinkage_on_first_tree(plain_sales, depth):
    sales_df = plain_sales.where("home_id % 3 = 0")
    scored = with_terms(
        collect_predictions(fit_model(Boosting(6, 0.3, depth), sales_df), sales_df)
    )
    expected = np.zeros(len(scored))
    for learning_rate in [1, *[0.3] * 5]:
        expected += learning_rate * predict_reference_tree(
            scored[TERMS].values.T, scored.price.values - expected, depth
        )
    np.testing.assert_allclose(scored.predicted, expected)


def test_each_tree_uses_independent_row_level_bootstrap_sample(plain_sales):
    identical_homes_df = (
        plain_sales.limit(1)
        .drop("home_id")
        .withColumn("home_id", expr("explode(sequence(1, 400))"))
    )
    regressor = fit_model(
        Forest(60), identical_homes_df.withColumn("price", col("home_id") * 1.0)
    ).regressor
    nodes_df = forest.node_table(plain_sales.sparkSession, *regressor.groves)
    means = nodes_df.select("nodeData.prediction").toPandas().prediction
    assert means.nunique() == 60
    assert means.std() == pytest.approx(np.arange(400).std() / 400**0.5, rel=0.3)


@pytest.mark.parametrize("candidate", SMALL_MODELS)
def test_model_ignores_row_order_round_trips_and_scores_in_jvm(
    spark, plain_sales, tmp_path, candidate
):
    baseline = fit_model(candidate, plain_sales)
    path = fit_model(candidate, plain_sales.repartition(7)).save(spark, str(tmp_path))
    reloaded = PriceModel.load(spark, path)
    assert collect_predictions(baseline, plain_sales).equals(
        collect_predictions(reloaded, plain_sales)
    )
    assert max(reloaded.importances, key=reloaded.importances.get) == "square_feet"
    assert "Python" not in get_physical_plan(reloaded.predict(plain_sales))


def test_forest_exceeding_heap_scores_in_stages_with_same_predictions(
    plain_sales, monkeypatch
):
    model = fit_model(Forest(60, max_depth=3), plain_sales)
    expected = collect_predictions(model, plain_sales)
    monkeypatch.setattr(forest, "heap_bytes", lambda spark: 0)
    assert "staged" in get_physical_plan(model.predict(plain_sales))
    assert collect_predictions(model, plain_sales).equals(expected)


@pytest.mark.parametrize("candidate", [Boosting(3), Forest(3, max_depth=3)])
def test_constant_target_produces_no_splits(plain_sales, candidate):
    constant_price_df = plain_sales.withColumn("price", lit(333_333.33))
    model = fit_model(candidate, constant_price_df)
    assert set(model.importances.values()) == {0.0}
    np.testing.assert_allclose(
        collect_predictions(model, constant_price_df).predicted, 333_333.33
    )
