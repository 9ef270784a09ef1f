"""Tests that small boosted models compiled to SQL expressions match Spark ML predictions."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from gablemark.models.trees import formulas
from gablemark.settings import Boosting
from tests.support import get_physical_plan
from tests.test_histogram_boosting import sales
from tests.test_tree_models import fit_model


@pytest.mark.parametrize("boosting", [Boosting(8, 0.5), Boosting(1, max_depth=0)])
def test_compiled_expression_matches_spark_ml_predictions(spark, monkeypatch, boosting):
    regressor = fit_model(boosting, sales(spark, 0, 1000)).regressor
    homes_df = sales(spark, 500, 3000).withColumn(
        "age", expr("if(home_id % 9 > 0, age, null)")
    )
    actual_df = regressor.predict(homes_df, "predicted")
    assert "UDF" not in get_physical_plan(actual_df)
    monkeypatch.setattr(formulas, "MAX_NODES", 0)
    expected_df = replace(regressor).predict(homes_df, "predicted")
    assert "UDF" in get_physical_plan(expected_df)
    assert actual_df.columns == expected_df.columns
    np.testing.assert_allclose(
        *(df.toPandas().predicted for df in (actual_df, expected_df)), rtol=1e-12
    )
