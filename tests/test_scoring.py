"""Tests for model persistence and for scoring DataFrames, single homes and requests."""

import json
import math
import re
from pathlib import Path

import pandas as pd
import pytest

from gablemark.models.price_model import PriceModel
from gablemark.models.scoring import predict_all, predict_one
from gablemark.plans import scoring
from gablemark.settings import (
    Boosting,
    FeatureSpec,
    Forest,
    Linear,
    Settings,
    TrainingSettings,
)
from gablemark.sources.tables import load_table
from tests import awkward_tables
from tests.support import (
    NUMERIC_COLUMNS,
    TERMS,
    assert_same_rows,
    read_pandas_table,
    ridge,
    predict_ridge,
    read_usable_homes,
    values,
    with_terms,
)

SAMPLE_HOME = {
    "square_feet": 1700,
    "bedrooms": 2,
    "bathrooms": 1.5,
    "age": 31,
    "location": "Suburbs",
}


@pytest.mark.parametrize(
    "regressor", [Linear(1.0), Boosting(5), Forest(3, max_depth=3)]
)
def test_reloaded_model_matches_original_on_edge_cases(
    spark, plain_dir, plain_sales, tmp_path, regressor
):
    settings = Settings(training=TrainingSettings(candidates={"TryOut": regressor}))
    model = PriceModel.fit("TryOut", plain_sales, settings)
    path = model.save(spark, str(tmp_path / "models"))
    assert re.fullmatch(r"try_out_\d{8}_\d{6}", Path(path).name)

    listings_df = load_table(spark, plain_dir, "listings")
    reloaded = PriceModel.load(spark, path)
    prices = values(predict_all(reloaded, listings_df), "predicted_price")
    assert prices == values(predict_all(model, listings_df), "predicted_price")
    assert reloaded.importances == model.importances
    n_scorable = len(with_terms(read_pandas_table(plain_dir, "listings")))
    assert (
        sum(price is not None and math.isfinite(price) for price in prices)
        == n_scorable
    )


def test_load_from_directory_returns_latest_model(spark, ridge_model, tmp_path):
    for name in ("Zulu", "Alpha"):
        PriceModel(name, ridge_model.regressor).save(spark, str(tmp_path))
    assert PriceModel.load(spark, str(tmp_path)).name == "Alpha"


def test_missing_model_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Model not found: .*nowhere"):
        PriceModel.load(spark, str(tmp_path / "nowhere"))


def test_model_supports_custom_feature_spec(table):
    rents_df = table(
        "area int, floor string, rent double",
        [
            (area, floor, 9.0 * area + 50 * (floor == "top"))
            for area in (30, 80)
            for floor in ("low", "top")
        ],
    )
    spec = FeatureSpec(["area"], [], {"floor": ["low", "top"]}, "rent")
    model = PriceModel.fit("LinearRegression", rents_df, Settings(features=spec))
    assert values(model.predict(rents_df), "predicted") == pytest.approx(
        values(rents_df, "rent")
    )


def test_predict_one_matches_reference_ridge(spark, plain_dir, ridge_model):
    expected = predict_ridge(
        ridge(read_usable_homes(plain_dir), 1), with_terms(pd.DataFrame([SAMPLE_HOME]))
    )
    assert predict_one(spark, ridge_model, SAMPLE_HOME) == pytest.approx(expected[0])


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"age": None, "bedrooms": None}, "lacks required columns: age, bedrooms"),
        ({"location": "Lakeside"}, "unknown:location"),
    ],
)
def test_predict_one_raises_descriptive_error_on_invalid_input(
    spark, ridge_model, change, complaint
):
    with pytest.raises(ValueError, match=complaint):
        predict_one(spark, ridge_model, SAMPLE_HOME | change)


def reference_response(payload, model):
    try:
        home = json.loads(payload or "", parse_constant=int, parse_int=float)
    except ValueError:
        home = None
    if not isinstance(home, dict):
        return "malformed", [], None
    if missing := sorted(key for key in SAMPLE_HOME if home.get(key) is None):
        return "missing", missing, None
    if any(not isinstance(home[key], float) for key in NUMERIC_COLUMNS[:4]):
        return "invalid", [], None
    terms = with_terms(pd.DataFrame([home | {"location": str(home["location"])}]))
    if terms.empty:
        return "invalid", [], None
    price = model.intercept + sum(
        terms[term][0] * model[f"w_{term.lower()}"] for term in TERMS
    )
    return "ok", [], float(price)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_price_responses_match_strict_reference_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    model = (
        read_pandas_table(data_dir, "saved_models")
        .sort_values(["saved_at", "model_id"])
        .iloc[-1]
    )
    requests = (
        read_pandas_table(data_dir, "price_requests").drop_duplicates().itertuples()
    )
    expected = [
        (row.request_id, *reference_response(row.payload, model)) for row in requests
    ]
    assert_same_rows(scoring.score_price_requests(spark, data_dir).collect(), expected)


def test_scoring_without_saved_model_returns_no_rows(spark, tmp_path):
    tables = {"saved_models": [], "listings": awkward_tables.listings(10)}
    data_dir = awkward_tables.write_tables(tmp_path, **tables)
    assert scoring.score_with_latest_model(spark, data_dir).isEmpty()
