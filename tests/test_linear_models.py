"""Tests that linear models fitted from moments match a direct fit on the rows."""

import random
from datetime import datetime

import numpy as np
import pytest

from gablemark.models.linear import fit_linear
from gablemark.plans import markets, scoring, streams
from tests import awkward_tables
from tests.support import (
    fold_errors,
    read_pandas_table,
    ridge,
    predict_ridge,
    read_usable_homes,
    with_terms,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(actual, expected):
    np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-4)


def test_incremental_refit_matches_full_fit(spark, awkward_dir):
    homes = read_usable_homes(awkward_dir)
    actual = streams.stream_refit_ridge(spark, awkward_dir).toPandas().set_index("term")
    expected = ridge(homes, 1.0).coefficient
    assert_close(actual.coefficient[expected.index], expected)
    assert set(actual.n_rows) == {len(homes)}


def test_streaming_scores_match_ridge_predictions(spark, awkward_dir):
    listings = with_terms(read_pandas_table(awkward_dir, "listings")).sort_values(
        "revision_id"
    )
    actual = (
        streams.stream_score_listings(spark, awkward_dir)
        .orderBy("revision_id")
        .toPandas()
    )
    assert list(actual.revision_id) == list(listings.revision_id)
    assert_close(
        actual.predicted_price,
        predict_ridge(ridge(read_usable_homes(awkward_dir), 1), listings),
    )


def test_value_factors_sum_to_predicted_price(spark, awkward_dir):
    homes = read_usable_homes(awkward_dir)
    fit = ridge(homes, 1.0)
    actual = scoring.listing_value_factors(spark, awkward_dir).toPandas()
    actual = actual.merge(
        with_terms(read_pandas_table(awkward_dir, "listings")).drop_duplicates()
    )
    assert len(actual) > 100
    assert actual.listing_id.is_unique
    assert not actual.withdrawn.any()
    assert_close(actual.typical_price, homes.price.mean())
    assert_close(actual.predicted_price, predict_ridge(fit, actual))
    assert_close(
        actual.filter(regex="_value|typical").sum(axis=1), actual.predicted_price
    )
    mean_size_listings = with_terms(actual.assign(square_feet=homes.square_feet.mean()))
    assert_close(
        actual.size_value,
        actual.predicted_price - predict_ridge(fit, mean_size_listings),
    )


def write_listing_variants(data_dir, overrides):
    """Write baseline sales, saved models and one active listing per override of the same home."""
    home = {
        **awkward_tables.listings()[0],
        **awkward_tables.plain_home(random.Random(0)),
    }
    listings = [
        {**home, "revision_id": i, "listing_id": i, "withdrawn": False, **override}
        for i, override in enumerate(overrides)
    ]
    sales = awkward_tables.homes(600, awkward_tables.plain_home)
    models = awkward_tables.saved_models()
    return awkward_tables.write_tables(
        data_dir, homes=sales, listings=listings, saved_models=models
    )


def test_changing_size_age_or_location_affects_only_that_factor(spark, tmp_path):
    overrides = [{}, {"square_feet": 3999}, {"age": 0.0}, {"location": "Downtown"}]
    result_df = scoring.listing_value_factors(
        spark, write_listing_variants(tmp_path, overrides)
    )
    factors = result_df.orderBy("listing_id").toPandas().filter(regex="_value")
    changed_factors = [
        list(row.index[row])
        for _, row in ((factors - factors.iloc[0]).abs() > 1e-4).iterrows()
    ]
    assert changed_factors == [[], ["size_value"], ["age_value"], ["location_value"]]


def test_price_verdicts_exclude_invalid_listings(spark, tmp_path):
    overrides = [
        {"price": 50_000.0},
        {"price": 2e6},
        {"price": 0.0},
        {"square_feet": -900},
    ]
    result_df = scoring.asking_price_verdicts(
        spark, write_listing_variants(tmp_path, overrides)
    )
    assert dict(result_df.select("listing_id", "verdict").collect()) == {
        0: "low",
        1: "high",
    }


def test_price_index_tracks_prices_and_controls_for_housing_mix(spark, tmp_path):
    def make_sale(home, month, factor=1.0):
        return {
            **home,
            "sold_at": datetime(2024, month, 9),
            "price": factor * home["price"],
        }

    rng = random.Random(5)
    homes = [awkward_tables.plain_home(rng) for _ in range(3000)]
    sales = [make_sale(home, 1 if home["square_feet"] < 1500 else 2) for home in homes]
    sales += [make_sale(home, 3, factor=1.5) for home in homes]
    result_df = markets.monthly_price_index(
        spark, awkward_tables.write_tables(tmp_path, homes=sales)
    )
    monthly = result_df.orderBy("location", "month_start").toPandas()
    assert (
        monthly.mean_price[1::3].values > 1.5 * monthly.mean_price[::3].values
    ).all()
    assert list(monthly.price_index) == pytest.approx([0.8, 0.8, 1.2] * 3, rel=0.005)


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_fit_linear_raises_on_overflow(plain_sales):
    overflow_df = plain_sales.withColumn("price", plain_sales.price * 1e200)
    with pytest.raises(ValueError, match="too large to be squared"):
        fit_linear(overflow_df)


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_refit_ridge,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
