"""Tests for derived features, binning and encoding."""

import math

import pytest
from pyspark.ml import Pipeline

from gablemark.functions.bands import AGE_CATEGORIES, SIZE_CATEGORIES, Bands
from gablemark.models.design import (
    FeatureEncoder,
    filter_unscorable_rows,
    with_model_inputs,
)
from gablemark.operators.features import add_features, feature_stage
from tests.support import HOME_COLUMNS, HOME_SCHEMA, values

SAMPLE_HOME = (1200, 3, 1.0, 8.0, "Rural", 180_000.0)


def test_add_features_derives_all_features(table):
    homes_df = table(HOME_SCHEMA, [SAMPLE_HOME])
    assert add_features(homes_df).drop(*HOME_COLUMNS).first().asDict() == {
        "price_per_sqft": 150.0,
        "sqft_per_room": 300.0,
        "total_rooms": 4.0,
        "bed_bath_ratio": 3.0,
        "is_new": 1,
        "size_category": "Small",
        "age_category": "New",
    }
    assert homes_df.columns == HOME_COLUMNS


def test_price_column_is_optional(table):
    assert (
        "price_per_sqft"
        not in add_features(table(HOME_SCHEMA, []).drop("price")).columns
    )


def test_is_new_requires_finite_age_of_at_most_ten_years(table):
    ages = [10.0, 10.5, None, math.nan, -math.inf]
    homes_df = table(HOME_SCHEMA, [(1200, 3, 1.0, age, "Rural", None) for age in ages])
    assert values(add_features(homes_df), "is_new") == [1, 0, 0, 0, 0]


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (
            SIZE_CATEGORIES,
            {-1: None, 0: "Small", 1499: "Small", 1500: "Medium", 2500: "Large"},
        ),
        (
            SIZE_CATEGORIES,
            {3500: "XL", 4999: "XL", 5000: None, None: None, math.nan: None},
        ),
        (
            AGE_CATEGORIES,
            {0: None, 0.5: "New", 10: "New", 10.5: "Recent", 50: "VeryOld", 51: None},
        ),
    ],
)
def test_band_edges(table, bands, expected):
    labelled_df = table("x double", zip(expected)).select(
        bands.label("x").alias("label")
    )
    assert values(labelled_df, "label") == list(expected.values())


@pytest.mark.parametrize("edges", [(0, 1), (0, 2, 2)])
def test_rejects_invalid_band_edges(edges):
    with pytest.raises(ValueError, match="edge"):
        Bands(edges, ("low", "high"))


def test_spark_ml_feature_stage_matches_add_features(table):
    homes_df = table(HOME_SCHEMA, [SAMPLE_HOME]).drop("price")
    transformed_df = (
        Pipeline(stages=[feature_stage()]).fit(homes_df).transform(homes_df)
    )
    assert transformed_df.collect() == add_features(homes_df).collect()


def test_reuses_stored_features_unless_one_is_missing(table):
    stored_df = add_features(table(HOME_SCHEMA, [SAMPLE_HOME])).replace(
        4.0, 99.0, "total_rooms"
    )
    assert with_model_inputs(stored_df).first().total_rooms == 99
    assert with_model_inputs(stored_df.drop("is_new")).first().total_rooms == 4


def test_unscorable_rows_include_reasons(table):
    homes_df = table(
        HOME_SCHEMA, [SAMPLE_HOME, (1200, 3, 0.0, math.nan, "rural", None)]
    )
    reasons = ["missing:age", "missing:bed_bath_ratio", "unknown:location"]
    assert values(filter_unscorable_rows(homes_df), "reasons") == [reasons]


def test_encoder_scales_by_population_stddev_and_drops_first_category(table):
    homes_df = add_features(
        table(HOME_SCHEMA, [SAMPLE_HOME, (2000, 3, 1.0, 8.0, "Downtown", None)])
    )
    encoded_df = FeatureEncoder.fit(homes_df).transform(homes_df)
    actual_df = encoded_df.select(
        "z_square_feet", "z_age", "location_rural", "location_suburbs"
    )
    assert list(map(tuple, actual_df.collect())) == [(-1, 0, 1, 0), (1, 0, 0, 0)]
