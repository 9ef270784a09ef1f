"""Tests for market metrics and error analysis using small, hand-calculated examples."""

import math
from datetime import datetime

from gablemark.functions.bands import AGE_BANDS
from gablemark.operators import errors, market, profiling
from gablemark.operators.listings import get_top_discounts
from tests.support import assert_same_rows

SALES_SCHEMA = "location string, square_feet bigint, price double"
PREDICTIONS_SCHEMA = "location string, actual double, predicted double"


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(table):
    # Q1 is 20 and Q3 is 40, so the 1.5 * IQR fences are -10 and 70.
    prices = [-11, 10, 20, 25, 30, 35, 40, 70, 71]
    sales_df = table(
        SALES_SCHEMA,
        [("A", 10, price) for price in prices] + [("A", 0, 30), ("B", 2, 5)],
    )
    price_stats_df = profiling.box_statistics(
        sales_df.filter("square_feet > 0"), ["location"], "price"
    )
    assert_same_rows(
        price_stats_df.collect(),
        [
            ("A", 9, 20.0, 30.0, 40.0, 10.0, 70.0, 1, 1),
            ("B", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 0, 0),
        ],
    )
    per_sqft_stats_df = profiling.box_statistics(
        market.get_sales_with_price_per_sqft(sales_df), ["location"], "price_per_sqft"
    )
    assert per_sqft_stats_df.filter("location = 'A'").first() == (
        "A",
        9,
        2,
        3,
        4,
        1,
        7,
        1,
        1,
    )


def test_age_bands_include_only_upper_bound(table):
    rows = [
        (0, 999),
        (0.5, 100),
        (10, 200),
        (10.5, 400),
        (20, None),
        (50, 700),
        (51, 999),
    ]
    means_df = profiling.mean_by_band(
        table("age double, price double", rows), "age", AGE_BANDS, "price"
    )
    assert_same_rows(
        means_df.collect(),
        [("0-10", 2, 150.0), ("11-20", 1, 400.0), ("41-50", 1, 700.0)],
    )


def test_premium_compares_price_per_sqft_to_cheapest_location(table):
    rows = [
        ("Dear", 10, 1400),
        ("Dear", 10, 1600),
        ("Cheap", 30, 3000),
        ("Cheap", 0, 1),
    ]
    assert_same_rows(
        market.segment_premiums(table(SALES_SCHEMA, rows), "location").collect(),
        [("Dear", 2, 1500.0, 150.0, 50.0), ("Cheap", 1, 3000.0, 100.0, 0.0)],
    )


def test_bias_is_positive_when_model_underpredicts(table):
    rows = [
        ("A", 100, 70),
        ("A", 100, 110),
        ("B", 100, 105),
        ("B", None, 1),
        ("B", 1, math.nan),
    ]
    result_df = errors.compute_bias(
        errors.with_errors(table(PREDICTIONS_SCHEMA, rows)), ["location"]
    )
    assert_same_rows(result_df.collect(), [("A", 2, 10.0), ("B", 1, -5.0)])


def test_errors_by_price_band(table):
    prices = [
        (100_000, 90_000),
        (250_000, 300_000),
        (300_000, 290_000),
        (900_001, 1),
        (0, 1),
    ]
    errors_df = errors.with_errors(
        table(PREDICTIONS_SCHEMA, [("A", *pair) for pair in prices])
    )
    assert_same_rows(
        errors.errors_by_band(errors_df, []).collect(),
        [
            ("<$250K", 2, 30_000.0, 50_000.0, 15.0),
            ("$250-400K", 1, 10_000.0, 10_000.0, 3.3),
        ],
    )


def test_only_errors_above_threshold_are_flagged_for_review(table):
    rows = [
        ("on", 140_000, 100_000),
        ("low", 140_001, 100_000),
        ("high", 59_999, 100_000),
    ]
    result_df = errors.filter_for_review(
        errors.with_errors(table(PREDICTIONS_SCHEMA, rows))
    )
    directions = dict(result_df.select("location", "direction").collect())
    assert directions == {"low": "under_predicted", "high": "over_predicted"}


def test_top_discounts_rank_by_amount_then_listing_id(table):
    rows = [
        (1, "A", 90, 100),
        (2, "A", 970, 1000),
        (3, "A", 40, 50),
        (4, "B", 5, 5),
        (5, "B", 1, 2),
    ]
    scored_df = table(
        "listing_id bigint, location string, price double, predicted_price double", rows
    )
    result_df = get_top_discounts(scored_df, "location", k=2).select(
        "listing_id", "discount", "rank_no"
    )
    assert_same_rows(result_df.collect(), [(2, 30.0, 1), (1, 10.0, 2), (5, 1.0, 1)])


def test_bias_adjustment_uses_only_prior_months(table):
    rows = [("A", 110, 1), ("A", 130, 1), ("A", 50, 2), ("A", 100, 4), ("B", 900, 2)]
    dated_rows = [
        (location, actual, 100, datetime(2024, month, 5))
        for location, actual, month in rows
    ]
    errors_df = errors.with_errors(
        table(f"{PREDICTIONS_SCHEMA}, at timestamp_ntz", dated_rows)
    )
    result_df = errors.adjust_by_past_bias(errors_df, ["location"], "at")
    expected = [
        (110, 0, 100),
        (130, 0, 100),
        (50, 2, 120),
        (100, 3, 100 - 10 / 3),
        (900, 0, 100),
    ]
    assert_same_rows(
        result_df.select("actual", "n_history", "adjusted_price").collect(),
        [
            (float(actual), n_history, float(adjusted))
            for actual, n_history, adjusted in expected
        ],
    )
