"""Tests for correlations, histograms, sampling and approximate quantiles."""

import numpy as np
import pandas as pd
import pytest
from gablemark.operators.profiling import column_histograms
from gablemark.operators.ranking import sample_per_group
from gablemark.plans import markets, profiles, valuations
from tests.support import assert_close_quantile, ks_statistic, read_pandas_table, values

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_homes_with_price_per_sqft(data_dir):
    homes = read_pandas_table(data_dir, "homes")
    return homes.assign(
        price_per_sqft=homes.price / homes.square_feet.replace(0, np.nan)
    )


def read_valuation_residuals(data_dir):
    valuation_log = read_pandas_table(data_dir, "valuations").dropna(
        subset=["actual", "predicted"]
    )
    return valuation_log.assign(residual=valuation_log.actual - valuation_log.predicted)


def test_histograms_include_constant_columns_and_skip_all_null_columns(table):
    df = table("flat int, void double", [(4, None)] * 3)
    assert list(map(tuple, column_histograms(df, df.columns, bins=2).collect())) == [
        ("flat", 0, 3.5, 4.0, 0, 4.0, 4.0),
        ("flat", 1, 4.0, 4.5, 3, 4.0, 4.0),
    ]


def test_sample_is_independent_of_row_order(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, null, 'a') as kind")
    input_dfs = df, df.orderBy(df.id.desc()).repartition(5)
    first, second = (
        values(sample_per_group(input_df, ["kind"], "id", 9), "id")
        for input_df in input_dfs
    )
    assert len(set(first)) == 18
    assert sorted(first) == sorted(second)


def test_size_price_sample_is_representative_per_location(spark, data_dir):
    sample = markets.size_price_sample(spark, data_dir).toPandas()
    eligible = read_pandas_table(data_dir, "homes").dropna(
        subset=["location", "square_feet", "price"]
    )
    assert len(sample.merge(eligible).drop_duplicates("home_id")) == len(sample)
    for location, homes in eligible.groupby("location"):
        location_sample = sample[sample.location == location]
        assert list(location_sample.n_eligible) == [len(homes)] * min(500, len(homes))
        for column in ("home_id", "square_feet", "price"):
            assert ks_statistic(location_sample[column], homes[column]) <= 0.13


def test_residual_sample_is_representative_per_model(spark, data_dir):
    sample = valuations.residual_scatter_sample(spark, data_dir).toPandas()
    for model_name, group in read_valuation_residuals(data_dir).groupby("model_name"):
        model_sample = sample[sample.model_name == model_name]
        prices = group[["actual", "predicted"]].to_numpy()
        assert (
            model_sample.merge(group).valuation_id.nunique()
            == len(model_sample)
            == min(500, len(group))
        )
        assert {*model_sample.line_min, *model_sample.line_max} == {
            prices.min(),
            prices.max(),
        }
        for column in ("valuation_id", "actual", "residual"):
            assert ks_statistic(model_sample[column], group[column]) <= 0.13


def test_approx_numeric_summary(spark, data_dir):
    homes = read_homes_with_price_per_sqft(data_dir)
    summary_df = profiles.approx_numeric_summary(spark, data_dir)
    assert len(rows := summary_df.collect()) == 6
    for row in rows:
        column = homes[row.column_name].dropna()
        expected = column.agg(["size", "mean", "std", "min", "max"]).tolist()
        actual = [row.n_values, row.mean, row.std, row.min_value, row.max_value]
        assert actual == pytest.approx(expected)
        for name, fraction in QUARTILES.items():
            assert_close_quantile(row[name], column, fraction)


def test_approx_district_quartiles(spark, data_dir):
    groups = (
        read_homes_with_price_per_sqft(data_dir)
        .dropna(subset="price_per_sqft")
        .groupby("district_id")
    )
    rows = markets.approx_district_quartiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        group = groups.get_group(row.district_id).price_per_sqft
        assert (row.n_rows, row.min_value, row.max_value) == (
            len(group),
            group.min(),
            group.max(),
        )
        for name, fraction in QUARTILES.items():
            assert_close_quantile(row[name], group, fraction)


def test_approx_error_quantiles(spark, data_dir):
    groups = read_valuation_residuals(data_dir).groupby(["model_name", "location"])
    rows = valuations.approx_error_quantiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        abs_errors = groups.get_group((row.model_name, row.location)).residual.abs()
        assert (row.n_rows, row.max_abs_error) == (len(abs_errors), abs_errors.max())
        for name, fraction in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert_close_quantile(row[name], abs_errors, fraction)
