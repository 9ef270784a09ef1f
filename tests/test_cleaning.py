"""Tests for missing value imputation, outlier removal and deduplication."""

import math

import pytest
from gablemark.operators.duplicates import count_duplicates
from gablemark.plans import cleaning
from tests.support import (
    NUMERIC_COLUMNS,
    assert_close_quantile,
    read_pandas_table,
    iter_outlier_removal_steps,
    values,
)


def test_count_duplicates_compares_long_strings_in_full(table):
    prefix = "x" * 5000
    df = table(
        "size int, note string",
        [(1, prefix + "a"), (1, prefix + "b"), (1, prefix + "b")],
    )
    assert tuple(count_duplicates(df, ["size"]).first()) == (3, 1, 2)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_iterative_outlier_removal_matches_pandas_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    homes = read_pandas_table(data_dir, "homes")
    expected = dict.fromkeys(homes.home_id, (None, None))
    remaining, iteration, previous_count = (
        homes.fillna(homes[NUMERIC_COLUMNS].median()),
        0,
        None,
    )
    while len(remaining) != previous_count:
        iteration, previous_count = iteration + 1, len(remaining)
        for column, outliers, inliers in iter_outlier_removal_steps(remaining):
            expected |= dict.fromkeys(outliers.home_id, (iteration, column))
            remaining = inliers
    actual = cleaning.remove_outliers_until_stable(spark, data_dir).collect()
    assert {
        home_id: (iteration, column) for home_id, iteration, column in actual
    } == expected


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approximate_cleaning_has_close_quantiles_and_exact_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    steps = cleaning.approx_clean_homes(spark, data_dir).orderBy("step_no").collect()
    homes = read_pandas_table(data_dir, "homes")
    remaining = homes.fillna({step.column_name: step.fill_value for step in steps})
    assert [step.column_name for step in steps] == NUMERIC_COLUMNS
    for step in steps:
        column = remaining[step.column_name]
        assert_close_quantile(step.fill_value, homes[step.column_name].dropna(), 0.5)
        assert_close_quantile(step.q1, column, 0.25)
        assert_close_quantile(step.q3, column, 0.75)
        remaining = remaining[column.between(step.lower_bound, step.upper_bound)]
        assert (step.rows_in, step.n_removed) == (
            len(column),
            len(column) - len(remaining),
        )
