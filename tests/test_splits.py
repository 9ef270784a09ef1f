"""Tests for train/test splits and cross-validation folds."""

import math

import pytest
from gablemark.plans import features
from tests.support import (
    HOME_COLUMNS,
    assert_stratified_split,
    ks_statistic,
    read_pandas_table,
    values,
)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_stratified_split_is_exact_and_unbiased(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    homes = read_pandas_table(data_dir, "homes")
    split = homes.merge(features.stratified_split(spark, data_dir).toPandas())
    is_test = split.split == "test"
    assert len(split) == len(homes)
    assert_stratified_split(split.location, is_test)
    for column in ("home_id", "price"):
        assert ks_statistic(split[column][is_test], split[column]) <= 3 / math.sqrt(
            is_test.sum()
        )


def test_stable_split_has_expected_proportions(spark, medium_dir):
    split = features.stable_holdout_split(spark, medium_dir).toPandas()
    assert ((split.split == "test") == split.fold.isna()).all()
    distinct_homes = (
        read_pandas_table(medium_dir, "homes")
        .merge(split)
        .drop_duplicates(HOME_COLUMNS)
    )
    for _, homes in [(None, distinct_homes), *distinct_homes.groupby("location")]:
        fold_counts = homes.fold.fillna(0).value_counts()
        n_rows = len(homes)
        for fold, fraction in enumerate([0.2, *[0.16] * 5]):
            assert (
                abs(fold_counts[fold] - fraction * n_rows) <= 2 * math.sqrt(n_rows) + 1
            )
