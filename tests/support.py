"""Assertion helpers and single-machine reference implementations of the model inputs."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

HOME_COLUMNS = ["square_feet", "bedrooms", "bathrooms", "age", "location", "price"]
NUMERIC_COLUMNS = [name for name in HOME_COLUMNS if name != "location"]
HOME_SCHEMA = (
    "square_feet bigint, bedrooms bigint, bathrooms double, age double, location string, "
    "price double"
)
TERMS = [
    *NUMERIC_COLUMNS[:4],
    *("sqft_per_room", "total_rooms", "bed_bath_ratio", "is_new"),
    *("location_Rural", "location_Suburbs"),
]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        round(value, 3) for value in row if isinstance(value, float) and value == value
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in type and value, ignoring row order and float rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(left, right, strict=True)
        ), f"{left} != {right}"


def assert_matches_sql(result_df, sql, data_dir):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"create view {path.stem} as select * from '{path}'")
        expected = conn.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def values(df, column):
    return [row[column] for row in df.collect()]


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_pandas_table(data_dir, table_name):
    """Read a Parquet table into pandas, replacing infinite values with NaN."""
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def with_terms(homes):
    """Return the scorable homes with all ten model features."""
    homes = homes.assign(
        total_rooms=homes.bedrooms + homes.bathrooms,
        sqft_per_room=homes.square_feet / (homes.bedrooms + homes.bathrooms),
        bed_bath_ratio=homes.bedrooms / homes.bathrooms,
        is_new=(homes.age <= 10) * 1.0,
        location_Rural=(homes.location == "Rural") * 1.0,
        location_Suburbs=(homes.location == "Suburbs") * 1.0,
    )
    has_known_location = homes.location.isin(["Downtown", "Suburbs", "Rural"])
    return homes[has_known_location & np.isfinite(homes[TERMS]).all(axis=1)]


def read_usable_homes(data_dir):
    return (
        with_terms(read_pandas_table(data_dir, "homes"))
        .dropna(subset="price")
        .sort_values("home_id")
    )


def iter_outlier_removal_steps(homes):
    """Remove IQR outliers column by column, yielding (column, removed rows, remaining rows)."""
    for column in NUMERIC_COLUMNS:
        q1, q3 = homes[column].quantile([0.25, 0.75])
        in_bounds = homes[column].between(q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
        removed = homes[~in_bounds]
        homes = homes[in_bounds]
        yield column, removed, homes


def read_processed_homes(data_dir):
    homes = read_pandas_table(data_dir, "homes")
    *_, (_, _, cleaned) = iter_outlier_removal_steps(
        homes.fillna(homes[NUMERIC_COLUMNS].median())
    )
    return with_terms(cleaned)


def predict_least_squares(train, test, features=TERMS):
    """Fit ordinary least squares on ``train`` and return predictions for ``test``."""
    weights = np.linalg.lstsq(train[features].assign(one=1.0), train.price)[0]
    return test[features].assign(one=1.0) @ weights


def ridge(train, alpha):
    """Fit ridge regression directly on the training rows.

    Return a table of ``coefficient``, ``center`` and ``scale``, indexed by model term.
    """
    params = pd.DataFrame({"center": 0.0, "scale": 1.0}, index=[*TERMS, "intercept"])
    params.loc[TERMS[:8], "center"] = train[TERMS[:8]].mean()
    params.loc[TERMS[:8], "scale"] = (
        train[TERMS[:8]].std(ddof=0).where(lambda s: s > 1e-9, 1.0)
    )
    design = (train[TERMS].assign(intercept=1.0) - params.center) / params.scale
    penalty = math.sqrt(alpha) * np.eye(10, 11)
    solution = np.linalg.lstsq(
        np.vstack([design, penalty]), np.append(train.price, np.zeros(10))
    )
    return params.assign(coefficient=solution[0])


def predict_ridge(params, homes):
    return (
        (homes[TERMS].assign(intercept=1.0) - params.center) / params.scale
    ) @ params.coefficient


def fold_errors(homes, predict):
    """Return the MSE of ``predict(train, test)`` on each of five contiguous folds."""
    errors = []
    for fold_index in np.array_split(homes.index.to_numpy(), 5):
        held_out = homes.loc[fold_index]
        errors.append(
            ((held_out.price - predict(homes.drop(fold_index), held_out)) ** 2).mean()
        )
    return np.array(errors)


def rmse(actual, predicted):
    return math.sqrt(((actual - predicted) ** 2).mean())


def assert_stratified_split(strata, is_test):
    assert is_test.sum() == math.ceil(len(strata) / 5)
    per_stratum = is_test.groupby(strata, dropna=False).agg(["sum", "size"])
    assert ((per_stratum["sum"] - per_stratum["size"] / 5).abs() < 1).all()


def ks_statistic(sample, population):
    """Return the Kolmogorov-Smirnov statistic: the largest gap between the empirical CDFs."""
    sample, population = np.sort(sample.dropna()), np.sort(population.dropna())
    cdfs = (
        values.searchsorted(population) / len(values) for values in (sample, population)
    )
    return np.abs(np.subtract(*cdfs)).max()


def assert_close_quantile(estimate, values, quantile):
    tolerance = 0.001 + 2 / len(values)
    low, high = np.quantile(
        values, np.clip([quantile - tolerance, quantile + tolerance], 0, 1)
    )
    assert low <= estimate <= high
