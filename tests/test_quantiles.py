"""Tests that exact quantiles match NumPy regardless of the value distribution."""

import numpy as np
import pytest

from gablemark.operators.column_quantiles import column_quantiles
from gablemark.operators.quantiles import group_quantiles

FRACTIONS = {
    "least": 0.0,
    "p05": 0.05,
    "q1": 0.25,
    "median": 0.5,
    "p99": 0.99,
    "most": 1.0,
}

_rng = np.random.default_rng(7)
SAMPLES = {
    "single": [3.5],
    "constant": [2.0] * 50,
    "both_signs": _rng.normal(0, 1e4, 400),
    "one_hot_value": [*_rng.normal(5, 1, 200), *[5.0] * 100],
    "tight": 1e9 + _rng.random(400) * 1e-3,
    "tiny": _rng.random(200) * 1e-200,
    "vast": np.exp(_rng.uniform(-600, 600, 300)) * _rng.choice([-1, 1], 300),
    "zeros": [-0.0, 0.0, 0.0, -0.0, 1e-300],
}
EXPECTED = {
    name: np.quantile(sample, list(FRACTIONS.values()))
    for name, sample in SAMPLES.items()
}


@pytest.fixture
def samples(table):
    rows = [(name, float(x)) for name, sample in SAMPLES.items() for x in sample]
    return table("name string, x double", [*rows, ("single", None), ("void", None)])


def test_column_quantiles(samples):
    expressions = {name: f"if(name = '{name}', x, null)" for name in [*SAMPLES, "void"]}
    actual = column_quantiles(samples, expressions, list(FRACTIONS.values()))
    assert actual.pop("void") == [None] * len(FRACTIONS)
    for name, quantiles in actual.items():
        np.testing.assert_allclose(quantiles, EXPECTED[name], rtol=1e-14)


def test_group_quantiles(samples, monkeypatch):
    monkeypatch.setattr("gablemark.operators.quantiles.SORTABLE_ROWS", 180)
    actual = group_quantiles(samples, ["name"], "x", FRACTIONS).frame.collect()
    assert {row.name: row.n_values for row in actual} == {
        k: len(v) for k, v in SAMPLES.items()
    }
    for name, _, *quantiles in actual:
        np.testing.assert_allclose(quantiles, EXPECTED[name], rtol=1e-14)


@pytest.mark.parametrize("n_nulls", [1, 4, 30])
def test_column_quantiles_can_impute_nulls_with_median(table, n_nulls):
    non_null_values = [1.0, 2.0, 4.0, 8.0, 16.0, 32.0]
    df = table("x double", zip(non_null_values + [None] * n_nulls))
    actual = column_quantiles(
        df, {"x": "x"}, [0.1, 0.25, 0.75, 1], nulls_as_median=True
    )
    assert actual["x"] == pytest.approx(
        np.quantile(non_null_values + [6.0] * n_nulls, [0.1, 0.25, 0.75, 1])
    )
