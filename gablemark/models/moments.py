"""Column means and co-moments: the sufficient statistics for linear regression.

Moments are computed in one aggregation, have a size independent of the row count, and can be
merged. This lets every fold, penalty and feature subset be fitted from a single pass, and lets a
model be updated incrementally from new rows alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gablemark.functions.sql import aliased_exprs


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means and scatter matrix of a set of columns.

    ``scatter[i, j]`` is the sum of products of the mean-centered columns ``i`` and ``j``.
    """

    names: Sequence[str]
    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        if list(self.names) != list(other.names):
            raise ValueError("Only moments of the same columns can be added")
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        weight = other.n_rows / n_rows
        scatter = (
            self.scatter + other.scatter + np.outer(delta, delta) * self.n_rows * weight
        )
        return Moments(self.names, n_rows, self.mean + delta * weight, scatter)

    def select(self, names: Sequence[str]) -> Moments:
        indices = [self.names.index(name) for name in names]
        return Moments(
            names,
            self.n_rows,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    def to_dict(self) -> dict[str, Any]:
        return {
            "names": list(self.names),
            "n_rows": self.n_rows,
            "mean": self.mean.tolist(),
            "scatter": self.scatter.tolist(),
        }

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Moments:
        mean = np.array(data["mean"])
        scatter = np.array(data["scatter"])
        return cls(data["names"], data["n_rows"], mean, scatter)


def total(moments: Iterable[Moments]) -> Moments:
    return reduce(Moments.__add__, moments)


def compute_moments_by_group(
    df: DataFrame, exprs: Mapping[str, str], group_col: Column
) -> dict[Any, Moments]:
    """Compute per-group moments of non-null columns given as ``name: SQL expression``.

    Results are collected to the driver, so ``group_col`` should have low cardinality.
    """
    aliases = [f"x{index}" for index in range(len(exprs))]
    values_df = df.select(group_col, *map(expr, exprs.values())).toDF("part", *aliases)
    covariance_sql = ", ".join(f"covar_pop(x, {alias})" for alias in aliases)
    # Group by matrix row to keep the aggregation narrow enough for whole-stage codegen.
    matrix_rows = (
        values_df.selectExpr(
            "*", f"posexplode(array({', '.join(aliases)})) as (place, x)"
        )
        .groupBy("part", "place")
        .agg(
            *aliased_exprs(
                n_rows="count(*)", mean="avg(x)", covariances=f"array({covariance_sql})"
            )
        )
        .collect()
    )
    moments_by_group = {}
    for key, group_rows in groupby(sorted(matrix_rows), itemgetter("part")):
        _, _, (n_rows, *_), means, covariances = zip(*group_rows, strict=True)
        moments_by_group[key] = Moments(
            list(exprs), n_rows, np.array(means), n_rows * np.array(covariances)
        )
    return moments_by_group
