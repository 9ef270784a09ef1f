"""Least-squares and ridge regression solved from aggregated moments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from gablemark.functions.sql import literal, quoted, with_sql_columns
from gablemark.models.design import NotEnoughRows, term_exprs
from gablemark.models.moments import Moments, compute_moments_by_group, total
from gablemark.settings import HOME_FEATURES, FeatureSpec

# Relative thresholds below which a standard deviation or eigenvalue is treated as rounding error.
_CONSTANT_TOLERANCE = 1e-7
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True, eq=False)
class LinearFit:
    """A fitted linear model. Coefficients apply to ``(value - center) / scale``."""

    spec: FeatureSpec
    terms: Sequence[str]
    intercept: float
    coefficients: np.ndarray
    centers: np.ndarray
    scales: np.ndarray

    @classmethod
    def from_weights(
        cls, spec: FeatureSpec, intercept: float, weights: Sequence[float]
    ) -> LinearFit:
        """Build a model from weights that apply to the unscaled terms."""
        n_terms = len(spec.terms)
        weights = np.array(weights, dtype=float)
        return cls(
            spec, spec.terms, intercept, weights, np.zeros(n_terms), np.ones(n_terms)
        )

    def mse(self, moments: Moments) -> float:
        """Return the mean squared error on the rows summarized by ``moments``."""
        moments = moments.select([*self.terms, self.spec.target])
        weights = self.coefficients / self.scales
        bias = (
            moments.mean[-1]
            - self.intercept
            - (moments.mean[:-1] - self.centers) @ weights
        )
        residual_weights = np.append(-weights, 1.0)
        return float(
            max(residual_weights @ moments.scatter @ residual_weights, 0.0)
            / moments.n_rows
            + bias**2
        )

    def table(self) -> list[tuple[str, float, float, float]]:
        """Return ``(term, coefficient, center, scale)`` for each term, then for the intercept."""
        columns = (
            self.coefficients.tolist(),
            self.centers.tolist(),
            self.scales.tolist(),
        )
        return [
            *zip(self.terms, *columns, strict=True),
            ("intercept", self.intercept, 0.0, 1.0),
        ]

    @property
    def formula(self) -> str:
        """The prediction as a SQL expression, so that scoring stays in whole-stage codegen."""
        exprs = term_exprs(self.spec)
        summands = [literal(self.intercept)]
        for term, coefficient, center, scale in self.table()[:-1]:
            centered_expr = (
                f"({exprs[term]} - {literal(center)})" if center else exprs[term]
            )
            summands.append(f"{centered_expr} * {literal(coefficient / scale)}")
        return " + ".join(summands)

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        return with_sql_columns(df, {output: self.formula})

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Return the model as a JSON-serializable dict for ``load``. No files are written."""
        return {
            "coefficient_center_scale": {term: params for term, *params in self.table()}
        }

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        spec: FeatureSpec,
        data: Mapping[str, Any],
    ) -> LinearFit:
        params_by_term = dict(data["coefficient_center_scale"])
        intercept, _, _ = params_by_term.pop("intercept")
        return cls(
            spec,
            list(params_by_term),
            intercept,
            *np.array(list(params_by_term.values())).T,
        )


def compute_fold_moments(
    df: DataFrame,
    fold_col: Column,
    spec: FeatureSpec = HOME_FEATURES,
    extra_terms: Mapping[str, str] | None = None,
) -> dict[int, Moments]:
    """Compute the moments of the terms and target for each fold of usable rows, in fold order."""
    exprs = {
        **term_exprs(spec),
        **(extra_terms or {}),
        spec.target: quoted(spec.target),
    }
    return dict(sorted(compute_moments_by_group(df, exprs, fold_col).items()))


def compute_total_moments(df: DataFrame, spec: FeatureSpec = HOME_FEATURES) -> Moments:
    """Compute the moments of all usable rows. Raises ``NotEnoughRows`` if there are none."""
    if moments_by_fold := compute_fold_moments(df, lit(1), spec):
        return moments_by_fold[1]
    raise NotEnoughRows("There are no usable rows to fit a linear model on")


def solve_least_squares(
    moments: Moments,
    spec: FeatureSpec = HOME_FEATURES,
    alpha: float = 0.0,
    terms: Sequence[str] | None = None,
) -> LinearFit:
    """Minimize the sum of squared errors plus ``alpha`` times the sum of squared coefficients.

    Numeric terms are standardized by their population standard deviation. Flags are not
    standardized, and the intercept is not penalized. If terms are collinear (e.g. total rooms
    with bedrooms and bathrooms), the minimum-norm solution is returned.
    """
    terms = terms or spec.terms
    moments = moments.select([*terms, spec.target])
    if not np.isfinite(moments.scatter).all():
        raise ValueError(
            "Some values are too large to be squared; remove outliers before fitting"
        )
    means = moments.mean[:-1]
    scatter = moments.scatter[:-1, :-1]
    stddevs = np.sqrt(np.diag(scatter).clip(0) / moments.n_rows)
    has_variance = stddevs > _CONSTANT_TOLERANCE * np.abs(means)
    is_flag = np.isin(terms, list(spec.flags))
    centers = np.where(is_flag, 0.0, means)
    scales = np.where(has_variance & ~is_flag, stddevs, 1.0)

    scale_factors = has_variance / scales
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter * np.outer(scale_factors, scale_factors)
    )
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE * eigenvalues.max()
    eigenvalues = eigenvalues[is_nonzero]
    eigenvectors = eigenvectors[:, is_nonzero]
    projected_xty = eigenvectors.T @ (moments.scatter[:-1, -1] * scale_factors)
    coefficients = eigenvectors @ (projected_xty / (eigenvalues + alpha))
    intercept = moments.mean[-1] - (means - centers) / scales @ coefficients
    return LinearFit(spec, terms, float(intercept), coefficients, centers, scales)


def fit_linear(
    df: DataFrame, spec: FeatureSpec = HOME_FEATURES, alpha: float = 0.0
) -> LinearFit:
    """Fit least squares, or ridge if ``alpha`` is positive, on usable rows."""
    return solve_least_squares(compute_total_moments(df, spec), spec, alpha)


def cross_validate_linear(
    moments_by_fold: Mapping[int, Moments],
    spec: FeatureSpec = HOME_FEATURES,
    alpha: float = 0.0,
    terms: Sequence[str] | None = None,
) -> list[float]:
    """Return each fold's validation MSE, fitting the model and its scaling on the other folds."""
    return [
        solve_least_squares(
            total(m for k, m in moments_by_fold.items() if k != fold),
            spec,
            alpha,
            terms,
        ).mse(held_out)
        for fold, held_out in moments_by_fold.items()
    ]
