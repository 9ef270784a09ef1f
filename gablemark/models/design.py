"""Model input preparation: feature derivation, row filtering, scaling and encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sized
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gablemark.functions.logic import matching_names
from gablemark.functions.numeric import finite_sql, is_finite, is_finite_sql
from gablemark.functions.sql import is_in_sql, literal, quoted, with_sql_columns
from gablemark.operators.features import SOURCE_COLUMNS, add_features
from gablemark.settings import HOME_FEATURES, FeatureSpec


class NotEnoughRows(ValueError):
    """Raised when there are too few usable rows to fit or cross-validate a model."""


def require_folds(non_empty_folds: Sized, n_folds: int) -> None:
    """Raise ``NotEnoughRows`` if fewer than ``n_folds`` folds contain rows."""
    if len(non_empty_folds) < n_folds:
        raise NotEnoughRows(f"The usable rows cannot fill {n_folds} folds")


def with_model_inputs(df: DataFrame, spec: FeatureSpec = HOME_FEATURES) -> DataFrame:
    """Add derived features if any are missing. Raise ``ValueError`` on missing required columns."""
    needs_features = not set(spec.derived) <= set(df.columns)
    _require_columns(df, [*spec.required, *(SOURCE_COLUMNS if needs_features else ())])
    if needs_features:
        df = add_features(df)
        _require_columns(df, spec.inputs)
    return df


def _require_columns(df: DataFrame, columns: list[str]) -> None:
    if missing := sorted(set(columns) - set(df.columns)):
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")


def _scorable_conditions(spec: FeatureSpec) -> dict[str, str]:
    """Return the SQL predicates a scorable row must satisfy, keyed by rejection reason."""
    conditions = {f"missing:{name}": is_finite_sql(name) for name in spec.numeric}
    for name, levels in spec.categories.items():
        conditions[f"unknown:{name}"] = is_in_sql(name, levels)
    return conditions


def is_scorable(spec: FeatureSpec = HOME_FEATURES) -> Column:
    """Return true if all numeric features are finite and categories known, else false or null."""
    return expr(" and ".join(_scorable_conditions(spec).values()))


def filter_scorable_rows(df: DataFrame, spec: FeatureSpec = HOME_FEATURES) -> DataFrame:
    """Return the rows that a model can score, with their features."""
    return with_model_inputs(df, spec).filter(is_scorable(spec))


def filter_unscorable_rows(
    df: DataFrame, spec: FeatureSpec = HOME_FEATURES
) -> DataFrame:
    """Return unscorable rows with their original columns and rejection ``reasons``."""
    failure_conditions = {
        reason: f"({condition}) is not true"
        for reason, condition in _scorable_conditions(spec).items()
    }
    rejected = with_model_inputs(df, spec).filter(~is_scorable(spec).eqNullSafe(True))
    input_cols = (quoted(name) for name in df.columns if name != "reasons")
    return rejected.select(
        *input_cols, matching_names(failure_conditions).alias("reasons")
    )


def filter_trainable_rows(
    df: DataFrame, spec: FeatureSpec = HOME_FEATURES
) -> DataFrame:
    """Return the rows usable for training: scorable rows with a finite target."""
    return filter_scorable_rows(df, spec).filter(is_finite(spec.target))


def term_exprs(spec: FeatureSpec = HOME_FEATURES) -> dict[str, str]:
    """Return SQL for each unscaled term: numeric features as doubles, then 0/1 indicators."""
    exprs = {name: f"double({quoted(name)})" for name in spec.numeric}
    for indicator, (name, level) in spec.flags.items():
        exprs[indicator] = f"int({quoted(name)} = {literal(level)})"
    return exprs


@dataclass(frozen=True)
class FeatureEncoder:
    """Standardizes numeric features and encodes categorical features as 0/1 indicators.

    ``StandardScaler`` uses the sample standard deviation and rejects nulls. This encoder preserves
    nulls, encodes constant features as 0, and encodes features with no training values as null.
    """

    spec: FeatureSpec
    centers: Mapping[str, float | None]
    scales: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec = HOME_FEATURES) -> FeatureEncoder:
        """Fit each numeric feature's mean and population standard deviation on finite values."""
        finite_values = df.selectExpr(
            *(f"{finite_sql(n)} as {quoted(n)}" for n in spec.numeric)
        )
        stats = finite_values.selectExpr(
            *(
                f"if(min({x}) < max({x}), array(avg({x}), stddev_pop({x})), array(min({x}), 1))"
                for x in map(quoted, spec.numeric)
            )
        ).first()
        feature_stats = list(zip(spec.numeric, stats, strict=True))
        centers = {name: center for name, (center, _) in feature_stats}
        return cls(spec, centers, {name: scale for name, (_, scale) in feature_stats})

    @property
    def formulas(self) -> dict[str, str]:
        """SQL for the encoded columns in term order: ``z_<feature>``, then the indicators."""
        terms = term_exprs(self.spec)
        scaled = {
            f"z_{name}": f"({finite_sql(name)} - {literal(center)}) / {literal(self.scales[name])}"
            for name, center in self.centers.items()
        }
        return scaled | {
            indicator.lower(): terms[indicator] for indicator in self.spec.flags
        }

    def transform(self, df: DataFrame) -> DataFrame:
        return with_sql_columns(df, self.formulas)
