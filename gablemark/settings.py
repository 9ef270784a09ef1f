"""Configuration for input validation, model features and training."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from itertools import product
from pathlib import Path

SEED = 42
LOCATIONS = ("Downtown", "Suburbs", "Rural")

# Prices that differ from the prediction by more than this many dollars go to manual review.
REVIEW_THRESHOLD = 40_000

# Maximum rank error of an approximate quantile, as a fraction of the number of values.
RANK_TOLERANCE = 0.0005

SQL_TYPES = {"int": "bigint", "float": "double", "str": "string"}


@dataclass(frozen=True)
class ColumnRule:
    """A column's expected type, with optional inclusive bounds or allowed values."""

    name: str
    kind: str
    limits: Sequence[float] | None = None
    allowed: Sequence[str] | None = None

    @property
    def is_numeric(self) -> bool:
        return self.kind in ("int", "float")

    @property
    def sql_type(self) -> str:
        """The Spark SQL type name. A ``kind`` other than int, float or str is used as is."""
        return SQL_TYPES.get(self.kind, self.kind)


# Validation rules for the six columns that describe a home.
HOME_COLUMN_RULES = (
    ColumnRule("square_feet", "int", limits=(500, 5000)),
    ColumnRule("bedrooms", "int", limits=(1, 10)),
    ColumnRule("bathrooms", "float", limits=(0.5, 6.0)),
    ColumnRule("age", "float", limits=(0, 200)),
    ColumnRule("location", "str", allowed=LOCATIONS),
    ColumnRule("price", "float", limits=(50_000, 2_000_000)),
)


@dataclass(frozen=True)
class ValidationRules:
    """A table's required columns and the maximum fraction of missing values per column."""

    columns: Sequence[ColumnRule] = HOME_COLUMN_RULES
    max_null_share: float = 0.05

    @property
    def names(self) -> list[str]:
        return [rule.name for rule in self.columns]

    @property
    def numeric_names(self) -> list[str]:
        return [rule.name for rule in self.columns if rule.is_numeric]

    def __getitem__(self, name: str) -> ColumnRule:
        return {rule.name: rule for rule in self.columns}[name]


@dataclass(frozen=True)
class FeatureSpec:
    """A model's base and derived numeric features, and categorical features with their levels."""

    base: Sequence[str] = ("square_feet", "bedrooms", "bathrooms", "age")
    derived: Sequence[str] = (
        "sqft_per_room",
        "total_rooms",
        "bed_bath_ratio",
        "is_new",
    )
    categories: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {"location": LOCATIONS}
    )
    target: str = "price"

    @property
    def numeric(self) -> list[str]:
        return [*self.base, *self.derived]

    @property
    def required(self) -> list[str]:
        """The columns that must be present in every input because they cannot be derived."""
        return [*self.base, *self.categories]

    @property
    def inputs(self) -> list[str]:
        return [*self.numeric, *self.categories]

    @property
    def flags(self) -> dict[str, tuple[str, str]]:
        """One-hot indicators as ``name: (column, level)``, dropping the first sorted level."""
        return {
            f"{column}_{level}": (column, level)
            for column, levels in self.categories.items()
            for level in sorted(levels)[1:]
        }

    @property
    def terms(self) -> list[str]:
        """The regressor's inputs in order: numeric features, then one-hot indicators."""
        return [*self.numeric, *self.flags]


@dataclass(frozen=True)
class Linear:
    """Least squares with an L2 penalty: ``alpha * sum(w ** 2)`` over standardized coefficients."""

    alpha: float = 0.0


@dataclass(frozen=True)
class Forest:
    """A random forest. Nodes with fewer than ``min_split_rows`` sampled rows are not split.

    ``max_depth`` bounds the model size regardless of the training set size. Split candidates come
    from ``bins`` quantile bins of each numeric feature.
    """

    n_trees: int = 200
    max_depth: int = 14
    min_split_rows: int = 2
    bins: int = 96


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with squared loss. ``subsample`` is the fraction of rows per tree."""

    n_trees: int = 200
    learning_rate: float = 0.1
    max_depth: int = 3
    subsample: float = 1.0
    bins: int = 256


Regressor = Linear | Forest | Boosting
REGRESSOR_KINDS = {"linear": Linear, "forest": Forest, "boosting": Boosting}

# Candidates for model selection, simplest first. Ties go to the earlier model.
CANDIDATE_MODELS = {
    "LinearRegression": Linear(),
    "Ridge": Linear(alpha=1.0),
    "RandomForest": Forest(),
    "GradientBoosting": Boosting(),
}

# The maximum tree depth Spark ML supports, used in place of unlimited depth.
MAX_TREE_DEPTH = 30

# Hyperparameter values to grid search for each model type.
PARAM_GRIDS = {
    "linear": {"alpha": (0.1, 1.0, 10.0)},
    "forest": {
        "n_trees": (100, 200),
        "max_depth": (10, 20, MAX_TREE_DEPTH),
        "min_split_rows": (2, 5),
    },
    "boosting": {
        "n_trees": (100, 200),
        "learning_rate": (0.05, 0.1),
        "max_depth": (3, 5),
        "subsample": (0.8, 1.0),
    },
}


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for data splitting and model selection. ``key`` must uniquely identify a row.

    Spark ML runs up to ``parallel_fits`` fits concurrently. ``grids`` holds the hyperparameter
    grid for each model type.
    """

    key: str = "home_id"
    stratify_by: str = "location"
    test_share: float = 0.2
    folds: int = 5
    seed: int = SEED
    parallel_fits: int = 8
    candidates: Mapping[str, Regressor] = field(default_factory=CANDIDATE_MODELS.copy)
    grids: Mapping[str, Mapping[str, Sequence]] = field(
        default_factory=PARAM_GRIDS.copy
    )

    def __post_init__(self):
        for kind in self.grids:
            if not self.grid(kind):
                raise ValueError(f"The {kind} grid has a setting without values")

    def grid(self, kind: str) -> list[Regressor]:
        """Build a regressor config for each hyperparameter combination in the ``kind`` grid."""
        param_grid = self.grids.get(kind, {})
        combinations = (
            dict(zip(param_grid, values, strict=True))
            for values in product(*param_grid.values())
        )
        return [_build_regressor(kind, **options) for options in combinations]


@dataclass(frozen=True)
class Settings:
    """The full configuration for a run, excluding paths."""

    rules: ValidationRules = field(default_factory=ValidationRules)
    features: FeatureSpec = field(default_factory=FeatureSpec)
    training: TrainingSettings = field(default_factory=TrainingSettings)

    @classmethod
    def from_dict(cls, config: Mapping) -> Settings:
        """Build settings from a nested mapping, using defaults for omitted keys."""
        rules = dict(config.get("rules", {}))
        training = dict(config.get("training", {}))
        if "columns" in rules:
            rule_configs = (
                {"name": name, **rule} for name, rule in rules["columns"].items()
            )
            rules["columns"] = [
                _build_from_options(ColumnRule, rule) for rule in rule_configs
            ]
        if "candidates" in training:
            training["candidates"] = {
                name: _build_regressor(**options)
                for name, options in training["candidates"].items()
            }
        training["grids"] = PARAM_GRIDS | training.get("grids", {})
        sections = {
            "rules": _build_from_options(ValidationRules, rules),
            "features": _build_from_options(FeatureSpec, config.get("features", {})),
            "training": _build_from_options(TrainingSettings, training),
        }
        return _build_from_options(cls, {**config, **sections})

    @classmethod
    def load(cls, path: str) -> Settings:
        """Read settings from a local ``.json`` or ``.toml`` file."""
        text = Path(path).read_text(encoding="utf-8")
        return cls.from_dict(
            json.loads(text) if path.endswith(".json") else tomllib.loads(text)
        )


def _build_from_options(kind: type, options: Mapping):
    known = [option.name for option in fields(kind)]
    if unknown := sorted(set(options) - set(known)):
        raise ValueError(
            f"Unknown settings {', '.join(unknown)}; choose from {', '.join(known)}"
        )
    return kind(**options)


def _build_regressor(kind: str | None = None, **options) -> Regressor:
    if kind not in REGRESSOR_KINDS:
        raise ValueError(
            f"Unknown model kind {kind!r}; choose from {', '.join(REGRESSOR_KINDS)}"
        )
    return _build_from_options(REGRESSOR_KINDS[kind], options)


DEFAULTS = Settings()
HOME_RULES = DEFAULTS.rules
HOME_FEATURES = DEFAULTS.features
HOME_COLUMNS = HOME_RULES.names
HOME_NUMERIC_COLUMNS = HOME_RULES.numeric_names
