"""A fitted price model with its preprocessing and persistence."""

from __future__ import annotations

import json
import logging
import re
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gablemark.functions.logic import evaluate_once
from gablemark.models.design import is_scorable, with_model_inputs
from gablemark.models.linear import LinearFit, fit_linear
from gablemark.models.trees.boosted import BoostedFit, fit_boosted
from gablemark.models.trees.forest import ForestFit, fit_forest
from gablemark.session import create_small_dataframe
from gablemark.settings import DEFAULTS, FeatureSpec, Forest, Linear, Settings
from gablemark.sources import storage
from gablemark.sources.workspace import TIMESTAMP_FORMAT

log = logging.getLogger(__name__)

_SAVED_NAME_PATTERN = re.compile(r"(?P<name>[^_].*)_(?P<stamp>\d{8}_\d{6})")
_FIT_CLASSES = {
    fit_cls.__name__: fit_cls for fit_cls in (LinearFit, ForestFit, BoostedFit)
}


@dataclass(frozen=True)
class PriceModel:
    """A pipeline of feature derivation, encoding and regression that scores raw rows.

    ``held_out`` contains the keys of the test rows that were excluded from training.
    """

    name: str
    regressor: LinearFit | ForestFit | BoostedFit
    held_out: DataFrame | None = None

    @classmethod
    def fit(cls, name: str, df: DataFrame, settings: Settings = DEFAULTS) -> PriceModel:
        """Fit the named candidate model on usable rows."""
        spec = settings.features
        candidate = settings.training.candidates[name]
        if isinstance(candidate, Linear):
            return cls(name, fit_linear(df, spec, candidate.alpha))
        fit_trees = fit_forest if isinstance(candidate, Forest) else fit_boosted
        return cls(name, fit_trees(df, candidate, settings))

    @property
    def spec(self) -> FeatureSpec:
        return self.regressor.spec

    @property
    def importances(self) -> dict[str, float]:
        """Each term's share of the squared error reduction from splits; empty for linear models."""
        return (
            {}
            if isinstance(self.regressor, LinearFit)
            else dict(self.regressor.importances)
        )

    def predict(self, df: DataFrame, output: str = "predicted") -> DataFrame:
        """Add features and a prediction to every row. Unscorable rows get a null prediction."""
        predictions_df = self.regressor.predict(
            with_model_inputs(df, self.spec).drop(output), output
        )
        masked_prediction = when(is_scorable(self.spec), col(output))
        return predictions_df.withColumn(output, evaluate_once(masked_prediction))

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """Return the terms ranked by descending importance; empty for linear models."""
        ranked = sorted(self.importances.items(), key=lambda item: (-item[1], item[0]))
        rows = [(*item, rank) for rank, item in enumerate(ranked, 1)]
        return create_small_dataframe(
            spark, rows, "feature string, importance double, rank_no int"
        )

    def save(self, spark: SparkSession, model_dir: str) -> str:
        """Save the model to ``model_dir/name_YYYYmmdd_HHMMSS`` and return that path.

        The timestamp is in UTC and is advanced if necessary so the newest model always sorts last.
        """
        saved_at = datetime.now(UTC)
        for timestamp, _ in _list_saved_models(spark, model_dir)[-1:]:
            last_saved_at = datetime.strptime(timestamp, TIMESTAMP_FORMAT).replace(
                tzinfo=UTC
            )
            saved_at = max(saved_at, last_saved_at + timedelta(seconds=1))
        path = f"{model_dir}/{_folder_name(self.name)}_{saved_at:{TIMESTAMP_FORMAT}}"
        with storage.committed_folder(spark, path) as staging_dir:
            model_card = {
                "name": self.name,
                "features": asdict(self.spec),
                "kind": type(self.regressor).__name__,
                "fit": self.regressor.save(spark, staging_dir),
            }
            storage.write_text(
                spark, f"{staging_dir}/card.json", json.dumps(model_card, indent=2)
            )
            if self.held_out is not None:
                self.held_out.write.parquet(f"{staging_dir}/held_out")
        log.info("Saved %s as %s", self.name, path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        """Load a saved model, or the latest one if ``path`` is a directory of saved models."""
        if not storage.exists(spark, f"{path}/card.json"):
            saved_models = _list_saved_models(spark, path)
            if not saved_models:
                raise FileNotFoundError(f"Model not found: {path}")
            path = f"{path}/{saved_models[-1][1]}"
        model_card = json.loads(storage.read_text(spark, f"{path}/card.json"))
        fit = _FIT_CLASSES[model_card["kind"]].load(
            spark, path, FeatureSpec(**model_card["features"]), model_card["fit"]
        )
        held_out_path = f"{path}/held_out"
        held_out = (
            spark.read.parquet(held_out_path)
            if storage.exists(spark, held_out_path)
            else None
        )
        return cls(model_card["name"], fit, held_out)


def _folder_name(model_name: str) -> str:
    return (
        "_".join(re.findall(r"[A-Z]+[a-z0-9]*|[a-z0-9]+", model_name)).lower()
        or "model"
    )


def _list_saved_models(spark: SparkSession, model_dir: str) -> list[tuple[str, str]]:
    """Return ``(timestamp, directory name)`` for each committed model, oldest first."""
    matches = map(_SAVED_NAME_PATTERN.fullmatch, storage.list_dir(spark, model_dir))
    return sorted((match["stamp"], match[0]) for match in matches if match)
