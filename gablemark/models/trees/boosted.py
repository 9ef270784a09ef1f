"""Gradient-boosted trees.

Spark ML gives the first tree full weight and applies shrinkage only to later trees, whereas other
libraries initialize from the mean. Errors are therefore lower here in early iterations and similar
in later ones.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from gablemark.functions.sql import with_sql_columns
from gablemark.models.trees import cells, formulas, histograms, points, saved_trees
from gablemark.settings import Boosting, FeatureSpec, Settings
from gablemark.sources import storage
from gablemark.sources.workspace import new_scratch_dir

_ROWS_OF_ONE_TASK = 20_000
# Up to this size, job startup dominates training time, so pre-aggregation only adds overhead.
_MOST_UNPOOLED_ROWS = 2**16
# Packing cells into arrays greatly reduces the per-cell cost but increases job startup time.
_MOST_UNPACKED_CELLS = 2**18
_PACKED_CELLS_OF_ONE_TASK = 2**16


@dataclass(frozen=True)
class BoostingDataset:
    """Training data for ``n_rows`` rows, either unaggregated or binned and aggregated into cells.

    ``tops`` holds the upper bin edges if the rows were aggregated. ``within`` is the within-cell
    component of the price ``variance``, which no tree can reduce.
    """

    frame: DataFrame
    n_points: int
    n_rows: int
    variance: float
    within: float = 0.0
    tops: Sequence[np.ndarray] | None = None


@dataclass(frozen=True)
class BoostedFit:
    spec: FeatureSpec
    model: GBTRegressionModel
    importances: Mapping[str, float]

    @property
    def _terms(self) -> dict[str, str]:
        return {
            f"_term_{index}": expr
            for index, expr in enumerate(points.feature_sql_exprs(self.spec))
        }

    @cached_property
    def _formula(self) -> str | None:
        model = self.model
        if (
            model.totalNumNodes > formulas.MAX_NODES
            or model.getMaxDepth() > formulas.MAX_DEPTH
        ):
            return None
        return formulas.prediction_sql(model, [*self._terms])

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        if self._formula:
            sql_predictions_df = with_sql_columns(
                with_sql_columns(rows, self._terms), {output: self._formula}
            )
            return sql_predictions_df.drop(*self._terms)
        predictions_df = self.model.transform(
            points.with_feature_vector(rows, self.spec)
        )
        return predictions_df.drop(points.FEATURES).withColumnRenamed(
            points.PREDICTION, output
        )

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Save the trees under ``folder`` and return JSON-serializable metadata for ``load``."""
        self.model.write().session(spark).save(f"{folder}/boosted")
        return {"importances": self.importances}

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        spec: FeatureSpec,
        plain: Mapping[str, Any],
    ) -> BoostedFit:
        return cls(
            spec, GBTRegressionModel.load(f"{folder}/boosted"), plain["importances"]
        )


def fit_boosted(rows: DataFrame, boosting: Boosting, settings: Settings) -> BoostedFit:
    """Fit gradient-boosted trees on usable rows."""
    dataset = prepare_boosting_dataset(rows, settings, get_aggregation_bins(boosting))
    model = train_gbt(dataset, boosting, settings.training.seed)
    # Spark's feature importances ignore that only the first tree has full weight. Instead, weight
    # each tree by its actual reduction in training error.
    errors = np.minimum(
        [dataset.variance, *training_errors(model, dataset)], dataset.variance
    )
    tree_importances = np.array(
        [tree.featureImportances.toArray() for tree in model.trees]
    )
    gains = (-np.diff(errors)).clip(0) @ tree_importances
    return BoostedFit(
        settings.features, model, points.normalize_importances(settings.features, gains)
    )


def get_aggregation_bins(boosting: Boosting) -> int | None:
    """Return the bin count for pre-aggregating rows, or ``None`` if the trees subsample rows."""
    return boosting.bins if boosting.subsample == 1 else None


def prepare_boosting_dataset(
    rows: DataFrame, settings: Settings, bins: int | None = None
) -> BoostingDataset:
    """Prepare usable rows for ``train_gbt``, pre-aggregating large inputs if ``bins`` is set."""
    if bins is None or (n_rows := rows.count()) <= _MOST_UNPOOLED_ROWS:
        train = points.prepare_training_points(rows, settings, _ROWS_OF_ONE_TASK)
        return BoostingDataset(
            train.frame, train.n_rows, train.n_rows, train.figures["variance"]
        )
    bin_edges = cells.compute_bin_edges(rows, n_rows, bins, settings)
    train = cells.aggregate_cells(rows, bin_edges, settings.features, _ROWS_OF_ONE_TASK)
    variance = cells.variance(train)
    within_variance = train.figures["within"]
    return BoostingDataset(
        train.frame, train.n_rows, n_rows, variance, within_variance, bin_edges
    )


def train_gbt(
    dataset: BoostingDataset, boosting: Boosting, seed: int
) -> GBTRegressionModel:
    # Spark fits each tree to twice the residual, so halve the step size to match the learning rate.
    estimator = GBTRegressor(
        maxIter=boosting.n_trees,
        stepSize=boosting.learning_rate / 2,
        maxDepth=boosting.max_depth,
        subsamplingRate=boosting.subsample,
        maxBins=boosting.bins,
        seed=seed,
        **points.ML_COLUMN_PARAMS,
    )
    if dataset.tops is None:
        return estimator.fit(dataset.frame)
    if (
        dataset.n_points > _MOST_UNPACKED_CELLS
        and boosting.max_depth <= histograms.MAX_DEPTH
    ):
        return _train_from_histograms(dataset, boosting, estimator)
    # Spark samples maxBins squared points to find split candidates. Cells are already binned, so
    # raising maxBins adds no bins but prevents the sample from missing a rare one.
    estimator.setMaxBins(max(boosting.bins, math.isqrt(dataset.n_points) + 1))
    return _to_unbinned_model(
        estimator.setWeightCol(points.WEIGHT).fit(dataset.frame), dataset
    )


def _train_from_histograms(
    dataset: BoostingDataset, boosting: Boosting, estimator: GBTRegressor
) -> GBTRegressionModel:
    """Use histograms to train the model ``estimator`` would fit, at a much lower cost per cell."""
    bin_cols = cells.bin_columns(dataset.tops)
    binned_df = dataset.frame.select(*bin_cols, points.WEIGHT, points.LABEL)
    partitioned_df = points.repartition_and_sort(
        binned_df, dataset.n_points, _PACKED_CELLS_OF_ONE_TASK, [*bin_cols]
    )
    learning_rates = [1.0, *[boosting.learning_rate] * (boosting.n_trees - 1)]
    trees = histograms.boost(
        partitioned_df, [*map(len, dataset.tops)], learning_rates, boosting.max_depth
    )
    return saved_trees.build_gbt_model(
        dataset.frame.sparkSession, estimator, trees, dataset.tops
    )


def _to_unbinned_model(
    model: GBTRegressionModel, dataset: BoostingDataset
) -> GBTRegressionModel:
    """Return a copy of a model trained on cells that scores unbinned, unweighted rows."""
    spark = dataset.frame.sparkSession
    binned_dir = new_scratch_dir(spark, "boosted")
    unbinned_dir = new_scratch_dir(spark, "boosted")
    model.clear(model.weightCol)
    model.write().session(spark).save(binned_dir)
    nodes = spark.read.parquet(f"{binned_dir}/data")
    cells.align_splits_to_bin_edges(nodes, dataset.tops).write.parquet(
        f"{unbinned_dir}/data"
    )
    for subdir in ("metadata", "treesMetadata"):
        storage.copy(spark, f"{binned_dir}/{subdir}", f"{unbinned_dir}/{subdir}")
    return GBTRegressionModel.load(unbinned_dir)


def training_errors(model: GBTRegressionModel, dataset: BoostingDataset) -> list[float]:
    """Return the training MSE after each boosting iteration."""
    if dataset.tops is not None:
        model = model.copy({model.weightCol: points.WEIGHT})
    return [error + dataset.within for error in errors_by_tree(model, dataset.frame)]


def errors_by_tree(model: GBTRegressionModel, labeled_df: DataFrame) -> list[float]:
    """Return the MSE after each boosting iteration, computed in a single pass."""
    return list(model.evaluateEachIteration(labeled_df, "squared"))
