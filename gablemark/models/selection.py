"""Model selection by cross-validation."""

from __future__ import annotations

import math
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, posexplode

from gablemark.functions.sql import quoted
from gablemark.models.design import require_folds, filter_trainable_rows
from gablemark.models.linear import (
    compute_fold_moments,
    cross_validate_linear,
    solve_least_squares,
)
from gablemark.models.moments import Moments, total
from gablemark.models.price_model import PriceModel
from gablemark.models.trees.nested_forests import trial_errors
from gablemark.operators.errors import compute_regression_metrics, with_errors
from gablemark.operators.splits import TEST, TRAIN, shuffled_folds, stratified_split
from gablemark.session import run_concurrently
from gablemark.settings import DEFAULTS, Forest, Linear, Settings
from gablemark.sources.files import repartition_small_input

METRICS_SCHEMA = (
    "model string, cv_rmse_mean double, cv_rmse_std double, train_rmse double, test_rmse double, "
    "test_mae double, test_r2 double, n_train bigint, n_test bigint, is_best boolean"
)


class Metrics(NamedTuple):
    """A candidate's metrics from cross-validation and after refitting on the full training set."""

    model: str
    cv_rmse_mean: float
    cv_rmse_std: float
    train_rmse: float
    test_rmse: float
    test_mae: float
    test_r2: float | None
    n_train: int
    n_test: int
    is_best: bool


class _CandidateResult(NamedTuple):
    model: PriceModel
    fold_errors: Sequence[float]


@dataclass(frozen=True)
class Holdout:
    """Usable rows with a train/test ``split``, derived from row keys so it need not be stored."""

    rows: DataFrame
    key: str

    @classmethod
    def draw(cls, df: DataFrame, settings: Settings = DEFAULTS) -> Holdout:
        """Create a stratified train/test split of the usable rows."""
        spec = settings.features
        training = settings.training
        columns = dict.fromkeys(
            [training.key, training.stratify_by, *spec.inputs, spec.target]
        )
        split_df = stratified_split(
            filter_trainable_rows(df, spec).select(*columns),
            training.key,
            training.stratify_by,
            training.test_share,
            training.seed,
        )
        return cls(
            repartition_small_input(split_df, training.key, reused=True), training.key
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("split") == TEST)

    def recorded_in(self, model: PriceModel) -> PriceModel:
        """Return a copy of the model with the test set keys attached for later evaluation."""
        return replace(model, held_out=self.test.select(self.key))


def cv_rmse(fold_errors: Sequence[float]) -> float:
    """Return the square root of the unweighted mean of the per-fold MSEs."""
    return math.sqrt(statistics.fmean(fold_errors))


def compute_cv_std(fold_errors: Sequence[float]) -> float:
    """Return the square root of the population standard deviation of the per-fold MSEs."""
    return math.sqrt(statistics.pstdev(fold_errors))


def with_prediction_errors(model: PriceModel, df: DataFrame) -> DataFrame:
    """Add ``actual``, ``predicted`` and the prediction error columns."""
    actual = col(model.spec.target).cast("double")
    return with_errors(model.predict(df).withColumn("actual", actual))


def compare_models(
    holdout: Holdout, settings: Settings = DEFAULTS
) -> tuple[PriceModel, list[Metrics]]:
    """Cross-validate and refit every candidate; return the best model and per-candidate metrics.

    The candidate with the lowest cross-validation RMSE is selected, with ties broken by candidate
    order. Test rows are never used for fitting or selection. All linear models and their folds
    share a single pass over the data. For tree models, only each fold's error is kept.
    """
    spec = settings.features
    training = settings.training
    fold_col = shuffled_folds(
        holdout.train, training.key, training.folds, training.seed
    )
    train_df = holdout.train.withColumn("fold", fold_col)
    moments_by_fold = compute_fold_moments(train_df, col("fold"), spec)
    require_folds(moments_by_fold, training.folds)

    def evaluate_candidate(name: str) -> _CandidateResult:
        if isinstance(training.candidates[name], Linear):
            return _evaluate_linear(name, moments_by_fold, settings)
        return _evaluate_trees(name, train_df, settings)

    tasks = [partial(evaluate_candidate, name) for name in training.candidates]
    results = run_concurrently(train_df.sparkSession, tasks)
    best = min(results, key=lambda result: cv_rmse(result.fold_errors))
    # Similar homes follow the same tree paths, so sorting keeps a forest's nodes in the CPU cache.
    sorted_df = holdout.rows.sortWithinPartitions(*map(quoted, reversed(spec.inputs)))
    split_metrics = _compute_split_metrics(
        [result.model for result in results], sorted_df, spec.target
    )
    metrics = [
        Metrics(
            model=result.model.name,
            cv_rmse_mean=cv_rmse(result.fold_errors),
            cv_rmse_std=compute_cv_std(result.fold_errors),
            train_rmse=split_metrics[index, TRAIN].rmse,
            test_rmse=split_metrics[index, TEST].rmse,
            test_mae=split_metrics[index, TEST].mae,
            test_r2=split_metrics[index, TEST].r2,
            n_train=split_metrics[index, TRAIN].n_rows,
            n_test=split_metrics[index, TEST].n_rows,
            is_best=result is best,
        )
        for index, result in enumerate(results)
    ]
    return holdout.recorded_in(best.model), metrics


def _evaluate_linear(
    name: str, moments_by_fold: Mapping[int, Moments], settings: Settings
) -> _CandidateResult:
    spec = settings.features
    alpha = settings.training.candidates[name].alpha
    fit = solve_least_squares(total(moments_by_fold.values()), spec, alpha)
    return _CandidateResult(
        PriceModel(name, fit), cross_validate_linear(moments_by_fold, spec, alpha)
    )


def _evaluate_trees(
    name: str, train_df: DataFrame, settings: Settings
) -> _CandidateResult:
    training = settings.training
    candidate = settings.training.candidates[name]
    folds = range(1, training.folds + 1)
    cv_splits = [
        (train_df.filter(f"fold != {fold}"), train_df.filter(f"fold = {fold}"))
        for fold in folds
    ]
    if isinstance(candidate, Forest):
        fold_errors = trial_errors(cv_splits, [candidate], settings)[candidate]
        return _CandidateResult(PriceModel.fit(name, train_df, settings), fold_errors)

    def compute_fold_mse(fold_train_df: DataFrame, validation_df: DataFrame) -> float:
        errors_df = with_prediction_errors(
            PriceModel.fit(name, fold_train_df, settings), validation_df
        )
        return errors_df.selectExpr("avg(residual * residual)").first()[0]

    tasks = [partial(PriceModel.fit, name, train_df, settings)]
    tasks += [partial(compute_fold_mse, *cv_split) for cv_split in cv_splits]
    model, *fold_errors = run_concurrently(
        train_df.sparkSession, tasks, training.parallel_fits
    )
    return _CandidateResult(model, fold_errors)


def _compute_split_metrics(
    models: Sequence[PriceModel], df: DataFrame, target_col: str
) -> dict[tuple[int, str], Row]:
    """Compute regression metrics for all models in one pass, keyed by ``(model index, split)``."""
    prediction_cols = [f"_predicted_{index}" for index in range(len(models))]
    for model, prediction_col in zip(models, prediction_cols, strict=True):
        df = model.predict(df, prediction_col)
    unpivoted_df = df.select(
        "split",
        col(target_col).cast("double").alias("actual"),
        posexplode(array(*prediction_cols)).alias("place", "predicted"),
    )
    metric_rows = compute_regression_metrics(
        with_errors(unpivoted_df), ["place", "split"]
    ).collect()
    return {(row.place, row["split"]): row for row in metric_rows}
