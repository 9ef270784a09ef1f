"""Hyperparameter tuning for a single model type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablemark.jobs.prepare import read_processed_table
from gablemark.models import tuning
from gablemark.models.selection import Holdout
from gablemark.operators.splits import shuffled_folds
from gablemark.session import create_small_dataframe
from gablemark.settings import DEFAULTS, Settings

SEARCHES = {
    "linear": tuning.search_ridge,
    "forest": tuning.search_forests,
    "boosting": tuning.search_boosting,
}


def tune(
    spark: SparkSession,
    processed_path: str,
    model_type: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a grid search and return each ``setting`` with its ``cv_rmse``, best first.

    Uses the same split and folds as a training run, so the test set does not leak into tuning.
    """
    if model_type not in SEARCHES:
        raise ValueError(
            f"Unknown model kind {model_type!r}; choose from {', '.join(SEARCHES)}"
        )
    train_config = settings.training
    train_df = Holdout.draw(read_processed_table(spark, processed_path), settings).train
    fold = shuffled_folds(
        train_df, train_config.key, train_config.folds, train_config.seed
    )
    scores = SEARCHES[model_type](train_df.withColumn("fold", fold), settings=settings)
    ranking = [
        (str(params), scores[params]) for params in sorted(scores, key=scores.get)
    ]
    return create_small_dataframe(spark, ranking, "setting string, cv_rmse double")
