"""Convert rows to the labeled feature vectors that Spark ML's tree estimators expect."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, var_pop

from gablemark.functions.sql import quoted
from gablemark.models.design import NotEnoughRows, term_exprs
from gablemark.operators.lookups import MaterializedTable, measure
from gablemark.settings import FeatureSpec, Settings

FEATURES = "_features"
LABEL = "_label"
PREDICTION = "_prediction"
WEIGHT = "_weight"
ML_COLUMN_PARAMS = {
    "featuresCol": FEATURES,
    "labelCol": LABEL,
    "predictionCol": PREDICTION,
}

_MAX_ROWS_PER_TASK = 2_000_000


def feature_sql_exprs(spec: FeatureSpec) -> list[str]:
    """Return SQL for each feature, with nulls as NaN. Trees do not need feature scaling."""
    return [
        f"coalesce(double({expr}), double('nan'))" for expr in term_exprs(spec).values()
    ]


def build_feature_array(spec: FeatureSpec) -> Column:
    return array(*map(F.expr, feature_sql_exprs(spec)))


def with_feature_vector(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    return df.withColumn(FEATURES, array_to_vector(build_feature_array(spec)))


def to_labeled_points(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    return with_feature_vector(df, spec).selectExpr(
        FEATURES, f"double({quoted(spec.target)}) as {LABEL}"
    )


def prepare_training_points(
    df: DataFrame, settings: Settings, single_task_rows: int
) -> MaterializedTable:
    """Checkpoint usable rows in deterministic order, so input partitioning cannot affect trees."""
    if not (n_rows := df.count()):
        raise NotEnoughRows("There are no usable rows to grow trees on")
    sorted_df = repartition_and_sort(
        df, n_rows, single_task_rows, get_row_key_columns(df, settings)
    )
    return measure(
        to_labeled_points(sorted_df, settings.features), variance=var_pop(LABEL)
    )


def get_row_key_columns(df: DataFrame, settings: Settings) -> list[str]:
    """Return the quoted names of the columns that identify a training row."""
    spec = settings.features
    key = settings.training.key
    return [
        quoted(name)
        for name in (*spec.required, spec.target, key)
        if name in df.columns
    ]


def repartition_and_sort(
    df: DataFrame, n_rows: int, single_task_rows: int, keys: list[str]
) -> DataFrame:
    """Repartition by ``keys`` and sort by them within each partition."""
    return df.repartition(
        compute_num_partitions(n_rows, single_task_rows), *keys
    ).sortWithinPartitions(*keys)


def compute_num_partitions(n_rows: int, single_task_rows: int) -> int:
    """Return the number of partitions to use for ``n_rows`` rows.

    On each pass, every task sends statistics for all frontier nodes. The partition count therefore
    grows only with the square root of the row count, from one at ``single_task_rows``, until
    partitions reach ``_MAX_ROWS_PER_TASK``.
    """
    return math.ceil(
        max(math.sqrt(n_rows / single_task_rows), n_rows / _MAX_ROWS_PER_TASK)
    )


def normalize_importances(spec: FeatureSpec, gains: np.ndarray) -> dict[str, float]:
    """Return each feature's fraction of the total gain, or all zeros if there is no gain."""
    return dict(zip(spec.terms, (gains / (gains.sum() or 1.0)).tolist(), strict=True))
