"""Bin features and aggregate rows into cells: groups with the same bin for every feature.

Trees split only at bin edges, and under squared error, splits and leaf values depend only on row
counts and label sums. Each cell can therefore be treated as one training point, with its mean label
as the label and its row count as the weight. This holds only if every tree sees all rows: sampling
cells is not equivalent to sampling rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    get,
    lit,
    pmod,
    posexplode,
    transform,
    var_pop,
    xxhash64,
)

from gablemark.functions.sql import array_literal_sql, quoted
from gablemark.models.design import term_exprs
from gablemark.models.trees import points
from gablemark.models.trees.points import FEATURES, LABEL, WEIGHT
from gablemark.operators.lookups import MaterializedTable, measure
from gablemark.settings import FeatureSpec, Settings


def sample_size(max_bins: int) -> int:
    """Return the number of rows Spark ML samples to compute the edges of ``max_bins`` bins."""
    return max(max_bins**2, 10_000)


def compute_bin_edges(
    rows: DataFrame, n_rows: int, max_bins: int, settings: Settings
) -> list[np.ndarray]:
    """Compute each feature's upper bin edges as Spark ML does. Larger values go in the last bin."""
    row_hash = xxhash64(
        *points.get_row_key_columns(rows, settings), lit(settings.training.seed)
    )
    sample_df = rows.where(pmod(row_hash, lit(n_rows)) < sample_size(max_bins))
    values_df = sample_df.select(
        posexplode(points.build_feature_array(settings.features))
    )
    counts = (
        values_df.groupBy("pos", "col").count().toArrow().to_pandas().sort_values("col")
    )
    return [
        _compute_upper_edges(group["col"].values, group["count"].values, max_bins)
        for _, group in counts.groupby("pos")
    ]


def _compute_upper_edges(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    edges = (values[:-1] + values[1:]) / 2
    if len(values) > max_bins:
        cum_counts = np.cumsum(counts).tolist()
        selected_edges = []
        target = stride = cum_counts[-1] / max_bins
        for edge, current_count, next_count in zip(edges, cum_counts, cum_counts[1:]):
            if abs(current_count - target) < abs(next_count - target):
                selected_edges.append(edge)
                target += stride
        edges = selected_edges
    return np.unique([*edges, values[-1]])


def bin_columns(bin_edges: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
    """Map the name of each feature's bin index column to its upper bin edges."""
    return {f"bin_{i}": edges for i, edges in enumerate(bin_edges)}


def bin_rows(
    rows: DataFrame, bin_edges: Sequence[np.ndarray], spec: FeatureSpec
) -> DataFrame:
    """Return each row's bin indices (see ``bin_columns``) and label."""
    feature_exprs = {
        f"value_{i}": expr for i, expr in enumerate(term_exprs(spec).values())
    }
    bins = bin_columns(bin_edges)
    features_df = rows.selectExpr(
        *(f"double({expr}) as {name}" for name, expr in feature_exprs.items()),
        f"double({quoted(spec.target)}) as {LABEL}",
    )
    # Bucketizer buckets include their lower bound, whereas tree bins include their upper bound.
    splits = [
        np.unique([-np.inf, *np.nextafter(edges, np.inf), np.inf]).tolist()
        for edges in bin_edges
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=[*feature_exprs], outputCols=[*bins]
    )
    bin_cols = [
        F.expr(f"least(int({name}), {len(edges) - 1}) as {name}")
        for name, edges in bins.items()
    ]
    return bucketizer.transform(features_df).select(*bin_cols, LABEL)


def aggregate_cells(
    rows: DataFrame,
    bin_edges: Sequence[np.ndarray],
    spec: FeatureSpec,
    cells_per_partition: int,
) -> MaterializedTable:
    """Aggregate rows into one weighted point per cell, checkpointed in a deterministic order.

    Each point's features are the upper edges of its bins. The ``within`` statistic is the
    within-cell component of the label variance.
    """
    bins = bin_columns(bin_edges)
    grouped = bin_rows(rows, bin_edges, spec).groupBy(*bins)
    cells = measure(
        grouped.agg(
            count("*").alias(WEIGHT),
            avg(LABEL).alias(LABEL),
            var_pop(LABEL).alias("within"),
            F.min(LABEL).alias("lowest"),
            F.max(LABEL).alias("highest"),
        )
    )
    sorted_df = points.repartition_and_sort(
        cells.frame, cells.n_rows, cells_per_partition, [*bins]
    )
    vector = array_to_vector(
        array(*(_array_literal(edges)[col(name)] for name, edges in bins.items()))
    )
    return measure(
        sorted_df.withColumn(FEATURES, vector),
        mean=F.expr(f"sum({WEIGHT} * {LABEL}) / sum({WEIGHT})"),
        is_flat=F.expr("min(lowest) = max(highest)"),
        within=F.expr(f"sum({WEIGHT} * within) / sum({WEIGHT})"),
    )


def variance(cells: MaterializedTable) -> float:
    """Return the label variance of the original rows, or exactly 0 if all labels are equal."""
    if cells.figures["is_flat"]:
        return 0.0
    squares = col(WEIGHT) * (col(LABEL) - cells.figures["mean"]) ** 2
    return (
        cells.frame.select(F.sum(squares) / F.sum(WEIGHT)).first()[0]
        + cells.figures["within"]
    )


def align_splits_to_bin_edges(
    nodes_df: DataFrame, bin_edges: Sequence[np.ndarray]
) -> DataFrame:
    """Round saved split thresholds down to bin edges, so raw rows split as their cells did.

    Spark ML splits midway between two bins' upper edges, but the lower one is the true boundary.
    """
    field_path = "split.leftCategoriesOrThreshold"
    edges = get(
        array(*map(_array_literal, bin_edges)), col("nodeData.split.featureIndex")
    )
    thresholds = transform(
        f"nodeData.{field_path}",
        lambda split: array_max(F.filter(edges, lambda edge: edge <= split)),
    )
    return nodes_df.withColumn(
        "nodeData", col("nodeData").withField(field_path, thresholds)
    )


def _array_literal(numbers: np.ndarray) -> Column:
    return F.expr(array_literal_sql(numbers.tolist()))
