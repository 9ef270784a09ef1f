"""Random forests that may be too large for the memory of a single process.

Spark ML keeps every node of a model in one heap. Since the trees are independent, they are trained
in small sub-forests (groves), each written to shared storage once fitted. Every tree has its own
bootstrap sample of all rows, regardless of how the trees are grouped. For large datasets, all trees
are trained together in ``branches`` and are split into groves only for storage.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from gablemark.functions.sql import quoted
from gablemark.models.trees import branches, points, saved_trees
from gablemark.operators.lookups import MaterializedTable
from gablemark.session import run_concurrently, heap_bytes, task_heap_bytes
from gablemark.settings import FeatureSpec, Forest, Settings
from gablemark.sources import storage
from gablemark.sources.files import staged
from gablemark.sources.workspace import new_scratch_dir

_ROWS_OF_ONE_TASK = 250_000
# Above this row count, Spark ML's repeated scans cost more than shuffling the rows by branch.
_MOST_UNSHUFFLED_ROWS = 2**16
_NODES_PER_GROVE = 2**17
# The number of groves is a multiple of this, so that concurrent fits finish together.
_GROVES_ABREAST = 8
_LEAST_STATISTICS_MB = 24
_MOST_STATISTICS_MB = 256
# Heap budget per node during training and during prediction.
_GROWING_NODE_BYTES = 2000
_PREDICTING_NODE_BYTES = 800


class Grove(NamedTuple):
    """A subset of a forest's trees, saved as one Spark ML model."""

    folder: str
    n_trees: int
    n_nodes: int


@dataclass(frozen=True)
class ForestFit:
    spec: FeatureSpec
    groves: Sequence[Grove]
    importances: Mapping[str, float]

    def in_turns(self, max_nodes: int) -> list[tuple[Grove, ...]]:
        """Return batches of at most ``max_nodes`` nodes, or single groves if any is too large."""
        max_grove_nodes = max(grove.n_nodes for grove in self.groves)
        return list(batched(self.groves, max(1, max_nodes // max_grove_nodes)))

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        """Add the mean prediction of all trees as the ``output`` column.

        For non-streaming input, a forest too large for the heap is applied in batches of groves,
        with the partial sums materialized between batches.
        """
        spark = rows.sparkSession
        scored_df = points.with_feature_vector(rows, self.spec)
        batches = self.in_turns(heap_bytes(spark) // _PREDICTING_NODE_BYTES)
        for batch_index, groves in enumerate(
            [self.groves] if rows.isStreaming else batches
        ):
            scored_df = (
                staged(scored_df)
                if batch_index
                else scored_df.withColumn(output, lit(0.0))
            )
            load_jobs = [
                partial(RandomForestRegressionModel.load, grove.folder)
                for grove in groves
            ]
            for grove, model in zip(
                groves, run_concurrently(spark, load_jobs), strict=True
            ):
                running_sum = col(output) + grove.n_trees * col(points.PREDICTION)
                scored_df = (
                    model.transform(scored_df)
                    .withColumn(output, running_sum)
                    .drop(points.PREDICTION)
                )
        n_trees = sum(grove.n_trees for grove in self.groves)
        return scored_df.withColumn(output, col(output) / n_trees).drop(points.FEATURES)

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Save the trees to ``folder`` and return the serializable metadata needed by ``load``."""
        for grove_id, grove in enumerate(self.groves):
            storage.copy(spark, grove.folder, f"{folder}/grove_{grove_id}")
        sizes = [(grove.n_trees, grove.n_nodes) for grove in self.groves]
        return {"importances": self.importances, "trees_and_nodes": sizes}

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        spec: FeatureSpec,
        plain: Mapping[str, Any],
    ) -> ForestFit:
        sizes = enumerate(plain["trees_and_nodes"])
        groves = [
            Grove(f"{folder}/grove_{grove_id}", *size) for grove_id, size in sizes
        ]
        return cls(spec, groves, plain["importances"])


def fit_forest(rows: DataFrame, forest: Forest, settings: Settings) -> ForestFit:
    """Fit a forest on valid rows, training as many groves concurrently as the heap allows."""
    spark = rows.sparkSession
    training = settings.training
    if (n_rows := rows.count()) > _MOST_UNSHUFFLED_ROWS:
        return _fit_from_branches(
            rows, forest, _subforest_sizes(forest, n_rows), settings
        )
    train = points.prepare_training_points(rows, settings, _ROWS_OF_ONE_TASK)
    sizes = _subforest_sizes(forest, n_rows)
    nodes_per_tree = _max_nodes(forest, n_rows)
    # Spark adds the partition index to the seed, so the groves' seeds must be far apart.
    seeds = (
        np.random.default_rng(training.seed).integers(2**62, size=len(sizes)).tolist()
    )
    fit_jobs = [
        partial(_fit_subforest, train, forest, *args)
        for args in zip(sizes, seeds, strict=True)
    ]
    max_concurrent = heap_bytes(spark) // (
        sizes[0] * nodes_per_tree * _GROWING_NODE_BYTES
    )
    groves, gains = zip(
        *run_concurrently(
            spark, fit_jobs, min(max(max_concurrent, 1), training.parallel_fits)
        )
    )
    gains = sum(gains) * (train.figures["variance"] > 0)
    return ForestFit(
        settings.features,
        groves,
        points.normalize_importances(settings.features, gains),
    )


def _max_nodes(forest: Forest, n_rows: int) -> int:
    # A bootstrap sample covers under two thirds of the rows, and each row adds at most two nodes.
    return min(2 ** (forest.max_depth + 1), math.ceil(4 * n_rows / 3))


def _subforest_sizes(forest: Forest, n_rows: int) -> list[int]:
    n_nodes = forest.n_trees * _max_nodes(forest, n_rows)
    n_rounds = math.ceil(n_nodes / _NODES_PER_GROVE / _GROVES_ABREAST)
    n_groves = min(n_rounds * _GROVES_ABREAST, forest.n_trees)
    return [len(trees) for trees in np.array_split(range(forest.n_trees), n_groves)]


def _fit_from_branches(
    rows: DataFrame, forest: Forest, sizes: Sequence[int], settings: Settings
) -> ForestFit:
    """Train all trees together and save them as groves with the tree counts in ``sizes``."""
    spark, spec = rows.sparkSession, settings.features
    nodes_df = branches.grow_forest_nodes(rows, forest, settings)
    folder = new_scratch_dir(spark, "groves")
    assignments = [
        (grove_id, tree_id)
        for grove_id, size in enumerate(sizes)
        for tree_id in range(size)
    ]
    grove_id, tree_id = (
        lit(list(ids))[col("tree").cast("int")] for ids in zip(*assignments)
    )
    node_data_df = saved_trees.to_forest_node_data(
        nodes_df, tree_id, grove_id.alias("grove")
    )
    node_data_df.repartitionById(len(sizes), "grove").write.partitionBy(
        "grove"
    ).parquet(folder)
    by_feature = nodes_df.groupBy(grove_id.alias("grove"), "tree", "term")
    stats = by_feature.agg(
        count("*").alias("n_nodes"), expr("sum(gain * n_rows) as removed")
    )
    stats = stats.toArrow().to_pandas().sort_values(["tree", "term"])

    def save_grove(grove_id: int, n_nodes: int) -> Grove:
        grove = Grove(new_scratch_dir(spark, "grove"), sizes[grove_id], n_nodes)
        estimator = _build_estimator(forest, grove.n_trees, settings.training.seed)
        saved_trees.write_forest_metadata(
            spark, estimator, len(spec.terms), grove.folder
        )
        storage.rename(spark, f"{folder}/grove={grove_id}", f"{grove.folder}/data")
        return grove

    save_jobs = [
        partial(save_grove, *args)
        for args in stats.groupby("grove").n_nodes.sum().items()
    ]
    splits = stats[stats.term >= 0]
    tree_importances = splits.removed / splits.groupby("tree").removed.transform("sum")
    (has_variance,) = rows.selectExpr(
        f"min({quoted(spec.target)}) < max({quoted(spec.target)})"
    ).first()
    gains = np.bincount(splits.term, tree_importances, len(spec.terms)) * has_variance
    return ForestFit(
        spec,
        run_concurrently(spark, save_jobs),
        points.normalize_importances(spec, gains),
    )


def node_table(spark: SparkSession, *groves: Grove) -> DataFrame:
    """Read the groves' nodes in Spark ML's saved format: ``treeID`` and the ``nodeData`` struct."""
    return spark.read.parquet(*(f"{grove.folder}/data" for grove in groves))


def _build_estimator(forest: Forest, n_trees: int, seed: int) -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=forest.max_depth,
        maxBins=forest.bins,
        featureSubsetStrategy="all",
        bootstrap=True,
        seed=seed,
        cacheNodeIds=True,
        **points.ML_COLUMN_PARAMS,
    )


def _fit_subforest(
    train: MaterializedTable, forest: Forest, n_trees: int, seed: int
) -> tuple[Grove, np.ndarray]:
    spark = train.frame.sparkSession
    model = (
        _build_estimator(forest, n_trees, seed)
        .setMaxMemoryInMB(_stats_memory_mb(spark))
        .fit(train.frame)
    )
    grove = Grove(new_scratch_dir(spark, "grove"), n_trees, model.totalNumNodes)
    model.write().session(spark).save(grove.folder)
    if forest.min_split_rows > 2:
        grove = _prune_small_splits(spark, grove, forest.min_split_rows)
    return grove, n_trees * model.featureImportances.toArray()


def _stats_memory_mb(spark: SparkSession) -> int:
    """Return an eighth of a task's heap, clamped. Active nodes that don't fit cost extra scans."""
    budget_mb = task_heap_bytes(spark) // 8 // 2**20
    return min(max(budget_mb, _LEAST_STATISTICS_MB), _MOST_STATISTICS_MB)


def _prune_small_splits(spark: SparkSession, grove: Grove, min_rows: int) -> Grove:
    """Return a copy of the grove in which nodes with fewer than ``min_rows`` rows are leaves.

    Spark ML has no such stopping criterion. Splits do not depend on their descendants, so pruning
    after training gives the same trees.
    """
    pruned = grove._replace(folder=new_scratch_dir(spark, "grove"))
    node = col("nodeData")
    as_leaf = node.withField("leftChild", lit(-1)).withField("rightChild", lit(-1))
    pruned_node = when(node["rawCount"] < min_rows, as_leaf).otherwise(node)
    node_table(spark, grove).withColumn("nodeData", pruned_node).write.parquet(
        f"{pruned.folder}/data"
    )
    for subdir in ("metadata", "treesMetadata"):
        storage.copy(spark, f"{grove.folder}/{subdir}", f"{pruned.folder}/{subdir}")
    return pruned
