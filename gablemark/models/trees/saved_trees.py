"""Convert histogram-based trees to Spark ML models so that scoring runs in the JVM.

Spark ML only accepts pretrained trees by loading them, so they are written in its model format.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from gablemark.models.trees.histograms import Tree, gain
from gablemark.session import create_small_dataframe
from gablemark.sources import storage
from gablemark.sources.workspace import new_scratch_dir

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def build_gbt_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    trees: Sequence[Tree],
    bin_edges: Sequence[np.ndarray],
) -> GBTRegressionModel:
    """Build a GBT model with the estimator's params, using upper ``bin_edges`` as thresholds."""
    model_metadata, tree_metadata = _metadata(
        spark, estimator, "GBTRegressionModel", len(bin_edges), len(trees)
    )
    weights = [1.0, *[estimator.getStepSize()] * (len(trees) - 1)]
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    # In Spark ML, every tree after the first predicts twice the residual at half the learning rate.
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _iter_node_rows(tree, 2.0 if tree_id else 1.0, bin_edges)
    ]
    model_dir = new_scratch_dir(spark, "boosted")
    storage.write_text(spark, f"{model_dir}/metadata/part-00000", model_metadata)
    create_small_dataframe(spark, tree_rows, _TREE_METADATA_SCHEMA).coalesce(
        1
    ).write.parquet(f"{model_dir}/treesMetadata")
    create_small_dataframe(spark, node_rows, _NODE_DATA_SCHEMA).coalesce(
        1
    ).write.parquet(f"{model_dir}/data")
    return GBTRegressionModel.load(model_dir)


def to_forest_node_data(
    nodes: DataFrame, tree_id: Column, *extra_columns: Column
) -> DataFrame:
    """Convert the output of ``grow_forest_nodes`` to ``treeID`` and the ``nodeData`` struct."""
    node_data = expr(
        "struct(id, total / n_rows, greatest(squares / n_rows - pow(total / n_rows, 2), 0), "
        "array(n_rows, total, squares), n_rows, gain, `left`, `right`, "
        "struct(term, if(term < 0, array(), array(threshold)), -1))"
    )
    data_type = StructType.fromDDL(_NODE_DATA_SCHEMA)["nodeData"].dataType
    return nodes.select(
        tree_id.alias("treeID"),
        node_data.cast(data_type).alias("nodeData"),
        *extra_columns,
    )


def write_forest_metadata(
    spark: SparkSession,
    estimator: RandomForestRegressor,
    n_features: int,
    model_dir: str,
) -> None:
    """Write the estimator's metadata so saved ``to_forest_node_data`` output loads as a model."""
    n_trees = estimator.getNumTrees()
    model_metadata, tree_metadata = _metadata(
        spark, estimator, "RandomForestRegressionModel", n_features, n_trees
    )
    storage.write_text(spark, f"{model_dir}/metadata/part-00000", model_metadata)
    tree_rows = [(tree_id, tree_metadata, 1.0) for tree_id in range(n_trees)]
    create_small_dataframe(spark, tree_rows, _TREE_METADATA_SCHEMA).coalesce(
        1
    ).write.parquet(f"{model_dir}/treesMetadata")


def _metadata(
    spark: SparkSession,
    estimator: Estimator,
    model_class: str,
    n_features: int,
    n_trees: int,
) -> tuple[str, str]:
    """Return the metadata JSON for a ``model_class`` ensemble and for each of its trees."""
    params = {param.name: value for param, value in estimator.extractParamMap().items()}

    def build_metadata_json(class_name: str, **extra_fields: object) -> str:
        common_fields = {
            "uid": estimator.uid,
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        class_fields = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "defaultParamMap": {},
        }
        return json.dumps(class_fields | common_fields | extra_fields)

    return (
        build_metadata_json(
            model_class, paramMap=params, numFeatures=n_features, numTrees=n_trees
        ),
        build_metadata_json(
            "DecisionTreeRegressionModel", paramMap={"maxDepth": params["maxDepth"]}
        ),
    )


def _iter_node_rows(
    tree: Tree, scale: float, bin_edges: Sequence[np.ndarray]
) -> Iterator[tuple]:
    sums = {node: stats * [1, scale, scale**2] for node, stats in tree.sums.items()}
    # A node's binary digits encode its path, so sorting by them gives depth-first order.
    ids = {node: node_id for node_id, node in enumerate(sorted(sums, key=bin))}
    for node, node_id in ids.items():
        n_rows, total, sum_squares = impurity_stats = sums[node].tolist()
        mean = total / n_rows
        split_fields = -1.0, -1, -1, (-1, [], -1)
        if node in tree.splits:
            (feature, threshold_bin), left, right = (
                tree.splits[node],
                2 * node,
                2 * node + 1,
            )
            split = feature, [bin_edges[feature][threshold_bin]], -1
            split_fields = gain(sums[left], sums[right]), ids[left], ids[right], split
        yield node_id, mean, max(
            sum_squares / n_rows - mean * mean, 0.0
        ), impurity_stats, int(n_rows), *split_fields
