"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from gablemark.operators.lookups import join_lookup
from gablemark.sources.files import staged

EDGE_SCHEMA = "id long, other long"
_BATCHES_PER_CONTRACTION = 128


def connected_components(df: DataFrame) -> DataFrame:
    """Return ``(id, component_id)`` for each node connected to a smaller id by edges ``(id, other)``.

    ``component_id`` is the smallest reachable id. Each iteration contracts the edges within a task
    into stars, then redirects every edge to its target's smallest neighbour. These are the
    small-star and large-star steps of Kiveris et al. (2014), so long chains converge quickly. Each
    iteration is staged to shared storage. Self-loops and edges with a null endpoint are ignored.
    """
    edges_df = df.filter("id != other").select(
        greatest("id", "other").alias("id"), least("id", "other").alias("other")
    )
    while True:
        # Rebalancing splits partitions that are skewed by high-degree nodes.
        partitioned_df = edges_df.hint("rebalance", "id").sortWithinPartitions("id")
        edges_df = staged(partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA))
        if _is_star_forest(edges_df):
            return edges_df.withColumnRenamed("other", "component_id")
        min_neighbour_df = edges_df.groupBy(col("id").alias("other")).agg(
            F.min("other").alias("lowest")
        )
        edges_df = join_lookup(edges_df, min_neighbour_df, ["other"], "left").select(
            "id", coalesce("lowest", "other").alias("other")
        )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a copy of union-find ``roots``; return each node's smallest connected node."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce edges to a spanning forest that links each non-root id to its component's smallest id."""
    ids, nodes = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = ids[
        union_components(np.arange(len(ids)), nodes[: len(left)], nodes[len(left) :])
    ]
    return pa.table({"id": ids[roots != ids], "other": roots[roots != ids]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(chunk)
        yield from to_star_edges(
            np.asarray(edges["id"]), np.asarray(edges["other"])
        ).to_batches()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, id, true, other, false) as (node, is_leaf)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("any(is_leaf) and count(*) > 1").alias("is_tangled")
    )
    return nodes_df.filter("is_tangled").count() == 0
