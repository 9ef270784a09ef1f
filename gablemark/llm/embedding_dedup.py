"""Find near-duplicate vectors by cosine similarity, using a pigeonhole join over subspaces.

Identical vectors are counted and deduplicated first. In each block of the rotated space, a vector
is assigned to a home cell and probes the higher-numbered cells within that block's distance budget.
Bounded-size tiles range-join a cell's vectors with its probes and verify candidate pairs against
the original vectors. Each edge is counted in the first block that finds it, and a tile returns edge
counts and a spanning forest rather than all matching pairs.

A large, dense cluster of near duplicates would make this quadratic. Vectors within half the
threshold angle of a common centre all match each other, so the members of a dense cluster (a
"crowd" in column names) are counted instead of compared, and are joined only with non-members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from gablemark.llm.arrays import to_list_array, to_struct_array, flatten_lists
from gablemark.llm.components import connected_components, union_components
from gablemark.llm.frames import column
from gablemark.llm.subspaces import KdTree, DenseClusters, Subspaces, range_join
from gablemark.llm.tiles import compare_in_tiles
from gablemark.operators.lookups import join_lookup
from gablemark.settings import SEED
from gablemark.sources.files import staged

_ROUTED = (
    "grid array<short>, own_crowd long,"
    " routes array<struct<block: long, cell: long, crowd: long, is_home: boolean>>"
)
_FOUND = "node long, n_links long, id long, other long"
# Verify with a full matrix product when more than 1 in this many pairs is a candidate.
_DENSE_LEAF = 24
_SAMPLED_PER_CELL = 256


@dataclass(frozen=True)
class PigeonholeJoin:
    """Cosine similarity join. Only ``threshold`` affects the result; other fields tune performance.

    ``cell_rows`` is the target number of vectors per cell. Cell boundaries come from a sample of at
    most ``sample_components`` values, and cells larger than ``tile_rows`` are split across tasks.
    """

    threshold: float = 0.9
    block_size: int = 8
    cell_rows: int = 2**15
    tile_rows: int = 2**16
    sample_components: int = 2**22
    seed: int = SEED

    def __post_init__(self):
        if not -1 <= self.threshold <= 1:
            raise ValueError(f"threshold must lie in [-1, 1], not {self.threshold}")

    def subspaces(self, dimension: int) -> Subspaces:
        return Subspaces(dimension, self.threshold, self.block_size, self.seed)

    def link(self, probes: pa.Table, targets: pa.Table) -> pa.Table:
        """Return the tile-local edge count and component root id for each matched vector."""
        group = targets["group"][0].as_py()
        dimension = group["dimension"]
        block_index = group["block"]
        subspaces = self.subspaces(dimension)
        tile = pa.concat_tables([probes, targets])
        nodes, ids, n_copies, is_home = (
            np.asarray(tile[c]) for c in ("node", "id", "n", "is_home")
        )
        grid = flatten_lists(tile["grid"])[0].reshape(-1, dimension).astype(np.float32)
        ((_, vectors),) = _group_by_dimension(tile)
        norms = np.linalg.norm(vectors, axis=1)
        points = [
            np.ascontiguousarray(grid[:, block])
            for block in subspaces.blocks[: block_index + 1]
        ]
        sq_norms_by_block = [np.einsum("ij,ij->i", block, block) for block in points]

        degrees = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        join_sides = np.split(points[block_index], [len(probes)])
        for rows, columns, is_close in range_join(
            *join_sides, subspaces.budgets[block_index]
        ):
            pairs = _CandidatePairs(rows, columns + len(probes), is_close)
            # Deduplicate pairs that share this home cell: each vector is both a probe and a target.
            pairs.keep(~is_home[pairs.left] | (nodes[pairs.left] < nodes[pairs.right]))
            cosines = pairs.products(vectors) / (norms[pairs.left] * norms[pairs.right])
            pairs.keep(cosines >= self.threshold)
            for block, sq_norms, budget in zip(
                points[:block_index], sq_norms_by_block, subspaces.budgets
            ):
                sq_distances = (
                    sq_norms[pairs.left]
                    + sq_norms[pairs.right]
                    - 2 * pairs.products(block)
                )
                pairs.keep(sq_distances > budget)
            if len(pairs.left):
                np.add.at(degrees, pairs.left, n_copies[pairs.right])
                np.add.at(degrees, pairs.right, n_copies[pairs.left])
                roots = union_components(roots, pairs.left, pairs.right)
        edges = pa.table(
            {"node": nodes, "n_links": degrees, "id": ids, "other": ids[roots]}
        )
        return edges.filter(degrees > 0)


class _IndexLayout:
    """K-d tree cells and dense clusters fitted to a sample of vectors of the same dimension."""

    def __init__(
        self, join: PigeonholeJoin, sample: np.ndarray, sample_weight: int = 1
    ):
        self._spaces = join.subspaces(sample.shape[1])
        self._crowds = DenseClusters(sample, join.threshold)
        n_cells = min(len(sample) * sample_weight / join.cell_rows, len(sample))
        depth = math.ceil(math.log2(max(n_cells, 1)))
        grid = self._spaces.project(sample)
        self._cells = [KdTree(grid[:, block], depth) for block in self._spaces.blocks]

    def route(self, vectors: np.ndarray) -> dict[str, pa.Array]:
        """Return each vector's rotated ``grid`` point, dense cluster and ``routes`` to join groups."""
        grid, (cluster_ids, is_near_cluster) = self._spaces.project(
            vectors
        ), self._crowds.locate(vectors)
        candidate_cells = []
        for block_index, (block, tree) in enumerate(
            zip(self._spaces.blocks, self._cells)
        ):
            rows, cells = tree.within(grid[:, block], self._spaces.budgets[block_index])
            cell_offsets = cells - tree.home(grid[:, block])[rows]
            candidate_cells.append(
                [rows, np.full(len(rows), block_index), cells, cell_offsets]
            )
        rows, blocks, cells, cell_offsets = np.concatenate(candidate_cells, axis=1)

        own_cluster_idx = np.flatnonzero(
            (cell_offsets == 0) | ((cell_offsets > 0) & (cluster_ids[rows] == 0))
        )
        cross_cluster_idx, nearby_clusters = np.nonzero(is_near_cluster[rows])
        route_idx = np.append(own_cluster_idx, cross_cluster_idx)
        route_clusters = np.append(
            cluster_ids[rows[own_cluster_idx]], nearby_clusters + 1
        )
        order = rows[route_idx].argsort(kind="stable")
        route_idx = route_idx[order]
        route_clusters = route_clusters[order]
        is_home = (cell_offsets[route_idx] == 0) & (
            route_clusters == cluster_ids[rows[route_idx]]
        )
        routes = to_struct_array(
            block=blocks[route_idx],
            cell=cells[route_idx],
            crowd=route_clusters,
            is_home=is_home,
        )
        return {
            "grid": to_list_array(grid.ravel(), np.full(len(grid), grid.shape[1])),
            "own_crowd": pa.array(cluster_ids),
            "routes": to_list_array(routes, np.bincount(rows[route_idx])),
        }


class _CandidatePairs:
    """Candidate (row, column) pairs, selected by a boolean mask and filtered incrementally."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, mask: np.ndarray):
        self._rows = rows
        self._columns = columns
        self._cells = np.flatnonzero(mask)
        row_idx = self._cells // len(columns)
        self.left, self.right = (
            rows[row_idx],
            columns[self._cells - row_idx * len(columns)],
        )

    def keep(self, mask: np.ndarray) -> None:
        self._cells, self.left, self.right = (
            indices[mask] for indices in (self._cells, self.left, self.right)
        )

    def products(self, points: np.ndarray) -> np.ndarray:
        """Compute the dot product of the two points in each pair."""
        if len(self._cells) * _DENSE_LEAF > len(self._rows) * len(self._columns):
            return (points[self._rows] @ points[self._columns].T).ravel()[self._cells]
        chunk_size = 2**16 // points.shape[1] + 1
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(self.left) + 1, chunk_size)
        )
        operands = (
            (points.take(self.left[chunk], 0), points.take(self.right[chunk], 0))
            for chunk in chunks
        )
        return np.concatenate([np.einsum("ij,ij->i", *pair) for pair in operands])


def cluster_embeddings(
    df: DataFrame,
    join: PigeonholeJoin = PigeonholeJoin(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near duplicates; return each vector's id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors match if and only if their double-precision cosine similarity is at least the
    threshold. ``n_links`` counts the other rows that match directly. ``component_id`` is the
    smallest id in the connected component, and the vector with that id is marked as ``kept``.

    Null, empty and zero vectors never match, nor do vectors with null or non-finite elements. Rows
    with a null id also never match, and are kept with a null ``component_id``. Vectors of different
    dimensions never match. Duplicate rows match each other, and rows with the same id belong to the
    same component. Other columns are ignored, and empty input returns no rows.
    """
    vectors_df = df.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    if dict(vectors_df.dtypes)["vector"] != "array<float>":
        vectors_df = vectors_df.withColumn(
            "vector", col("vector").cast("array<double>")
        )
    # Spark orders NaN above infinity, so the bounds exclude both.
    is_valid = expr(
        "id is not null and size(array_compact(vector)) = size(vector)"
        " and greatest(array_max(vector), -array_min(vector)) between 4.9e-324d and 1.797e308d"
    )
    fingerprint = struct(*(xxhash64(lit(salt), "vector").alias(salt) for salt in "ab"))
    vectors_df = vectors_df.withColumn("fingerprint", when(is_valid, fingerprint))
    distinct_df = (
        vectors_df.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("n"),
            first("vector").alias("vector"),
        )
    )
    distinct_df = staged(distinct_df.withColumn("node", monotonically_increasing_id()))

    routed_df = staged(_route_vectors(distinct_df, join))
    edges_df = staged(
        _find_edges_by_tile(routed_df, join).union(_find_dense_cluster_edges(routed_df))
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    matched_df = distinct_df.join(degrees_df, "node", "left").filter(
        "n > 1 or n_links > 0"
    )
    n_links = (coalesce("n_links", lit(0)) + col("n") - 1).alias("n_links")
    canonical_df = matched_df.select("fingerprint", col("id").alias("other"), n_links)
    match_counts_df = staged(
        vectors_df.join(canonical_df, "fingerprint", "left").select(
            "id", "other", "n_links"
        )
    )
    components_df = connected_components(
        edges_df.select("id", "other").union(match_counts_df.select("id", "other"))
    )
    component_id = coalesce("component_id", "id")
    return match_counts_df.join(components_df, "id", "left").select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _route_vectors(distinct_df: DataFrame, join: PigeonholeJoin) -> DataFrame:
    (n_elements,) = distinct_df.agg(F.sum(size("vector"))).first()
    sample_weight = math.ceil((n_elements or 1) / join.sample_components)
    sample_weight = max(sample_weight, join.cell_rows // _SAMPLED_PER_CELL)
    sample = (
        distinct_df.filter(pmod("fingerprint.a", lit(sample_weight)) == 0)
        .select("vector")
        .toArrow()
    )
    layouts = {
        matrix.shape[1]: _IndexLayout(join, matrix, sample_weight)
        for _, matrix in _group_by_dimension(sample)
    }

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _group_by_dimension(batch):
                layout = layouts.get(vectors.shape[1]) or _IndexLayout(
                    join, vectors[:0]
                )
                columns = dict(zip(rows.column_names, rows.columns))
                yield pa.record_batch(columns | layout.route(vectors))

    vectors_df = distinct_df.drop("fingerprint")
    return vectors_df.mapInArrow(
        route_partition, f"{vectors_df.schema.toDDL()}, {_ROUTED}"
    )


def _find_edges_by_tile(routed_df: DataFrame, join: PigeonholeJoin) -> DataFrame:
    exploded_df = routed_df.select("*", inline("routes")).select(
        struct(size("grid").alias("dimension"), "block", "cell", "crowd").alias(
            "group"
        ),
        *("id", "node", "n", "vector", "grid", "is_home"),
        lit(1).alias("load"),
        expr("crowd = 0 or not is_home").alias("is_probe"),
        col("is_home").alias("is_target"),
    )
    return compare_in_tiles(exploded_df, join.link, _FOUND, join.tile_rows)


def _find_dense_cluster_edges(routed_df: DataFrame) -> DataFrame:
    cluster_keys = ["dimension", "own_crowd"]
    members_df = routed_df.filter("own_crowd > 0").withColumn("dimension", size("grid"))
    clusters_df = members_df.groupBy(*cluster_keys).agg(
        F.sum("n").alias("size"), F.min("id").alias("other")
    )
    return join_lookup(members_df, clusters_df, cluster_keys).selectExpr(
        "node", "size - n as n_links", "id", "other"
    )


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Group rows by vector dimension and yield each group with its vectors as a float64 matrix.

    Each vector is scaled by a power of two, which preserves cosine similarity and keeps its squared
    norm from overflowing or underflowing.
    """
    lengths = pc.list_value_length(rows["vector"])
    dimensions = lengths.unique().to_pylist()
    for dimension in dimensions:
        group = (
            rows if len(dimensions) == 1 else rows.filter(pc.equal(lengths, dimension))
        )
        matrix = (
            flatten_lists(group["vector"])[0].reshape(-1, dimension).astype(np.float64)
        )
        _, exponents = np.frexp(np.maximum(matrix.max(axis=1), -matrix.min(axis=1)))
        yield group, np.ldexp(matrix, -exponents[:, None], out=matrix)
