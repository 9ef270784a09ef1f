"""Exact top-k inner product search with term-at-a-time scoring."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    concat,
    desc,
    exists,
    floor,
    forall,
    lit,
    size,
    struct,
    transform,
    when,
)

from gablemark.llm.arrays import find, flatten_lists, element_row_indices
from gablemark.llm.frames import column
from gablemark.llm.tiles import compare_in_tiles
from gablemark.operators.ranking import top_per_group

_LONG = np.iinfo(np.int64)
# Score matrix cells per batch, sized to fit in the CPU cache.
_SCORE_CELLS = 2**17
# Fixed per-row overhead, added to the term count when computing tile load.
_ROW_LOAD = 16


def quantize_to_sparse(
    vectors: DataFrame,
    scale: float = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors to sparse ``(id, terms, weights)`` rows using ``floor(scale * x)``.

    A term is a component's index, and zero weights are omitted. Vectors that are null or contain
    a null or non-finite component are dropped.
    """
    rows = vectors.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<double>").alias("v"),
    )
    # Spark orders NaN above infinity, so this excludes both.
    finite = rows.filter(forall("v", lambda x: F.abs(x) < float("inf")))
    quantized = finite.select(
        "id", transform("v", lambda x: floor(x * scale)).alias("v")
    )
    return quantized.select(
        "id",
        array_compact(transform("v", lambda x, i: when(x != 0, i))).alias("terms"),
        array_remove("v", 0).alias("weights"),
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    tile_load: int = 2**19,
) -> DataFrame:
    """Return up to ``k`` top-scoring corpus rows per query as ``(query_id, rank, id, score)``.

    Both inputs are sparse integer rows ``(id, terms, weights)`` with unique terms per row. Query
    blocks are compared with corpus blocks, each of about ``tile_load`` terms. A task builds an
    inverted index of its corpus block, accumulates each query term's weighted postings into a dense
    score array, and selects the top ``k`` per query. Only those are shuffled and merged.

    Ties are broken by the smaller id, and rows with no shared term score 0. ``skip_own`` excludes
    rows with the query's id. Duplicate corpus rows are ranked separately; queries are deduplicated
    by id, keeping the smallest row. Scores saturate at the 64-bit limits. Rows containing any null,
    or with mismatched term and weight counts, are dropped; other columns are ignored.
    An empty input returns no rows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    min_row = F.min(struct("terms", "weights")).alias("row")
    unique_queries = (
        _drop_malformed_rows(queries).groupBy("id").agg(min_row).select("id", "row.*")
    )
    combined = unique_queries.withColumn("is_probe", lit(True)).unionByName(
        _drop_malformed_rows(corpus).withColumn("is_probe", lit(False))
    )
    rows = combined.withColumns(
        {
            "group": lit(0),
            "is_target": ~col("is_probe"),
            "load": size("terms") + _ROW_LOAD,
        }
    )
    search = partial(_search_tile, k=k, skip_own=skip_own)
    hits = compare_in_tiles(
        rows, search, "query_id long, id long, score long", tile_load
    )
    top_hits = top_per_group(hits, ["query_id"], [desc("score"), "id"], k)
    return top_hits.select("query_id", col("rank_no").alias("rank"), "id", "score")


def _drop_malformed_rows(rows: DataFrame) -> DataFrame:
    array_cols = ("terms", "weights")
    typed = rows.select(
        col("id").cast("long"), *(col(c).cast("array<long>") for c in array_cols)
    )
    has_null = exists(concat(*array_cols), lambda element: element.isNull())
    return typed.dropna().filter((size("terms") == size("weights")) & ~has_null)


class _Postings:
    """Inverted index mapping each term to the rows that contain it and their weights."""

    def __init__(self, rows: pa.Table):
        terms, lengths = flatten_lists(rows["terms"])
        weights, _ = flatten_lists(rows["weights"])
        order = np.argsort(terms, kind="stable")
        self.terms, starts = np.unique(terms[order], return_index=True)
        self._bounds = np.append(starts, len(terms))
        self._rows = element_row_indices(lengths)[order]
        self._weights = weights[order]
        squared_norms = np.bincount(self._rows, self._weights.astype(float) ** 2)
        self.greatest_norm = np.sqrt(squared_norms.max(initial=0))
        self.n_rows = len(rows)

    def of(self, term_idx: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self._bounds[term_idx], self._bounds[term_idx + 1])
        return self._rows[span], self._weights[span]


def _search_tile(
    queries: pa.Table, corpus: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    corpus = corpus.sort_by("id")
    ids = np.asarray(corpus["id"])
    postings = _Postings(corpus)
    batch_size = max(1, _SCORE_CELLS // len(ids))
    hits = []
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        for query_id, scores in zip(
            batch["id"].to_pylist(), _compute_scores(_Postings(batch), postings)
        ):
            candidates = (
                np.flatnonzero(ids != query_id) if skip_own else np.arange(len(ids))
            )
            top_idx = candidates[_top_k_indices(scores[candidates], k)]
            hits.append(
                (np.full(len(top_idx), query_id), ids[top_idx], scores[top_idx])
            )
    return pa.table(
        [np.concatenate(parts) for parts in zip(*hits)], ["query_id", "id", "score"]
    )


def _compute_scores(queries: _Postings, corpus: _Postings) -> np.ndarray:
    """Compute the inner product of every query with every corpus row."""
    # Partial sums are bounded by the product of the norms. Use Python ints if int64 could overflow.
    dtype = np.int64 if queries.greatest_norm * corpus.greatest_norm < 2**62 else object
    scores = np.zeros((queries.n_rows, corpus.n_rows), dtype)
    is_shared, positions = find(corpus.terms, queries.terms)
    for query_term_idx, corpus_term_idx in zip(np.flatnonzero(is_shared), positions):
        query_rows, query_weights = queries.of(query_term_idx)
        corpus_rows, corpus_weights = corpus.of(corpus_term_idx)
        if 4 * len(query_rows) * len(corpus_rows) < scores.size:
            scores[np.ix_(query_rows, corpus_rows)] += np.outer(
                query_weights.astype(dtype), corpus_weights
            )
        else:
            # For frequent terms, scatter each side into a dense vector so the update is contiguous.
            query_dense = np.zeros(queries.n_rows, dtype)
            corpus_dense = np.zeros(corpus.n_rows, dtype)
            query_dense[query_rows], corpus_dense[corpus_rows] = (
                query_weights,
                corpus_weights,
            )
            scores += np.outer(query_dense, corpus_dense)
    return scores.clip(_LONG.min, _LONG.max).astype(np.int64, copy=False)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]
