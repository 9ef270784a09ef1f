"""Test exact top-k search against a brute-force Python implementation."""

import math
import random

import pytest

from gablemark.llm.top_k_search import quantize_to_sparse, top_k_search
from tests.llm.support import collect_sorted_tuples

SPARSE_VECTORS_SCHEMA = "id long, terms array<long>, weights array<long>"


def brute_force_top_k(queries, corpus, k):
    hits = []
    for query_id, terms, weights in sorted(queries):
        query_weights = dict(zip(terms, weights))
        scored = sorted(
            (
                -sum(
                    query_weights.get(term, 0) * weight for term, weight in zip(*vector)
                ),
                corpus_id,
            )
            for corpus_id, *vector in corpus
            if corpus_id != query_id
        )
        hits += [
            (query_id, rank, corpus_id, -neg_score)
            for rank, (neg_score, corpus_id) in enumerate(scored[:k], 1)
        ]
    return hits


@pytest.mark.parametrize(("n_terms", "tile_load"), [(6, 10**6), (6, 700), (400, 700)])
def test_matches_brute_force_on_dense_and_sparse_vectors_with_ties(
    table, n_terms, tile_load
):
    rng = random.Random(n_terms)
    corpus = []
    for corpus_id in rng.sample(range(-100, 400), 250):
        terms = rng.sample(range(n_terms), rng.randint(0, 6))
        corpus.append((corpus_id, terms, [rng.randint(-2, 2) for _ in terms]))
    queries = corpus[::3]
    result_df = top_k_search(
        table(SPARSE_VECTORS_SCHEMA, queries),
        table(SPARSE_VECTORS_SCHEMA, corpus),
        7,
        tile_load=tile_load,
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(queries, corpus, 7)


def test_quantization_rounds_down_and_drops_invalid_vectors(table):
    vectors = [[0.5, 0.0, -0.0001], None, [1.0, None], [math.nan], [-math.inf], []]
    rows = [(vec_id, vector, "clash", "clash") for vec_id, vector in enumerate(vectors)]
    embeddings_df = table(
        "vec_id long, embedding array<float>, id string, terms string", rows
    )
    assert collect_sorted_tuples(quantize_to_sparse(embeddings_df)) == [
        (0, [0, 2], [512, -1]),
        (5, [], []),
    ]


def test_handles_duplicate_and_malformed_rows(table):
    valid_rows = [
        (1, [0], [2]),
        (1, [0], [2]),
        (2, [0], [3]),
        (2, [0], [3]),
        (3, [], []),
    ]
    malformed_rows = [
        (None, [0], [9]),
        (4, None, [9]),
        (5, [0], [None]),
        (6, [0, 1], [9]),
    ]
    vectors_df = table(
        f"{SPARSE_VECTORS_SCHEMA}, score long, group long",
        [(*row, 0, 0) for row in valid_rows + malformed_rows],
    )
    result_df = top_k_search(
        vectors_df.filter("id = 1 or id is null or id > 3"), vectors_df
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 2, 6),
        (1, 2, 2, 6),
        (1, 3, 3, 0),
    ]


def test_allows_self_match_and_large_scores_are_exact_or_saturate(table):
    large_weight = 2**40
    vectors_df = table(
        SPARSE_VECTORS_SCHEMA,
        [
            (1, [0, 1], [large_weight, large_weight]),
            (2, [0, 1], [large_weight, 1 - large_weight]),
            (3, [0], [-large_weight]),
        ],
    )
    result_df = top_k_search(vectors_df.filter("id = 1"), vectors_df, skip_own=False)
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 1, 2**63 - 1),
        (1, 2, 2, large_weight),
        (1, 3, 3, -(2**63)),
    ]


def test_empty_queries_or_corpus_returns_no_rows(table):
    vectors_df = table(SPARSE_VECTORS_SCHEMA, [(1, [0], [1])])
    empty_df = table(SPARSE_VECTORS_SCHEMA, [])
    assert (
        collect_sorted_tuples(top_k_search(vectors_df, empty_df))
        == collect_sorted_tuples(top_k_search(empty_df, vectors_df))
        == []
    )
