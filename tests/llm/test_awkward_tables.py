"""Test each query and the pipeline on empty tables and synthetic ones with nulls and duplicates."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from gablemark.llm import queries
from gablemark.session import create_small_dataframe
from tests.llm.support import collect_sorted_tuples

PROSE = "The river rose all night, and the town held."
PAGE = f"<article>{PROSE}</article>"
CONFLICTING_COLUMNS = (
    "id label size score rank held_out kept target draw value payload my.column".split()
)
TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string",
        [(1, PROSE, "en", "a"), (1, PROSE, "en", "a"), (4, "", None, "b"), (None,) * 4],
    ),
    "labels": ("doc_id long, quality int", [(1, 1), (1, 1), (4, 0), (None, None)]),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(0, [1.0]), (1, [0.5]), (1, [0.5]), (100, [math.nan]), (None, None)],
    ),
    "pages": (
        "page_id long, url string, html string",
        [(1, "u", PAGE), (1, "u", PAGE), (2, "v", ""), (None,) * 3],
    ),
}
EXPECTED = {
    queries.nearest_vectors: (
        ["rank", "vec_id", "score"],
        [(1, 1, 2**19), (2, 1, 2**19)],
    ),
    queries.source_mix: (
        ["doc_id", "target", "taken"],
        [(1, 27, 9), (1, 27, 18), (4, 0, 0), (None, 0, 0)],
    ),
    queries.page_texts: (
        ["page_id", "text"],
        [(1, PROSE), (1, PROSE), (2, ""), (None, "")],
    ),
    queries.text_duplicates: (
        ["component_id", "n_shingles"],
        [(1, 5), (1, 5), (4, 0), (None, 0)],
    ),
    queries.document_languages: (["lang_pred"], [("en",), ("en",), ("und",), ("und",)]),
    queries.vector_duplicates: (
        ["component_id", "n_links"],
        [*[(0, 2)] * 3, (100, 0), (None, 0)],
    ),
    queries.token_round_trip: (
        ["doc_id", "n_tokens"],
        [(1, 11), (1, 11), (4, 0), (None, 0)],
    ),
    queries.document_quality: (
        ["doc_id", "predicted"],
        [(1, 1), (1, 1), (4, 0), (None, 0)],
    ),
    queries.archive_round_trip: (
        ["page_id", "payload_bytes", "refers_to"],
        [(1, len(PAGE), 1), (1, len(PAGE), None), (2, 0, None), (None, 0, 2)],
    ),
    corpus_pipeline.run: (["doc_id", "n_tokens", "`my.column`"], [(1, 11, "mine")]),
}


@pytest.fixture(scope="module", params=["awkward", "empty"])
def results(spark, request, tmp_path_factory):
    """Collect each query's rows concurrently, since a single query leaves most cores idle."""
    data_dir = tmp_path_factory.mktemp(request.param)
    for name, (schema, rows) in TABLES.items():
        df = create_small_dataframe(
            spark, rows if request.param == "awkward" else [], schema
        )
        extra_cols = (lit("mine").alias(column) for column in CONFLICTING_COLUMNS)
        df.select("*", *extra_cols).write.parquet(f"{data_dir}/{name}.parquet")

    def run_query(query):
        return collect_sorted_tuples(query(spark, str(data_dir)), *EXPECTED[query][0])

    with ThreadPoolExecutor(max_workers=5) as pool:
        return request.param, {
            query: pool.submit(run_query, query) for query in reversed(EXPECTED)
        }


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(results, query):
    scenario, futures = results
    assert futures[query].result() == (
        EXPECTED[query][1] if scenario == "awkward" else []
    )
