"""Test source mixing: targets against hand-computed values, and sampling against a full sort."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from gablemark.functions.hashing import uniform_draw
from gablemark.llm.queries import source_mix
from gablemark.llm.source_mixing import (
    assign_round_robin_weights,
    mix_sources,
    prose_ratio,
    explode_copies,
    word_count,
)
from gablemark.settings import SEED
from tests.llm.support import get_executed_plan, collect_sorted_tuples

DOCS_SCHEMA = "doc_id long, source string, size long, quality double"
WEIGHTS_SCHEMA = "source string, weight double"


def test_word_count_and_prose_ratio_on_edge_case_texts(table):
    texts = [None, "", " \t\x0b\r", "a\xa0b c\x0cd", "ab##", "word " * 200_000]
    text_col = col("text")
    texts_df = table("n long, text string", enumerate(texts))
    metrics = collect_sorted_tuples(
        texts_df.select("n", word_count(text_col), prose_ratio(text_col))
    )
    assert [row[1] for row in metrics] == [0, 0, 0, 3, 1, 200_000]
    assert [row[2] for row in metrics] == [None, None, 1, 0.75, 0.5, 1]


def test_round_robin_weights_follow_code_point_order_with_nulls_last(table):
    sources_df = table(
        "source string", [(s,) for s in ["b", None, "B", "é", "a10", "a2", "b"]]
    )
    assert dict(
        collect_sorted_tuples(assign_round_robin_weights(sources_df, (5, 2, 1)))
    ) == {
        "B": 5,
        "a10": 2,
        "a2": 1,
        "b": 5,
        "é": 2,
        None: 1,
    }


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(table):
    # Of 1500 words, a is allocated 937.5 (capped at 200); b is then allocated 866.7 (capped at 400).
    sizes = {"a": 100, "b": 200, None: 700}
    rows = [
        (n, s, 10, 1.0)
        for n, s in enumerate(s for s in sizes for _ in range(sizes[s] // 10))
    ]
    weights_df = table(WEIGHTS_SCHEMA, [("a", 5.0), ("b", 2.0), (None, 1.0)])
    mixed_df = mix_sources(table(DOCS_SCHEMA, rows), weights_df, 1.5, 2)
    totals_df = mixed_df.groupBy("source", "source_size", "target").agg(
        F.sum(expr("copies * size")), F.min("copies"), F.max("copies")
    )
    assert collect_sorted_tuples(totals_df) == [
        ("a", 100, 200, 200, 2, 2),
        ("b", 200, 400, 400, 2, 2),
        (None, 700, 900, 900, 1, 2),
    ]


def test_sample_is_prefix_of_each_source_sorted_by_sampling_key(table, as_if_huge):
    rng = random.Random(3)
    rows = [
        (n, rng.choice("aaabc"), rng.randint(0, 300), rng.choice([0.1, 1.0]))
        for n in range(3000)
    ]
    docs_df = table(DOCS_SCHEMA, rows).withColumn(
        "draw", uniform_draw(["doc_id", "quality"], SEED, "mix")
    )
    weights_df = table(WEIGHTS_SCHEMA, [("a", 2.0), ("b", 3.0), ("c", 1.0)])
    mixed_rows = mix_sources(
        docs_df.repartition(5), weights_df, 0.6, 4, quality_col="quality"
    ).collect()

    rows_by_source = defaultdict(list)
    for row in sorted(mixed_rows, key=lambda row: -math.log(row.draw) / row.quality):
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        epochs, remaining_budget = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        for row in source_rows:
            assert row.copies == epochs + (row.size / 2 < remaining_budget)
            remaining_budget -= row.size
    sampled_counts = Counter(row.quality for row in rows_by_source["a"] if row.copies)
    assert len(mixed_rows) == 3000
    assert sampled_counts[1.0] > 4 * sampled_counts[0.1] > 0


def test_handles_nulls_duplicates_unweighted_sources_and_column_collisions(table):
    rows = [(7, "same", 10, 1.0)] * 8 + [
        (None, None, 10, q) for q in (None, math.nan, -1, math.inf)
    ]
    rows += [(1, "empty", None, 1.0), (2, "empty", -5, 1.0), (3, "unweighted", 0, 1.0)]
    docs_df = table(
        f"{DOCS_SCHEMA}, key string, row string, Copies string",
        [(*r, "k", "r", "c") for r in rows],
    )
    weights_df = table(
        WEIGHTS_SCHEMA, [("same", 1.0), (None, 1.0), ("empty", 1.0), ("absent", 9.0)]
    )
    mixed_df = mix_sources(docs_df, weights_df, 0.5, quality_col="quality")
    assert mixed_df.columns == [
        *docs_df.columns[:-1],
        "source_size",
        "target",
        "copies",
    ]
    totals_df = mixed_df.groupBy("source", "key", "row").agg(
        count("*"), F.sum("copies")
    )
    assert collect_sorted_tuples(totals_df) == [
        ("empty", "k", "r", 2, 0),
        ("same", "k", "r", 8, 3),
        ("unweighted", "k", "r", 1, 0),
        (None, "k", "r", 4, 3),
    ]


def test_explode_copies_returns_one_row_per_copy(table):
    mixed_df = table("doc_id long, copies long", [(1, 0), (2, 1), (3, 2)])
    assert collect_sorted_tuples(explode_copies(mixed_df), "doc_id", "epoch") == [
        (2, 0),
        (3, 0),
        (3, 1),
    ]


def test_empty_input_returns_no_rows(table):
    docs_df = table(DOCS_SCHEMA, [])
    assert (
        mix_sources(docs_df, assign_round_robin_weights(docs_df, (5, 2, 1))).count()
        == 0
    )


def test_corpus_mix_meets_targets_and_is_deterministic(spark, medium_dir):
    mixed_df = source_mix(spark, medium_dir)
    totals_df = mixed_df.groupBy("source", "target").agg(
        F.sum("taken"), F.max("size"), F.sum("size")
    )
    _, targets, sampled_sizes, max_doc_sizes, source_sizes = zip(*totals_df.collect())
    assert sum(targets) == pytest.approx(1.5 * sum(source_sizes))
    assert all(
        abs(a - b) <= size / 2
        for a, b, size in zip(targets, sampled_sizes, max_doc_sizes)
    )
    assert mixed_df.filter("taken > 2 * size").count() == 0
    assert collect_sorted_tuples(mixed_df) == collect_sorted_tuples(
        source_mix(spark, medium_dir)
    )


def test_budget_cutoff_within_tied_keys_avoids_per_source_window(table, as_if_huge):
    rows = [(None, "web", 10, f"text {n}") for n in range(300)]
    docs_df = table("doc_id long, source string, size long, text string", rows)
    weights_df = table("source string, weight double", [("web", 1.0)])
    mixed_df, rerun_df = (
        mix_sources(docs_df.repartition(n), weights_df, 1.25) for n in (2, 5)
    )
    assert collect_sorted_tuples(mixed_df.groupBy("copies").count()) == [
        (1, 225),
        (2, 75),
    ]
    assert collect_sorted_tuples(mixed_df) == collect_sorted_tuples(rerun_df)
    assert "windowspecdefinition(source" not in get_executed_plan(mixed_df)
