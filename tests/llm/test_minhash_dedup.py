"""Test MinHash deduplication against a brute-force pairwise comparison."""

import random
import re
from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from gablemark.llm import minhash_dedup
from gablemark.llm.minhash_dedup import (
    MinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from gablemark.llm.shingles import count_overlaps, shingle_sets
from tests.llm.support import (
    count_compared_pairs,
    sort_rows,
    find_connected_components,
    collect_sorted_tuples,
)

DOCS_SCHEMA = "doc_id long, text string"
STRICT_MINHASH = MinHash(threshold=0.85)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_dedup(rows, threshold):
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    min_jaccard = Fraction(str(threshold))
    component_ids = find_connected_components(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(doc_shingles, 2)
        if a and b and len(a & b) >= min_jaccard * len(a | b)
    )
    return sort_rows(
        (k, len(s), component_ids.get(k, k), component_ids.get(k, k) == k)
        for k, s in doc_shingles
    )


def random_words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 2))
    return words


def make_near_duplicate_docs(seed):
    """Generate copies at varying edit distances, edit chains and short texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for length, n_copies in [(8, 10), (30, 20), (70, 40), (200, 120), (900, 15)]:
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 40))
            for _ in range(n_copies)
        ]
    texts.append(random_words(rng, 120))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    passage = random_words(rng, 60)
    texts += [random_words(rng, rng.randint(0, 40)) + passage for _ in range(80)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "minhash", [STRICT_MINHASH, MinHash(0.6, sketch_size=32)], ids=["strict", "loose"]
)
def test_clusters_match_brute_force(table, minhash):
    rows = make_near_duplicate_docs(1)
    result_df = cluster_near_duplicates(table(DOCS_SCHEMA, rows), minhash)
    assert collect_sorted_tuples(result_df) == brute_force_dedup(
        rows, minhash.threshold
    )


def test_large_groups_in_small_tiles_match_brute_force(table, as_if_huge):
    rows = make_near_duplicate_docs(2)
    result_df = cluster_near_duplicates(
        table(DOCS_SCHEMA, rows), replace(STRICT_MINHASH, tile_load=4000)
    )
    assert collect_sorted_tuples(result_df) == brute_force_dedup(rows, 0.85)


@pytest.fixture
def compared_pairs(monkeypatch):
    return count_compared_pairs(minhash_dedup, monkeypatch)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    table, compared_pairs
):
    original = " ".join(random_words(random.Random(4), 150))
    docs_df = table(DOCS_SCHEMA, [(n, f"{original} copy{n}") for n in range(1500)])
    result_df = cluster_near_duplicates(
        docs_df, replace(STRICT_MINHASH, tile_load=20_000)
    )
    assert collect_sorted_tuples(result_df.select("component_id").distinct()) == [(0,)]
    assert sum(compared_pairs) < 1500 * 60


def test_shared_passage_in_long_documents_yields_no_candidate_pairs(
    table, compared_pairs
):
    rng = random.Random(5)
    passage = random_words(rng, 60)
    docs_df = table(
        DOCS_SCHEMA,
        [(n, " ".join(random_words(rng, 300) + passage)) for n in range(300)],
    )
    assert (
        cluster_near_duplicates(docs_df, STRICT_MINHASH).filter("not kept").count() == 0
    )
    assert sum(compared_pairs) == 0


def test_handles_edge_case_texts_and_pair_at_threshold(table):
    rng = random.Random(6)
    at_threshold, below_threshold, long_doc = (
        random_words(rng, n) for n in (24, 23, 120_000)
    )
    texts = [None, None, "", " \n\t", "One  Two", "one\x0btwo ", "two one", "É", "é"]
    texts += [
        "a " * 9,
        "a " * 5,
        "a " * 4,
        *map(
            " ".join,
            [at_threshold, at_threshold[:21], below_threshold, below_threshold[:20]],
        ),
    ]
    texts += map(
        " ".join,
        [long_doc, long_doc[9000:], long_doc[:60_000] + random_words(rng, 60_000)],
    )
    rows = list(enumerate(texts))
    actual = collect_sorted_tuples(
        cluster_near_duplicates(table(DOCS_SCHEMA, rows), STRICT_MINHASH)
    )
    assert actual == brute_force_dedup(rows, 0.85)
    assert [row[0] for row in actual if not row[3]] == [5, 10, 13, 17]


def test_handles_duplicate_ids_null_ids_and_column_collisions(table):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (None, "a"),
        (4, None),
        (4, "c"),
    ]
    docs_df = table(
        f"{DOCS_SCHEMA}, id string, kept string, row string",
        [(*r, "i", "k", "r") for r in rows],
    )
    assert collect_sorted_tuples(
        cluster_near_duplicates(docs_df), "doc_id", "component_id", "kept"
    ) == [
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
        (3, 1, False),
        *[(4, 4, True)] * 2,
        (None, None, True),
    ]
    expected = [(1, "a"), (4, "c"), (None, "a")]
    assert collect_sorted_tuples(drop_near_duplicates(docs_df)) == [
        (*row, "i", "k", "r") for row in expected
    ]


def test_empty_input_returns_no_rows(table):
    assert collect_sorted_tuples(drop_near_duplicates(table(DOCS_SCHEMA, []))) == []


def test_overlap_counts_are_exact_for_short_and_long_lists():
    texts = [text for _, text in make_near_duplicate_docs(7)]
    sets = shingle_sets(pa.array(texts), 5)
    reference_sets = list(map(shingles, texts))
    assert count_overlaps(sets, sets).tolist() == [
        [len(a & b) for b in reference_sets] for a in reference_sets
    ]
