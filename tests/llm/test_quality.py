"""Test the quality network's forward pass, gradients, chunk coverage and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from gablemark.llm.quality import fit_quality_classifier, score_quality
from gablemark.llm.quality_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    Chunks,
    QualityNetwork,
)
from gablemark.llm.queries import document_quality, read_table
from tests.llm.support import collect_sorted_tuples

DOCS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    shapes = (weights.shape for weights in QualityNetwork.untrained(rng))
    return QualityNetwork(*(0.2 * rng.standard_normal(shape) for shape in shapes))


def test_score_matches_naive_convolution_over_chunks(network):
    def compute_logit(chunk):
        symbols = [*chunk, *[256] * (CHUNK_BYTES - len(chunk))]
        windows = (
            symbols[start : start + FILTER_BYTES]
            for start in range(CHUNK_BYTES - FILTER_BYTES + 1)
        )
        max_pooled = np.max(
            [network.embedding[w].ravel() @ network.filters for w in windows], axis=0
        )
        hidden = (
            max_pooled + network.filter_bias
        ) @ network.hidden + network.hidden_bias
        return hidden.clip(0) @ network.output + network.output_bias[0]

    text = " ".join(map(str, range(100))).encode()
    mean_logits = [
        compute_logit("né".encode()),
        np.mean([compute_logit(text[start:][:128]) for start in (0, 120, -128)]),
    ]
    actual = network.probabilities(pa.array(["né", text.decode()]))
    assert actual.to_pylist() == pytest.approx(1 / (1 + np.exp(-np.array(mean_logits))))


@pytest.mark.parametrize("length", [5, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_sliding_window(length):
    data = bytes(np.random.default_rng(length).integers(33, 127, length, np.uint8))
    windows = (
        Chunks(pa.array([data.decode()])).windows(slice(None)).reshape(-1, FILTER_BYTES)
    )
    expected = {
        tuple(data[start : start + FILTER_BYTES])
        for start in range(length - FILTER_BYTES + 1)
    }
    assert expected <= set(map(tuple, windows.tolist()))


def test_gradients_match_finite_differences(network):
    texts, labels = pa.array(["plain words in a row", "$$$ ### !!!"]), np.array([1, 0])

    def compute_loss():
        probabilities = np.asarray(network.probabilities(texts))
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    rng = np.random.default_rng(2)
    for weights, gradient in zip(
        network, network.gradients(Chunks(texts).windows(slice(None)), labels)
    ):
        perturbation = 1e-7 * rng.standard_normal(weights.shape)
        base_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    scored_df = document_quality(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        collect_sorted_tuples(
            scored_df.filter("held_out").groupBy("quality").avg("predicted")
        )
    )
    assert positive_rates[1] > 0.98
    assert positive_rates[0] < 0.15


def test_handles_edge_case_rows_and_scores_long_text_without_truncation(table):
    # Synthetic high-quality and low-quality text.
    prose, spam = (
        "A plain sentence of words, and then another. ",
        "buy$$$ now### cheap%%% ",
    )
    rows = [(n, (spam, prose)[n % 2] * (n + 4)) for n in range(12)] + [
        (None, spam),
        (20, None),
    ]
    labels = [(n, n % 2) for n in range(12)] * 2 + [
        (None, 1),
        (20, 0),
        (0, None),
        (1, 7),
    ]
    network = fit_quality_classifier(
        table(DOCS_SCHEMA, rows), table(LABELS_SCHEMA, labels), steps=100
    )
    texts = [None, "", prose * 5, prose * 5, spam * 9, prose * 2000 + spam * 200_000]
    docs_df = table(
        f"{DOCS_SCHEMA}, quality_score string",
        [(n, t, "x") for n, t in enumerate(texts)],
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_quality(docs_df, network), "doc_id", "quality_score"
        )
    ]
    assert scores == pytest.approx([0, 0, 1, 1, 0, 0], abs=0.02)


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(table, labels, share):
    docs_df = table(DOCS_SCHEMA, [(1, "one"), (2, "two")])
    network = fit_quality_classifier(docs_df, table(LABELS_SCHEMA, labels))
    assert [
        row[2] for row in collect_sorted_tuples(score_quality(docs_df, network))
    ] == pytest.approx([share] * 2)
    assert score_quality(table(DOCS_SCHEMA, []), network).count() == 0
