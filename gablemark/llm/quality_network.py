"""A small byte-level convolutional network for text quality classification.

Each text is split into overlapping chunks that cover all of it. A chunk's bytes are embedded,
convolved with learned filters and max-pooled, and a hidden layer maps the result to a logit.
The text's probability is the sigmoid of its mean chunk logit.
"""

from __future__ import annotations

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession

from gablemark.llm.arrays import (
    flatten_strings,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
)
from gablemark.sources import storage

CHUNK_BYTES = 128
CHUNK_OVERLAP = 8
FILTER_BYTES = 5
EMBEDDING_SIZE = 8
N_FILTERS = 32
N_HIDDEN = 32

# Padding token for texts shorter than one chunk.
_PADDING = 256
_CHUNKS_PER_BATCH = 64
_BATCH_TEXTS_PER_LABEL = 24
_BATCH_CHUNKS_PER_TEXT = 2
_LEARNING_RATE = 0.01


class Chunks:
    """Chunk offsets for a batch of texts. Each text's last chunk is aligned to the text's end."""

    def __init__(self, texts: pa.Array):
        self._data, offsets = flatten_strings(texts)
        sizes = np.diff(offsets)
        stride = CHUNK_BYTES - CHUNK_OVERLAP
        last_start = np.maximum(sizes - CHUNK_BYTES, 0)
        self.per_text = np.where(sizes > 0, 1 + -(-last_start // stride), 0)
        self.text = element_row_indices(self.per_text)
        relative_starts = np.minimum(
            concat_ranges(0, self.per_text) * stride, last_start[self.text]
        )
        self._starts, self._stops = (
            offsets[self.text] + relative_starts,
            offsets[self.text + 1],
        )

    def windows(self, chunk_indices: np.ndarray | slice) -> np.ndarray:
        """Return sliding windows of tokens, indexed by position, chunk and filter offset."""
        positions = self._starts[chunk_indices] + np.arange(CHUNK_BYTES)[:, None]
        tokens = self._data.take(positions, mode="clip").astype(np.intp)
        tokens[positions >= self._stops[chunk_indices]] = _PADDING
        return sliding_window_view(tokens, FILTER_BYTES, axis=0)


class QualityNetwork(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> QualityNetwork:
        """Initialize random weights and a zero output layer, so that predictions start at 0.5."""

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return (scale * rng.standard_normal(shape)).astype(np.float32)

        n_inputs = FILTER_BYTES * EMBEDDING_SIZE
        return cls(
            embedding=init_weights(0.5, _PADDING + 1, EMBEDDING_SIZE),
            filters=init_weights(n_inputs**-0.5, n_inputs, N_FILTERS),
            filter_bias=init_weights(0, N_FILTERS) - 1,
            hidden=init_weights(N_FILTERS**-0.5, N_FILTERS, N_HIDDEN),
            hidden_bias=init_weights(0, N_HIDDEN),
            output=init_weights(0, N_HIDDEN),
            output_bias=init_weights(0, 1),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new JSON file, so that later corpora are scored consistently."""
        layers = {name: weights.tolist() for name, weights in self._asdict().items()}
        storage.write_text(spark, path, json.dumps(layers))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityNetwork:
        layers = json.loads(storage.read_text(spark, path))
        return cls(
            **{name: np.array(weights, np.float32) for name, weights in layers.items()}
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text, or 0 if the text is null or empty."""
        chunks = Chunks(texts)
        logits = np.zeros(len(chunks.text))
        for start in range(0, len(logits), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            pooled = (
                self._responses(chunks.windows(batch)).max(axis=0) + self.filter_bias
            )
            logits[batch] = self._activations(pooled) @ self.output + self.output_bias
        mean_logits = np.bincount(chunks.text, logits, len(texts)) / np.maximum(
            chunks.per_text, 1
        )
        return pa.array(np.where(chunks.per_text > 0, _sigmoid(mean_logits), 0.0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> QualityNetwork:
        """Return mean log loss gradients, given the same number of consecutive chunks per text."""
        feature_maps = self._responses(windows)
        max_positions = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0) + self.filter_bias
        activations = self._activations(pooled)
        logits = (activations @ self.output + self.output_bias).reshape(len(labels), -1)
        errors = _sigmoid(logits.mean(axis=1)) - labels
        d_logits = (np.repeat(errors, logits.shape[1]) / logits.size).astype(
            pooled.dtype
        )
        d_preactivations = np.outer(d_logits, self.output) * (activations > 0)
        d_pooled = d_preactivations @ self.hidden.T
        # Max pooling passes the gradient only to the window with each filter's highest response.
        tokens = windows[max_positions, np.arange(len(max_positions))[:, None]]
        inputs = self.embedding.take(tokens, axis=0).reshape(*max_positions.shape, -1)
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embedding_columns = [
            np.bincount(tokens.ravel(), d, len(self.embedding)) for d in d_inputs.T
        ]
        return QualityNetwork(
            embedding=np.column_stack(d_embedding_columns),
            filters=np.einsum("cfi,cf->if", inputs, d_pooled),
            filter_bias=d_pooled.sum(axis=0),
            hidden=pooled.T @ d_preactivations,
            hidden_bias=d_preactivations.sum(axis=0),
            output=activations.T @ d_logits,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(windows, axis=0)
        return inputs.reshape(*windows.shape[:2], -1) @ self.filters

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> QualityNetwork:
    """Train with Adam on class-balanced batches, resampling chunks at every step.

    The texts must not be empty. If either class is missing, the untrained network is returned.
    """
    rng = np.random.default_rng(seed)
    network = QualityNetwork.untrained(rng)
    rows_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, rows_by_label)):
        return network
    chunks = Chunks(texts)
    chunk_offsets = lengths_to_offsets(chunks.per_text)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(rows, _BATCH_TEXTS_PER_LABEL) for rows in rows_by_label]
        )
        text_indices = np.repeat(batch, _BATCH_CHUNKS_PER_TEXT)
        chunk_indices = chunk_offsets[text_indices] + rng.integers(
            chunks.per_text[text_indices]
        )
        grads = network.gradients(chunks.windows(chunk_indices), labels[batch])
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
