"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its training sample. A byte is encoded in the
longest context it was observed in, plus an escape cost for each longer context (method C, with
exclusion). The model is static and predicts the language with the shortest code length for a text.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from gablemark.llm.arrays import to_struct_array, find, flatten_strings
from gablemark.llm.frames import column, apply_text_udf, with_struct_fields
from gablemark.llm.labelled_sample import sample_labelled_texts
from gablemark.sources import storage

UNDETERMINED = "und"

_WINDOW_BYTES = 2**19
# Code lengths are summed as integer multiples of this unit, so sums do not depend on batching.
_BIT_FRACTION = 2.0**-24
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for one context length. An n-gram packs a context and the next byte (low byte)."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Static PPM model for one language, built from its highest-order n-gram counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.counted = np.array([grams, counts], np.int64)
        self._levels: list[_ContextLevel] = []
        # The order -1 fallback is a uniform distribution over all 256 bytes.
        lower_grams = np.zeros(1, np.int64)
        lower_probs = np.array([1 / 256])
        for length in range(order + 1):
            level_grams, gram_idx = np.unique(
                _last_bytes(grams, length + 1), return_inverse=True
            )
            level_counts = np.bincount(gram_idx, counts, len(level_grams))
            contexts, context_idx, n_symbols = np.unique(
                level_grams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, level_counts, len(contexts)) + n_symbols
            probs = level_counts / totals[context_idx]
            # An escape excludes this context's bytes, so renormalize the lower order without them.
            excluded_probs = lower_probs[
                np.searchsorted(lower_grams, _last_bytes(level_grams, length))
            ]
            backoff_weights = (
                n_symbols
                / totals
                / (1 - np.bincount(context_idx, excluded_probs, len(contexts)))
            )
            self._levels.append(
                _ContextLevel(
                    level_grams, -np.log2(probs), contexts, -np.log2(backoff_weights)
                )
            )
            lower_grams, lower_probs = level_grams, probs

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_bytes(grams[pending], length + 1)
            is_seen, positions = find(level.grams, suffixes)
            bits[pending[is_seen]] += level.gram_bits[positions]
            pending = pending[~is_seen]
            has_context, positions = find(level.contexts, suffixes[~is_seen] >> 8)
            bits[pending[has_context]] += level.escape_bits[positions]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    trees: Mapping[str, ContextTree]
    order: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the n-gram counts to a new JSON file, so later corpora are scored consistently."""
        counts_by_language = {
            language: tree.counted.tolist() for language, tree in self.trees.items()
        }
        storage.write_text(
            spark,
            path,
            json.dumps({"order": self.order, "languages": counts_by_language}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        payload = json.loads(storage.read_text(spark, path))
        trees = {
            language: ContextTree(*np.array(gram_counts, np.int64), payload["order"])
            for language, gram_counts in payload["languages"].items()
        }
        return cls(trees, payload["order"])

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return code lengths in bits as a matrix of shape ``(n_texts, n_languages)``."""
        totals = np.zeros((len(offsets) - 1, len(self.trees)), np.int64)
        for start in range(0, len(data), _WINDOW_BYTES):
            stop = min(start + _WINDOW_BYTES, len(data))
            # N-grams repeat often, so deduplicate them to avoid redundant tree lookups.
            gram_idx, grams = pd.factorize(
                _encode_ngrams(data, offsets, start, stop, self.order)
            )
            bounds = offsets.clip(start, stop) - start
            rows = np.flatnonzero(np.diff(bounds))
            for lang_idx, tree in enumerate(self.trees.values()):
                costs = np.rint(tree.bits(grams) / _BIT_FRACTION).astype(np.int64)
                totals[rows, lang_idx] += np.add.reduceat(
                    costs.take(gram_idx), bounds[rows]
                )
        return totals * _BIT_FRACTION

    def predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if self.trees and has_letter.any():
            data, offsets = normalize_to_bytes(texts.filter(has_letter))
            bits = self.code_lengths(data, offsets)
            # Include an 8-bits-per-byte baseline, so text that no tree can compress scores low.
            candidate_bits = np.column_stack([bits, 8.0 * np.diff(offsets)])
            likelihoods = np.exp2(
                candidate_bits.min(axis=1, keepdims=True) - candidate_bits
            )
            predictions[has_letter] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[has_letter] = likelihoods[:, :-1].max(axis=1) / likelihoods.sum(
                axis=1
            )
        return to_struct_array(
            lang_pred=pa.array(predictions, pa.string()), lang_score=scores
        )


def fit_language_model(
    docs_df: DataFrame,
    order: int = 3,
    rows_per_language: int = 2000,
    max_sample_bytes: int = 2**23,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a tree with contexts of up to ``order`` bytes for each non-null language in ``docs_df``.

    The sample is limited to ``rows_per_language`` distinct, untruncated texts per language and
    ``max_sample_bytes`` in total, which also bounds the model size. Each language's n-grams are
    counted in their own task. If there is no labelled text, the model is empty.
    """
    if not 0 <= order <= 6:
        raise ValueError(f"order must lie between 0 and 6, not {order}")

    def count_ngrams(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        data, offsets = normalize_to_bytes(sample["text"].combine_chunks())
        grams, counts = np.unique(
            _encode_ngrams(data, offsets, 0, len(data), order), return_counts=True
        )
        return pa.table(
            {"label": [key[0].as_py()], "grams": [grams], "counts": [counts]}
        )

    labelled_df = docs_df.select(
        column(text_col).cast("string").alias("text"),
        column(lang_col).cast("string").alias("label"),
    )
    counts_table = (
        sample_labelled_texts(labelled_df, rows_per_language, max_sample_bytes)
        .groupBy("label")
        .applyInArrow(
            count_ngrams, "label string, grams array<long>, counts array<long>"
        )
        .toArrow()
        .sort_by("label")
    )
    trees = {
        label.as_py(): ContextTree(
            np.asarray(grams.values), np.asarray(counts.values), order
        )
        for label, grams, counts in zip(*counts_table.columns)
    }
    return LanguageModel(trees, order)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` columns, computed on the full text without a shuffle.

    The score is the predicted language's probability among the trained languages and a raw 8-bit
    baseline, so it is near 0 for an unknown script. Ties go to the language that sorts first.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is
    empty. Duplicate rows get identical results, and existing output columns are overwritten.
    """
    result_schema = "lang_pred string, lang_score double"
    return with_struct_fields(
        docs_df,
        apply_text_udf(docs_df, text_col, model.predict, result_schema, _WINDOW_BYTES),
    )


def normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and text offsets, collapsing runs of ASCII non-letters to a space."""
    data, offsets = flatten_strings(pc.utf8_lower(texts))
    data = _LETTERS_ONLY[data]
    is_space = data == _SPACE
    follows_boundary = np.append(True, is_space)
    follows_boundary[offsets] = True
    is_extra_space = is_space & follows_boundary[:-1]
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _last_bytes(grams: np.ndarray, n: int) -> np.ndarray:
    return grams & (256**n - 1)


def _encode_ngrams(
    data: np.ndarray, offsets: np.ndarray, start: int, stop: int, order: int
) -> np.ndarray:
    """Pack each byte in ``data[start:stop]`` and its ``order`` preceding bytes into an integer.

    Each text is left-padded with 0xFF, which never occurs in UTF-8.
    """
    padded = np.concatenate(
        [np.zeros(max(7 - start, 0), np.uint8), data[max(start - 7, 0) : stop]]
    )
    grams = np.ndarray(stop - start, ">i8", padded, strides=(1,)).astype(np.int64)
    for i in range(order):
        pos = offsets[:-1] + i
        grams[pos[(pos < offsets[1:]) & (pos >= start) & (pos < stop)] - start] |= -(
            256 ** (i + 1)
        )
    return _last_bytes(grams, order + 1)
