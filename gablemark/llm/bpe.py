"""Byte-pair encoding (BPE) with vectorized merge rounds, and decoding."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gablemark.llm.arrays import (
    to_list_array,
    to_struct_array,
    find,
    flatten_strings,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
)
from gablemark.llm.bpe_words import (
    ADDED_TOKEN_MARKER,
    BYTE_CHARACTERS,
    WordSplitter,
    split_phrases,
)
from gablemark.llm.frames import column, apply_text_udf, with_struct_fields

_NO_MERGE = np.iinfo(np.int32).max


class BpeTokenizer:
    """Byte-level BPE tokenizer that reads the Hugging Face ``tokenizers`` file format.

    Output matches that library's ``encode(text, add_special_tokens=False)`` without truncation or
    padding, and its ``decode(ids, skip_special_tokens=False)``. Raises ``ValueError`` if the file
    specifies an unsupported step.
    """

    def __init__(self, spec: Mapping[str, Any]):
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        is_plain_bpe = model["type"] == "BPE" and not any(
            map(model.get, unsupported_options)
        )
        if not is_plain_bpe or decoder not in (None, "ByteLevel"):
            raise ValueError(
                "Only plain byte-level BPE models and decoders are supported"
            )
        self._splitter = WordSplitter(spec)
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = np.array([vocabulary[c] for c in BYTE_CHARACTERS], np.int32)
        self._final_ids = np.array(
            [vocabulary[c + word_suffix] for c in BYTE_CHARACTERS], np.int32
        )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left, right, self._merged_ids = np.array(merges, np.int32).reshape(-1, 3).T
        _validate_merge_order(
            left, right, self._merged_ids, max(vocabulary.values()) + 1
        )
        keys = _pair_keys(left, right)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]

        id_to_token = {
            i: token for token, i in {**vocabulary, **self._splitter.added}.items()
        }
        self._joins_bytes = decoder == "ByteLevel"
        to_bytes = _token_to_bytes if self._joins_bytes else str.encode
        self._spellings = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 2)
            ],
            pa.binary(),
        )

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> BpeTokenizer:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ".")) / name
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Null text produces an empty list."""
        phrases, phrases_per_text = split_phrases(texts)
        indexed_phrases = phrases.dictionary_encode()
        words, words_per_phrase = self._splitter.words(indexed_phrases.dictionary)
        words = words.dictionary_encode()
        word_tokens = self._encode_words(words.dictionary)
        phrase_tokens = _concat_parts(
            *word_tokens, np.asarray(words.indices), words_per_phrase
        )
        return to_list_array(
            *_concat_parts(
                *phrase_tokens, np.asarray(indexed_phrases.indices), phrases_per_text
            )
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each id list, skipping null and unknown ids. A null list gives an empty string."""
        # The last lookup entry is a null sentinel for all out-of-vocabulary ids.
        unknown_id = len(self._spellings) - 1
        ids = np.asarray(token_ids.flatten().fill_null(unknown_id))
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        lengths = np.asarray(pc.list_value_length(token_ids).fill_null(0))
        if tokens.null_count:
            lengths = np.diff(
                lengths_to_offsets(np.asarray(tokens.is_valid()))[
                    lengths_to_offsets(lengths)
                ]
            )
        token_lists = to_list_array(tokens.drop_null(), lengths)
        if not self._joins_bytes:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        texts = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and the token count per word."""
        is_added = pc.starts_with(words, ADDED_TOKEN_MARKER)
        added_tokens = (
            token[1:].decode() for token in words.filter(is_added).to_pylist()
        )
        data, offsets = flatten_strings(pc.if_else(is_added, ADDED_TOKEN_MARKER, words))
        lengths = np.diff(offsets)
        last_indices = offsets[1:] - 1
        symbols = self._inner_ids[data]
        symbols[last_indices] = self._final_ids[data[last_indices]]
        symbols[last_indices[np.asarray(is_added)]] = [
            self._splitter.added[token] for token in added_tokens
        ]
        symbols, word_ids = self._merge(
            symbols, element_row_indices(lengths).astype(np.int32)
        )
        return symbols, np.bincount(word_ids, minlength=len(words))

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's lowest-ranked pair per round. Fully merged words skip later rounds."""
        finished = [(symbols[:0], word_ids[:0])]
        # Cache the rank of the pair starting at each symbol; refresh it only when the pair changes.
        ranks = np.empty(len(symbols), np.int32)
        is_stale = np.ones(len(symbols), bool)
        while len(symbols):
            is_word_end = np.append(word_ids[1:] != word_ids[:-1], True)
            ranks[is_stale] = _NO_MERGE
            stale_indices = np.flatnonzero(is_stale & ~is_word_end)
            has_merge, positions = find(
                self._keys,
                _pair_keys(symbols[stale_indices], symbols[stale_indices + 1]),
            )
            ranks[stale_indices[has_merge]] = self._ranks[positions]

            offsets = np.flatnonzero(np.append(True, is_word_end))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_indices] = self._merged_ids[ranks[merge_indices]]
            is_stale[:] = False
            is_stale[merge_indices] = is_stale[merge_indices - 1] = True
            is_active[merge_indices + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            is_stale = is_stale[active]
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]


def encode_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    text_col: str = "text",
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize the full text of each row into ``token_ids``, without a shuffle.

    If ``and_decode`` is set, also add ``decoded_text`` in the same pass to show where tokenization
    is lossy. Null or empty text produces no tokens. Duplicate rows are each encoded, and existing
    columns with the output names are overwritten.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        decoded = {"decoded_text": tokenizer.decode(ids)} if and_decode else {}
        return to_struct_array(token_ids=ids, **decoded)

    return_schema = "token_ids array<int>" + (
        ", decoded_text string" if and_decode else ""
    )
    return with_struct_fields(
        docs, apply_text_udf(docs, text_col, encode, return_schema)
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer: BpeTokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded_text``, skipping null and unknown ids. A null list decodes to ''."""

    def decode(token_ids: pa.Array) -> pa.Array:
        return tokenizer.decode(token_ids)

    return encoded_df.withColumn(
        "decoded_text", arrow_udf(decode, "string")(column(ids_col))
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _validate_merge_order(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, vocab_size: int
) -> None:
    """Check that no merge enables an earlier one, so a word's identical pairs can merge at once."""
    ranks = np.arange(len(merged))
    creation_ranks = np.full(vocab_size, -1)
    np.maximum.at(creation_ranks, merged, ranks)
    if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
        raise ValueError(
            "Every merge must come after the merges that make its two parts"
        )


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in "aaaa"), from left to right."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) % 2 == 0]


def _concat_parts(
    ids: np.ndarray,
    lengths: np.ndarray,
    part_indices: np.ndarray,
    parts_per_row: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the token ids of each row's parts; return the flattened ids and row lengths."""
    sizes = lengths[part_indices]
    row_offsets = lengths_to_offsets(sizes)[lengths_to_offsets(parts_per_row)]
    return ids[
        concat_ranges(lengths_to_offsets(lengths)[part_indices], sizes)
    ], np.diff(row_offsets)


def _token_to_bytes(name: str) -> bytes:
    byte_values = [BYTE_CHARACTERS.find(character) for character in name]
    return name.encode() if -1 in byte_values else bytes(byte_values)
