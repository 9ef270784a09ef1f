"""Pre-tokenization: split texts into the words that a byte-level BPE model encodes independently."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from gablemark.llm.arrays import to_string_array, flatten_strings

# Split pattern of the ByteLevel pre-tokenizer when `use_regex` is set.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
# Vocabulary character for each byte: printable bytes map to themselves, the rest to U+0100 and up.
BYTE_CHARACTERS = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)
_CHARACTER_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
}

# Prefix that distinguishes added tokens from regular words. This byte never occurs in UTF-8.
ADDED_TOKEN_MARKER = b"\xff"

_NON_LATIN_PATTERN = r"[^\x00-\x{24F}]"
_COLLAPSIBLE_SPACE_PATTERN = r"  |[\t-\r\x{85}\x{A0}]"
_COLLAPSE_SPACES_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


def split_phrases(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before whitespace that follows a word; return the phrases and the count per text.

    No token spans these boundaries, so phrases can be deduplicated and encoded independently.
    """
    data, offsets = flatten_strings(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    # No UTF-8 whitespace character ends in one of these bytes.
    ends_word = ((prev_bytes > 0x20) & (prev_bytes < 0x7F)) | (prev_bytes >= 0xB0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_word & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_string_array(data, boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )


class WordSplitter:
    """Applies the added tokens, normalizer and pre-tokenizer of a tokenizer file.

    Latin text is split directly. For other scripts, Unicode versions disagree on letters and marks,
    so splitting falls back to the ``tokenizers`` library, whose Unicode tables the file targets.
    """

    def __init__(self, spec: Mapping[str, Any]):
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        for token in spec["added_tokens"]:
            options = (
                token[name]
                for name in ("single_word", "lstrip", "rstrip", "normalized")
            )
            if any(options) or re.search(r"\s", token["content"]):
                raise ValueError(f"Unsupported added token: {token}")
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        steps = _get_steps(spec["normalizer"], "normalizers")
        self._lowers = {"type": "Lowercase"} in steps
        self._collapses = _COLLAPSE_SPACES_NORMALIZER in steps
        if len(steps) != self._lowers + self._collapses + ({"type": "NFC"} in steps):
            raise ValueError(f"Unsupported normalizer: {steps}")
        self._pattern = regex.compile(
            _get_word_pattern(_get_steps(spec["pre_tokenizer"], "pretokenizers"))
        )
        empty_vocab_spec = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps({**spec, **empty_vocab_spec}))

    def words(self, phrases: pa.Array) -> tuple[pa.Array, list[int]]:
        """Return the UTF-8 bytes of all words and prefixed added tokens, and the count per phrase."""
        fallback_patterns = [_NON_LATIN_PATTERN, *map(re.escape, self.added)]
        if self._collapses:
            phrases = pc.replace_substring(phrases, "\n", " ")
            fallback_patterns.append(_COLLAPSIBLE_SPACE_PATTERN)
        needs_fallback = pc.match_substring_regex(phrases, "|".join(fallback_patterns))
        simple_phrases = pc.if_else(needs_fallback, "", phrases).to_numpy(
            zero_copy_only=False
        )
        phrase_words = list(
            map(
                self._pattern.findall,
                map(str.lower, simple_phrases) if self._lowers else simple_phrases,
            )
        )
        for index, phrase in zip(
            np.flatnonzero(needs_fallback), phrases.filter(needs_fallback).to_pylist()
        ):
            phrase_words[index] = list(self._words_of_unusual(phrase))
        return pa.array(list(chain.from_iterable(phrase_words)), pa.binary()), list(
            map(len, phrase_words)
        )

    def _words_of_unusual(self, phrase: str) -> Iterator[bytes]:
        for index, part in enumerate(self._added_pattern.split(phrase)):
            if index % 2:
                yield ADDED_TOKEN_MARKER + part.encode()
                continue
            if self._library.normalizer is not None:
                part = self._library.normalizer.normalize_str(part)
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(part):
                yield word.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def _get_steps(
    component: Mapping[str, Any] | None, steps_key: str
) -> list[Mapping[str, Any]]:
    return [] if component is None else component.get(steps_key, [component])


def _get_word_pattern(steps: list[Mapping[str, Any]]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not any(
            re.search(r"\S\s", word)
            for word in regex.findall(pattern, "a\n1 !\n\n. b ")
        ):
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")
