"""Convert texts to sorted sets of hashed word shingles and count the overlaps between sets."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gablemark.llm.arrays import (
    to_list_array,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
    element_row_indices,
    slice_by_size,
    concat_ranges,
)

_PAIRS_PER_BATCH = 2**20
_POSTING_LISTS_PER_BATCH = 1024
# Posting lists that cover more than 1 / threshold of all pairs are counted by matrix product.
_DENSE_LIST_THRESHOLD = 512


@dataclass(frozen=True)
class HashSets:
    """Sets of 64-bit values, each sorted in ascending order, concatenated in one flat array."""

    values: np.ndarray
    sizes: np.ndarray

    def take(self, rows: np.ndarray) -> HashSets:
        sizes = self.sizes[rows]
        return HashSets(
            self.values[concat_ranges(lengths_to_offsets(self.sizes)[rows], sizes)],
            sizes,
        )

    def bottom(self, k: int) -> HashSets:
        """Return the bottom-k sketch (the ``k`` smallest values) of each set."""
        sizes = np.minimum(self.sizes, k)
        return HashSets(
            self.values[concat_ranges(lengths_to_offsets(self.sizes)[:-1], sizes)],
            sizes,
        )

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit hash of each set, used to identify identical sets."""
        bounds = pairwise(lengths_to_offsets(self.sizes).tolist())
        return pa.array(
            [xxhash.xxh3_128_digest(self.values[a:b]) for a, b in bounds], pa.binary()
        )

    def to_arrow(self) -> pa.Array:
        return to_list_array(self.values, self.sizes)


def shingle_sets(texts: pa.Array, width: int) -> HashSets:
    """Return the distinct hashed ``width``-word shingles of each text, after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words yields a single
    shingle of all its words, and a text with no words yields none.
    """
    word_hashes, n_words = _hash_words(texts)
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = _mix64(hashes + padded[offset : offset - width])
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    return _deduplicate_values(
        hashes[concat_ranges(starts[:-1], counts)].view(np.int64), counts
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word in 8-byte blocks and return the hashes and each text's word count."""
    data, offsets = flatten_strings(pc.ascii_lower(texts))
    # Insert a space before each text as a separator, and eight at the end to pad the final block.
    data = np.insert(data, np.append(offsets, [len(data)] * 7), ord(" "))
    is_whitespace = (data == ord(" ")) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    n_blocks = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(0, n_blocks)
    remaining_bytes = (np.repeat(lengths, n_blocks) - block_offsets).view(np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    blocks = uint64_view[np.repeat(starts, n_blocks) + block_offsets]
    blocks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    hashes = np.add.reduceat(
        _mix64(_mix64(blocks) + remaining_bytes), lengths_to_offsets(n_blocks)[:-1]
    )
    return hashes, np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def _deduplicate_values(values: np.ndarray, counts: np.ndarray) -> HashSets:
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_new = np.diff(values, prepend=0) != 0
    is_new[offsets[:-1][counts > 0]] = True
    return HashSets(values[is_new], np.diff(lengths_to_offsets(is_new)[offsets]))


def lists_to_sets(lists: pa.ChunkedArray) -> HashSets:
    return HashSets(*flatten_lists(lists))


def count_overlaps(left: HashSets, right: HashSets) -> np.ndarray:
    """Return the intersection size of each left set with each right set, using inverted indexes."""
    codes, values = pd.factorize(np.concatenate([left.values, right.values]))
    left_index = _InvertedIndex(codes[: len(left.values)], left.sizes, len(values))
    right_index = _InvertedIndex(codes[len(left.values) :], right.sizes, len(values))
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    n_pairs = left_index.lengths * right_index.lengths
    is_dense = n_pairs * _DENSE_LIST_THRESHOLD > counts.size

    sparse_codes = np.flatnonzero((n_pairs > 0) & ~is_dense)
    for batch in slice_by_size(n_pairs[sparse_codes], _PAIRS_PER_BATCH):
        rows, code_idx = left_index.members(sparse_codes[batch])
        columns, row_idx = right_index.members(sparse_codes[batch][code_idx])
        np.add.at(counts.reshape(-1), rows[row_idx] * counts.shape[1] + columns, 1)

    dense_codes = np.flatnonzero(is_dense)
    for start in range(0, len(dense_codes), _POSTING_LISTS_PER_BATCH):
        batch_codes = dense_codes[start : start + _POSTING_LISTS_PER_BATCH]
        counts += (
            left_index.matrix(batch_codes) @ right_index.matrix(batch_codes).T
        ).astype(np.int64)
    return counts


class _InvertedIndex:
    """Mapping from each value's code to the posting list of sets that contain it."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, n_values: int):
        self.lengths = np.bincount(codes, minlength=n_values)
        self._starts = lengths_to_offsets(self.lengths)
        self._sets = element_row_indices(sizes)[np.argsort(codes)]
        self._n_sets = len(sizes)

    def members(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets in the given posting lists, each with its list's index in ``codes``."""
        lengths = self.lengths[codes]
        return self._sets[
            concat_ranges(self._starts[codes], lengths)
        ], element_row_indices(lengths)

    def matrix(self, codes: np.ndarray) -> np.ndarray:
        incidence = np.zeros((self._n_sets, len(codes)), np.float32)
        incidence[self.members(codes)] = 1
        return incidence
