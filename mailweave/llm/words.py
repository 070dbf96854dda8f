"""Vectorized tokenization and 64-bit word hashing for batches of texts."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mailweave.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    parent_indices,
    ranges,
)

SPACE = 0x20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: bytes) -> bytes:
    """Build a table that lowercases A-Z and maps bytes matching the regex `separators` to spaces."""
    return re.sub(separators, b" ", bytes(range(256)).lower())


NOT_WHITE_SPACE = make_translation_table(rb"[\x09-\x0d]")
LETTERS_AND_DIGITS = make_translation_table(rb"[^a-z0-9\x80-\xff]")
LETTERS = make_translation_table(rb"[^a-z\x80-\xff]")


class Words(NamedTuple):
    """A tokenized batch of texts, with words indexed consecutively across the batch."""

    data: np.ndarray
    """The normalized bytes of the texts, with a space after each text."""
    text_starts: np.ndarray
    """The start offset of each text in `data`."""
    edges: np.ndarray
    """Word ``i`` is ``data[edges[2 * i] : edges[2 * i + 1]]``."""
    bounds: np.ndarray
    """Text ``t`` contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive)."""
    hashes: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Normalize `texts` with a table from `make_translation_table` and split on spaces."""
        raw_bytes, byte_offsets = flatten_bytes(texts)
        padded = np.insert(raw_bytes, byte_offsets[1:], SPACE).tobytes() + b" " * 8
        data = np.frombuffer(padded.translate(translation_table), np.uint8)
        text_starts = byte_offsets + np.arange(len(byte_offsets))
        edges = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        word_starts = edges[::2].copy()
        hashes = _hash_byte_ranges(data, word_starts, edges[1::2] - word_starts)
        return cls(
            data, text_starts, edges, np.searchsorted(word_starts, text_starts), hashes
        )

    def text_nos(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(np.diff(self.bounds))

    def words_left(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.hashes)
        )

    def spellings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the normalized bytes of the words at `word_indices`."""
        words_and_separators = binary_array(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_separators.take(2 * word_indices)

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hash the first `size` bytes of each word."""
        starts = self.edges[::2]
        return _hash_byte_ranges(
            self.data, starts, np.minimum(self.edges[1::2] - starts, size)
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the window of `width` words starting at each word, ignoring text boundaries."""
        padded = np.append(self.hashes, np.zeros(width, np.uint64))
        return combine_hashes([padded[i : i + len(self.hashes)] for i in range(width)])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, width and hash of each shingle.

        A non-empty text with fewer than `width` words produces a single shingle.
        """
        word_counts = np.diff(self.bounds)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = ranges(self.bounds[:-1], shingle_counts)
        widths = np.repeat(np.minimum(word_counts, width), shingle_counts)
        hashes = self.window_hashes(width)[starts]
        for short_width in np.unique(
            word_counts[(word_counts > 0) & (word_counts < width)]
        ):
            short_indices = sizes_to_offsets(shingle_counts)[:-1][
                word_counts == short_width
            ]
            hashes[short_indices] = combine_hashes(
                self.hashes[starts[short_indices] + np.c_[:short_width]]
            )
        return starts, widths, hashes


def combine_hashes(word_hashes: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Combine each sequence of word hashes into one hash. The input has one row per position."""
    combined = word_hashes[0].copy()
    for row in word_hashes[1:]:
        combined *= GOLDEN_RATIO_64
        combined += row
    return combined


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash byte ranges of `data` in 8-byte blocks. `data` must end with 8 bytes of padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix(uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_indices = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_indices] - 1) // 8
    range_indices = np.repeat(long_indices, tail_counts)
    offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
    tails = (
        uint64_view[starts[range_indices] + offsets]
        & LOW_BYTE_MASKS[np.minimum(sizes[range_indices] - offsets, 8)]
    )
    tails = mix(tails + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_indices] += np.add.reduceat(tails, sizes_to_offsets(tail_counts)[:-1])
    return mix(hashes + sizes.astype(np.uint64) * GOLDEN_RATIO_64)
