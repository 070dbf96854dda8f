"""Vectorized pre-tokenizer that splits a batch of texts into words that BPE merges can't cross."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex

from mailweave.llm import arrays

# The pre-tokenization pattern that the BPE rank files were built with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
CHAR_CLASS_PATTERN = r"(?s)(\s)|(\p{L})|(\p{N})|(.)"
WHITESPACE_CLASS = 1


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all `SPLIT_PATTERN` matches as a binary array, and each text's offsets into it."""
    data, text_offsets = arrays.flatten_bytes(texts)
    classes = _byte_classes(data)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run. If it is a space, it prefixes the next word.
    is_whitespace = classes == WHITESPACE_CLASS
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    is_word_start[run_ends + 1] = data[run_ends] != ord(" ")
    while (is_continuation := data[run_ends] >> 6 == 0b10).any():
        run_ends -= is_continuation
    is_word_start[run_ends] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    word_offsets = np.flatnonzero(is_word_start)
    return arrays.binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the `CHAR_CLASS_PATTERN` group that its character matches."""
    classify = regex.compile(CHAR_CLASS_PATTERN).match
    lookup_table = bytes(classify(chr(byte)).lastindex for byte in range(256))
    classes = np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)

    non_ascii = np.flatnonzero(data >= 0x80)
    offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    chars = arrays.binary_array(data[non_ascii], offsets).dictionary_encode()
    unique_chars = (
        char.decode(errors="replace") for char in chars.dictionary.to_pylist()
    )
    char_classes = [classify(char).lastindex for char in unique_chars]
    classes[non_ascii[offsets[0] :]] = np.repeat(
        np.array(char_classes, np.uint8)[chars.indices], np.diff(offsets)
    )
    return classes
