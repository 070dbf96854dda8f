"""The vectorised word splitter matches a regex reference implementation."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mailweave.llm import arrays
from mailweave.llm.words import NOT_WHITE_SPACE, Words
from tests.llm.corpus import words_of

TEXTS = st.lists(st.none() | st.text("aAb \n\x00é", max_size=40) | st.text(max_size=20))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_are_split_and_hashed_by_content(texts):
    words = Words.split(pa.array([None, *texts], pa.string())[1:], NOT_WHITE_SPACE)
    tokens = words.spellings(np.arange(len(words.hashes))).cast(pa.string()).to_pylist()
    tokens_by_text = [tokens[start:end] for start, end in pairwise(words.bounds)]
    assert tokens_by_text == list(map(words_of, texts))
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingles_do_not_cross_document_boundaries(texts):
    _, _, hashes = Words.split(pa.array(texts, pa.string()), NOT_WHITE_SPACE).shingles(
        3
    )
    expected = [
        tuple(words[start : start + 3])
        for words in filter(None, map(words_of, texts))
        for start in range(max(len(words) - 2, 1))
    ]
    assert len(expected) == len(hashes)
    assert len(set(expected)) == len(set(hashes)) == len(set(zip(expected, hashes)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 50)))
def test_slices_cover_all_rows_with_bounded_size(sizes):
    slices = list(arrays.slice_by_size(np.array(sizes, int), 30))
    assert [size for row_slice in slices for size in sizes[row_slice]] == sizes
    assert all(
        sizes[row_slice] and sum(sizes[row_slice][:-1]) <= 30 for row_slice in slices
    )
