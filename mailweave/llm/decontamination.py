"""Find benchmark passages in training documents, then redact them or drop the documents.

The benchmark's word windows (n-grams) are hashed and broadcast. Every window of every document is
looked up in that set, and each match is verified word by word. The corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailweave.llm import arrays
from mailweave.llm.columns import let, with_struct_fields
from mailweave.llm.words import LETTERS_AND_DIGITS, Words
from mailweave.workspace import materialize

WINDOW_WORDS = 10
# This limits the benchmark text size; the resulting index is about ten times as large.
MAX_BROADCAST_BYTES = 16 << 20
PREFILTER_BITS = 22

SPANS = "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words in `docs` that match a window of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window_words` consecutive words of an item, or the whole item if it is shorter. The result
    adds ``n_words``, ``n_hit``, the sorted distinct ``item_ids`` of the matched windows, and
    ``spans``: the runs of matched words, by word index and zero-based, end-exclusive UTF-8 offsets.

    Documents and items with null or empty text never match. Items are deduplicated, and those with
    a null ID still match but are omitted from ``item_ids``. A benchmark larger than
    `max_broadcast_bytes` is broadcast in blocks of about that size, one per pass over the corpus.
    """
    items_df = (
        benchmark.select("item_id", "text").filter(F.col("text") != "").distinct()
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / max_broadcast_bytes)
    item_ids_type = f"array<{items_df.schema['item_id'].dataType.simpleString()}>"
    annotated_df = docs.drop("item_ids", "spans").withColumns(
        {"item_ids": F.array().cast(item_ids_type), "spans": F.array().cast(SPANS)}
    )
    for block_idx in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_idx
        )
        index = _WindowIndex.build(block_df.toArrow(), window_words)
        annotated_df = _scan_benchmark_block(
            materialize(annotated_df) if block_idx else annotated_df,
            index,
            item_ids_type,
        )
    return annotated_df.withColumn(
        "item_ids", F.array_sort(F.array_distinct(F.array_compact("item_ids")))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop documents matched by `find_benchmark_passages`, leaving the other rows unchanged."""
    annotated_df = find_benchmark_passages(_pack_rows(docs), benchmark, **options)
    return annotated_df.filter(F.col("n_hit") == 0).select("row.*")


def redact_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    replacement: str = "[removed]",
    **options: int,
) -> DataFrame:
    """Replace each span of ``text`` matched by `find_benchmark_passages` with `replacement`.

    A replacement that contains a word prevents the surrounding words from forming a new window.
    Unmatched texts, including nulls, and all other columns are unchanged.
    """
    spans = F.col("spans")

    def split_around_spans(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
        ends = F.array_append(spans["start"], F.length(text_bytes).cast("bigint"))
        return F.zip_with(
            starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
        )

    clean_segments = let(F.col("text").cast("binary"), split_around_spans).cast(
        "array<string>"
    )
    redacted_text = F.when(
        F.col("n_hit") > 0, F.array_join(clean_segments, replacement)
    ).otherwise(F.col("text"))
    annotated_df = find_benchmark_passages(_pack_rows(docs), benchmark, **options)
    return annotated_df.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so results cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))


def _scan_benchmark_block(
    docs: DataFrame, index: _WindowIndex, item_ids_type: str
) -> DataFrame:
    """Merge the matches from one benchmark block into ``item_ids`` and ``spans``."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))

    @F.arrow_udf(
        f"n_words bigint, n_hit bigint, item_ids {item_ids_type}, spans {SPANS}"
    )
    def match_batch(texts: pa.Array, item_ids: pa.Array, spans: pa.Array) -> pa.Array:
        window_index = _WindowIndex(*broadcast_index.value)
        slices = arrays.slice_by_text_bytes(texts)
        return pa.concat_arrays(
            [
                _find_matches(window_index, texts[s], item_ids[s], spans[s])
                for s in slices
            ]
        )

    return with_struct_fields(docs, match_batch("text", "item_ids", "spans"))


class _WindowIndex(NamedTuple):
    """An index of the distinct word windows in a set of benchmark items, sorted by hash."""

    sieve: np.ndarray
    """Prefilter marking the `PREFILTER_BITS`-bit hash prefixes present, to skip most searches."""
    hashes: np.ndarray
    first_words: np.ndarray
    widths: np.ndarray
    spellings: pa.Array
    item_bounds: np.ndarray
    """Window ``w`` occurs in the items ``item_nos[item_bounds[w] : item_bounds[w + 1]]``."""
    item_nos: np.ndarray
    item_ids: pa.Array

    @classmethod
    def build(cls, items: pa.Table, window_words: int) -> _WindowIndex:
        words = Words.split(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
        word_strings = words.spellings(np.arange(len(words.hashes)))
        windows = words.shingles(window_words)
        order = np.argsort(windows[2])
        starts, widths, hashes = (values[order] for values in windows)

        candidates = (
            np.flatnonzero((hashes[1:] == hashes[:-1]) & (widths[1:] == widths[:-1]))
            + 1
        )
        current, previous = (
            arrays.ranges(starts[idx], widths[candidates])
            for idx in (candidates, candidates - 1)
        )
        duplicates = candidates[
            _windows_equal(
                word_strings.take(current),
                word_strings.take(previous),
                widths[candidates],
            )
        ]
        unique_indices = np.delete(np.arange(len(hashes)), duplicates)

        prefilter = np.zeros(1 << PREFILTER_BITS, bool)
        prefilter[_prefilter_indices(hashes)] = True
        return cls(
            prefilter,
            hashes[unique_indices],
            starts[unique_indices],
            widths[unique_indices],
            word_strings,
            np.append(unique_indices, len(hashes)),
            words.text_nos()[starts],
            items["item_id"].combine_chunks(),
        )

    def occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window width, yield the starting word and window indices of all matches."""
        words_left = words.words_left()
        for width in np.flatnonzero(np.bincount(self.widths)):
            hashes = words.window_hashes(width)
            starts = np.flatnonzero(
                self.sieve[_prefilter_indices(hashes)] & (words_left >= width)
            )
            lower_bounds = np.searchsorted(self.hashes, hashes[starts])
            counts = (
                np.searchsorted(self.hashes, hashes[starts], "right") - lower_bounds
            )
            starts = np.repeat(starts, counts)
            windows = arrays.ranges(lower_bounds, counts)
            has_same_width = self.widths[windows] == width
            starts = starts[has_same_width]
            windows = windows[has_same_width]

            widths = self.widths[windows]
            expected = self.spellings.take(
                arrays.ranges(self.first_words[windows], widths)
            )
            is_match = _windows_equal(
                words.spellings(arrays.ranges(starts, widths)), expected, widths
            )
            yield starts[is_match], windows[is_match]

    def items(
        self, text_indices: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Resolve window matches to distinct (text, benchmark item) pairs."""
        text_indices, windows = _distinct_pairs(text_indices, windows)
        counts = self.item_bounds[windows + 1] - self.item_bounds[windows]
        item_indices = self.item_nos[arrays.ranges(self.item_bounds[windows], counts)]
        text_indices, item_indices = _distinct_pairs(
            np.repeat(text_indices, counts), item_indices
        )
        return text_indices, self.item_ids.take(item_indices)


def _find_matches(
    index: _WindowIndex, texts: pa.Array, item_ids: pa.Array, spans: pa.Array
) -> pa.Array:
    """Match `texts` against `index`, and merge with the `item_ids` and `spans` of earlier blocks."""
    words = Words.split(texts, LETTERS_AND_DIGITS)
    starts, windows = np.hstack([np.zeros((2, 0), np.int64), *index.occurrences(words)])

    is_hit = np.zeros(len(words.hashes), bool)
    is_hit[arrays.ranges(starts, index.widths[windows])] = True
    span_starts, span_sizes = (
        field.to_numpy() for field in spans.flatten().flatten()[:2]
    )
    text_offsets = np.repeat(words.bounds[:-1], spans.value_lengths())
    is_hit[arrays.ranges(text_offsets + span_starts, span_sizes)] = True

    text_indices, new_ids = index.items(words.text_nos()[starts], windows)
    text_indices = np.append(
        text_indices, arrays.parent_indices(item_ids.value_lengths().to_numpy())
    )
    all_ids = pa.concat_arrays([new_ids, item_ids.flatten()]).take(
        np.argsort(text_indices)
    )
    id_bounds = arrays.sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    columns = {
        "n_words": np.diff(words.bounds),
        "n_hit": arrays.segment_sums(is_hit, words.bounds),
        "item_ids": arrays.list_array(all_ids, id_bounds),
        "spans": _build_spans(words, np.flatnonzero(is_hit)),
    }
    return pa.record_batch(columns).to_struct_array()


def _build_spans(words: Words, hit_indices: np.ndarray) -> pa.Array:
    """Group consecutive matched words into spans for each text."""
    text_indices = np.searchsorted(words.bounds, hit_indices, "right") - 1
    # Gaps and islands: this value is constant exactly while words are consecutive within one text.
    run_starts = arrays.run_starts(
        hit_indices - np.arange(len(hit_indices)) + text_indices
    )
    first_words = hit_indices[run_starts]
    sizes = np.diff(run_starts, append=len(hit_indices))
    text_indices = text_indices[run_starts]
    columns = {
        "first_word": first_words - words.bounds[text_indices],
        "n_words": sizes,
        "start": words.edges[2 * first_words] - words.text_starts[text_indices],
        "end": words.edges[2 * (first_words + sizes) - 1]
        - words.text_starts[text_indices],
    }
    bounds = np.searchsorted(text_indices, np.arange(len(words.bounds)))
    return arrays.list_array(pa.record_batch(columns).to_struct_array(), bounds)


def _prefilter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - PREFILTER_BITS)).view(np.int64)


def _windows_equal(left: pa.Array, right: pa.Array, widths: np.ndarray) -> np.ndarray:
    """Compare windows pairwise for equality, given their flattened words and their `widths`."""
    is_mismatch = pc.not_equal(left, right).to_numpy(zero_copy_only=False)
    return arrays.segment_sums(is_mismatch, arrays.sizes_to_offsets(widths)) == 0


def _distinct_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(arrays.distinct((high << 32) | low), 1 << 32)
