"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language
whose tree would compress it best. Code lengths use PPM with escape method C and full exclusion
(Moffat, "Implementing the PPM Data Compression Scheme", 1990). The model is static: counts are not
updated while a text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailweave.llm import arrays
from mailweave.llm.columns import deterministic_uniform, with_struct_fields
from mailweave.llm.words import LETTERS, SPACE
from mailweave.operators.skew import broadcast_if_small
from mailweave.workspace import materialize

CONTEXT_BYTES = 3
SAMPLE_BYTES = 16 << 20
UNDETERMINED = "und"

# One level of a context tree: n-grams (a context and the next byte, packed into one integer),
# their code lengths in bits, contexts, and their escape costs in bits.
ContextTreeLevel = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, stored as a list of levels starting at the empty context."""

    context_bytes: int
    trees: dict[str, list[ContextTreeLevel]]


def train_language_model(
    docs: DataFrame,
    context_bytes: int = CONTEXT_BYTES,
    sample_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Train on the ``text`` of each ``lang``, using contexts of up to `context_bytes` bytes.

    Training uses a sample of whole texts totalling `sample_bytes`, split equally across languages.
    Each language may exceed its quota by at most one text. This bounds the size of the model,
    which is broadcast. Rows without a language or text are ignored, and texts are deduplicated.
    """
    if not 0 <= context_bytes <= 6:
        raise ValueError("contexts have 0 to 6 bytes")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in arrays.slice_by_text_bytes(batch["text"])
        ):
            for lang in chunk["lang"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
                ngrams, counts = np.unique(
                    _byte_ngrams(texts, context_bytes)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    partial_counts = _sample_per_language(docs, sample_bytes).mapInArrow(
        count_ngrams, "lang string, gram bigint, count bigint"
    )
    total_counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(total_counts["lang"].unique().to_pylist()):
        lang_counts = total_counts.filter(pc.equal(total_counts["lang"], lang))
        trees[lang] = _build_context_tree(
            lang_counts["gram"].to_numpy(),
            lang_counts["count"].to_numpy(),
            context_bytes,
        )
    return LanguageModel(context_bytes, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and the text's ``code_bits`` in that language.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space.
    The prior over languages is uniform, and ties are broken by language name. Null texts and texts
    without letters get ``und``, a score of 0 and null ``code_bits``, as do all texts if the model
    has no languages.
    """
    broadcast_trees = docs.sparkSession.sparkContext.broadcast(model.trees)
    context_bytes = model.context_bytes

    @F.arrow_udf("lang_pred string, score double, code_bits double")
    def identify_udf(texts: pa.Array) -> pa.Array:
        slices = arrays.slice_by_text_bytes(texts)
        return pa.concat_arrays(
            [
                _identify_batch(texts[row_slice], broadcast_trees.value, context_bytes)
                for row_slice in slices
            ]
        )

    return with_struct_fields(docs, identify_udf("text"))


def _sample_per_language(docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample texts in ascending hash order to fill each language's quota of `sample_bytes`."""
    labelled = docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & (F.col("text") != "")
    )
    size = F.octet_length("text")
    totals = materialize(_estimate_distinct_totals(labelled))
    quota_bytes = sample_bytes / max(totals.count(), 1)
    # Pre-filter at scan time with oversampling, so only a few times the sample size is shuffled.
    fraction = 2 * quota_bytes / F.col("bytes") + 20 / F.col("rows")
    sampled = labelled.join(broadcast_if_small(totals), "lang").filter(
        deterministic_uniform("text") < fraction
    )
    preceding_bytes = (
        F.sum(size).over(
            Window.partitionBy("lang").orderBy(deterministic_uniform("text"), "text")
        )
        - size
    )
    texts = (
        sampled.select("lang", "text").distinct().withColumn("earlier", preceding_bytes)
    )
    return texts.filter(F.col("earlier") < quota_bytes).select("lang", "text")


def _estimate_distinct_totals(labelled: DataFrame) -> DataFrame:
    """Estimate the ``rows`` and ``bytes`` per ``lang`` after deduplication.

    Texts are bucketed by log2 of their size, so duplicates have little effect on the mean size.
    """
    size = F.octet_length("text")
    distinct_count = F.approx_count_distinct("text", 0.1)
    size_buckets = labelled.groupBy("lang", F.floor(F.log2(size))).agg(
        distinct_count.alias("rows"), (distinct_count * F.avg(size)).alias("bytes")
    )
    return size_buckets.groupBy("lang").agg(
        F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")
    )


def _byte_ngrams(texts: pa.Array, context_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each byte of the normalised texts, and the text offsets.

    Every text ends with a space, and its initial contexts are left-padded with spaces.
    """
    raw, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(
        np.insert(raw, offsets[1:], SPACE).tobytes().translate(LETTERS), np.uint8
    )
    keep_mask = data != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    sizes = arrays.segment_sums(keep_mask, offsets + np.arange(len(offsets)))
    data = data[keep_mask]
    offsets = arrays.sizes_to_offsets(sizes)

    ngrams = np.zeros((len(data), 8), np.uint8)
    for lag in range(context_bytes + 1):
        ngrams[:, lag] = np.roll(data, lag)
        ngrams[arrays.ranges(offsets[:-1], np.minimum(sizes, lag)), lag] = SPACE
    return ngrams.view("<i8").ravel(), offsets


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _build_context_tree(
    full_ngrams: np.ndarray, full_counts: np.ndarray, context_bytes: int
) -> list[ContextTreeLevel]:
    """Compute all byte and escape code lengths from the highest-order n-gram counts.

    After an escape, bytes seen in the current context are excluded from the shorter context. This
    scales all remaining probabilities by the same factor, so it is included in the escape cost.
    """
    levels: list[ContextTreeLevel] = []
    for depth in range(context_bytes + 1):
        ngrams, inverse = np.unique(
            _last_bytes(full_ngrams, depth + 1), return_inverse=True
        )
        counts = np.bincount(inverse, full_counts)
        offsets = np.append(arrays.run_starts(ngrams >> 8), len(ngrams))
        escape_counts = np.diff(offsets)
        totals = arrays.segment_sums(counts, offsets) + escape_counts
        excluded_mass = arrays.segment_sums(
            np.exp2(-_code_bits(levels, ngrams)), offsets
        )
        ngram_bits = -np.log2(counts / np.repeat(totals, escape_counts))
        escape_bits = -np.log2(escape_counts / totals / (1 - excluded_mass))
        levels.append((ngrams, ngram_bits, ngrams[offsets[:-1]] >> 8, escape_bits))
    return levels


def _code_bits(levels: list[ContextTreeLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given its context."""
    bits = np.full(len(ngrams), 8.0)
    for depth, (known_ngrams, ngram_bits, contexts, escape_bits) in enumerate(levels):
        suffixes = _last_bytes(ngrams, depth + 1)
        found, indices = arrays.find(contexts, suffixes >> 8)
        bits[found] += escape_bits[indices]
        found, indices = arrays.find(known_ngrams, suffixes)
        bits[found] = ngram_bits[indices]
    return bits


def _identify_batch(
    texts: pa.Array, trees: dict[str, list[ContextTreeLevel]], context_bytes: int
) -> pa.Array:
    ngrams, offsets = _byte_ngrams(texts, context_bytes)
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    ngram_indices = encoded.indices.to_numpy()
    candidates = trees or {UNDETERMINED: []}
    bits = np.stack(
        [
            arrays.segment_sums(
                _code_bits(levels, unique_ngrams).take(ngram_indices), offsets
            )
            for levels in candidates.values()
        ]
    )
    min_bits = bits.min(axis=0)
    is_identifiable = pc.and_(
        pc.match_substring_regex(texts, r"\pL").fill_null(False), bool(trees)
    )
    best_lang = pa.array(list(candidates)).take(bits.argmin(axis=0))
    columns = {
        "lang_pred": pc.if_else(is_identifiable, best_lang, UNDETERMINED),
        "score": pc.if_else(
            is_identifiable, 1 / np.exp2(min_bits - bits).sum(axis=0), 0.0
        ),
        "code_bits": pc.if_else(is_identifiable, min_bits, None),
    }
    return pa.record_batch(columns).to_struct_array()
