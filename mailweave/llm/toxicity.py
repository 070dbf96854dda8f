"""A toxicity classifier: logistic regression on hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Per-coordinate learning rates let it learn rare insults as fast as common words,
and L1 regularization leaves only a few thousand nonzero weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailweave.llm import arrays
from mailweave.llm.columns import unique_column_name, with_struct_fields
from mailweave.llm.words import LETTERS_AND_DIGITS, Words, combine_hashes
from mailweave.operators.skew import broadcast_if_small
from mailweave.workspace import materialize

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
# Training materializes every feature, which takes about 80 times the memory of the text.
TRAINING_SLICE_BYTES = 256 << 10

# Word offsets for each feature type: unigrams, bigrams and skip-grams.
FEATURE_SHAPES = ((0,), (0, 1), (0, 2), (0, 3))
# Word prefixes of these byte lengths are also features, so words with the same stem share weights.
STEM_BYTES = (4, 6)
# Each feature type has its own hash range, so the many word pairs don't collide with unigrams.
KIND_BITS = 22
INTERCEPT = (len(FEATURE_SHAPES) + len(STEM_BYTES)) << KIND_BITS
# Close to the feature value of a common word, so the same learning rate suits both.
INTERCEPT_VALUE = 0.2


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 15.0
    beta: float = 0.1
    l1: float = 0.6
    l2: float = 0.0
    epochs: int = 4


class ToxicityModel(NamedTuple):
    """Nonzero weights and their sorted feature indices; `INTERCEPT` is the highest index."""

    coordinates: np.ndarray
    weights: np.ndarray


class Ftrl:
    """FTRL-proximal optimizer for logistic regression, with two accumulators per coordinate.

    `pull` and `squared_gradients` are ``z`` and ``n`` in the paper.
    """

    def __init__(self, num_features: int, settings: FtrlSettings):
        self.settings = settings
        self.pull = np.zeros(num_features, np.float32)
        self.squared_gradients = np.zeros(num_features, np.float32)

    def weights(self, indices: np.ndarray) -> np.ndarray:
        """Return the weights at `indices`; each is exactly zero unless ``|z|`` exceeds ``l1``."""
        settings, z = self.settings, self.pull[indices]
        inverse_rate = (
            settings.beta + np.sqrt(self.squared_gradients[indices])
        ) / settings.alpha
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
        return -thresholded_z / (inverse_rate + settings.l2)

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Run one update step on a sparse example. `indices` must be distinct."""
        weights = self.weights(indices)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        old_n = self.squared_gradients[indices]
        new_n = old_n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self.settings.alpha
        self.pull[indices] += gradient - sigma * weights
        self.squared_gradients[indices] = new_n

    def model(self) -> ToxicityModel:
        """Return the nonzero weights as a sparse model."""
        l1 = self.settings.l1
        indices = np.union1d(
            np.flatnonzero(self.pull > l1), np.flatnonzero(self.pull < -l1)
        )
        return ToxicityModel(indices, self.weights(indices))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Train a model to predict ``toxic`` (0 or 1) from `docs` joined to `labels` on ``doc_id``.

    FTRL is sequential, so it trains on a sample: the `max_examples` labelled documents with the
    lowest id hashes, capped at half that number per class. The sample streams through a single
    task in an order that depends only on the texts. Labels other than 0 and 1, including null, are
    ignored. Conflicting labels resolve to toxic, examples are deduplicated, and an id with several
    texts uses the first in sort order. If there are no examples, all weights are zero.
    """
    valid_labels = labels.filter(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    doc_labels = materialize(
        matched_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    by_hash = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
    clean, toxic = (
        by_hash.filter(F.col("toxic") == label).limit(max_examples // 2)
        for label in (0, 1)
    )
    sampled_labels = broadcast_if_small(materialize(clean.union(toxic)))

    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    epochs = F.explode(F.sequence(F.lit(1), F.lit(settings.epochs))).alias("epoch")
    steps = (
        examples.select("text", "toxic").distinct().repartition(1).select("*", epochs)
    )
    sorted_steps = steps.sortWithinPartitions(
        "epoch", F.xxhash64("epoch", "text"), "toxic"
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = Ftrl(INTERCEPT + 1, settings)
        for batch in batches:
            for chunk in arrays.slice_by_text_bytes(
                batch["text"], TRAINING_SLICE_BYTES
            ):
                indices, values, offsets = _extract_features(batch["text"][chunk])
                for label, (start, end) in zip(
                    batch["toxic"][chunk].to_pylist(), pairwise(offsets)
                ):
                    optimizer.learn(indices[start:end], values[start:end], label)
        yield pa.record_batch(optimizer.model()._asdict())

    model_table = sorted_steps.mapInArrow(
        fit, "coordinates bigint, weights float"
    ).toArrow()
    return ToxicityModel(*(column.to_numpy() for column in model_table.columns))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``predicted``, 1 if it is at least `threshold`.

    Null or empty texts are scored on the intercept alone, and a model with no weights always
    returns 0.5. The model has at most `INTERCEPT` + 1 weights, so it is safe to broadcast.
    """
    scored = with_struct_fields(
        docs, F.struct(_make_scorer(docs, model)("text").alias("score"))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic; the rest are unchanged."""
    score_col = unique_column_name(docs, "score")
    scored = with_struct_fields(
        docs, F.struct(_make_scorer(docs, model)("text").alias(score_col))
    )
    return scored.filter(F.col(score_col) < threshold).drop(score_col)


def _make_scorer(docs: DataFrame, model: ToxicityModel):
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model_indices, weights = broadcast_model.value
        has_weight = np.zeros(INTERCEPT + 1, bool)
        has_weight[model_indices] = True

        def score_chunk(texts: pa.Array) -> np.ndarray:
            indices, values, offsets = _extract_features(texts, has_weight)
            terms = weights[np.searchsorted(model_indices, indices)] * values
            return _sigmoid(arrays.segment_sums(terms, offsets))

        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        score_chunk(texts[chunk])
                        for chunk in arrays.slice_by_text_bytes(texts)
                    ]
                )
            )

    return score


def _extract_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features of `texts` in CSR form: indices, values and per-text offsets.

    Each value is the square root of the feature count divided by the word count, which normalizes
    for text length. If given, `feature_mask` selects the feature indices to include.
    """
    words = Words.split(texts, LETTERS_AND_DIGITS)
    text_indices = words.text_nos()
    words_left = words.words_left()
    keys = (
        [(np.arange(len(texts)) << 32) | INTERCEPT]
        if feature_mask is None or feature_mask[-1]
        else []
    )
    for type_index, (hashes, max_offset) in enumerate(_hashes_by_kind(words)):
        feature_indices = (hashes >> np.uint64(64 - KIND_BITS)).view(
            np.int64
        ) | type_index << KIND_BITS
        is_included = words_left > max_offset
        if feature_mask is not None:
            is_included &= feature_mask[feature_indices]
        keys.append((text_indices[is_included] << 32) | feature_indices[is_included])

    sorted_keys = np.sort(np.concatenate(keys))
    starts = arrays.run_starts(sorted_keys)
    text_indices = sorted_keys[starts] >> 32
    feature_indices = sorted_keys[starts] & 0xFFFFFFFF
    term_freqs = (
        np.diff(starts, append=len(sorted_keys))
        / np.maximum(np.diff(words.bounds), 1)[text_indices]
    )
    values = np.where(
        feature_indices == INTERCEPT, INTERCEPT_VALUE, np.sqrt(term_freqs)
    ).astype(np.float32)
    return (
        feature_indices,
        values,
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def _hashes_by_kind(words: Words) -> Iterator[tuple[np.ndarray, int]]:
    """For each feature type, yield its hash at every word position and its maximum word offset."""
    for offsets in FEATURE_SHAPES:
        yield combine_hashes(
            [np.roll(words.hashes, -offset) for offset in offsets]
        ), offsets[-1]
    for size in STEM_BYTES:
        yield words.prefix_hashes(size), 0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
