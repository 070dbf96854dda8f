"""N-gram language model with interpolated modified Kneser-Ney smoothing and perplexity scoring.

The estimates follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998), without pruning. Spark counts the highest-order n-grams in one shuffle, then
derives each lower order from the previous one with one more shuffle. Each order ``k`` has two
tables of sorted hashes:

* ``grams_k`` holds the adjusted count of each k-gram: its raw count at the highest order or at the
  start of a text, and otherwise its continuation count (the number of distinct preceding words).
  Below the highest order, a second column holds the raw count.
* ``contexts_k`` holds, for each context (the first k-1 words), the sum of the adjusted counts and
  how many of them are 1, 2, and 3 or more.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mailweave.llm import arrays
from mailweave.llm.columns import text_key, unique_column_name, with_struct_fields
from mailweave.llm.count_tables import (
    Shard,
    ShardFiles,
    NgramCounts,
    look_up,
    shard_slices,
)
from mailweave.llm.words import NOT_WHITE_SPACE, Words, combine_hashes, mix
from mailweave.workspace import to_arrow_uri, materialize, temporary_folder

ORDER = 2
# Bytes of input text per shard, and per chunk that is pre-aggregated before the shuffle.
SHARD_TEXT_BYTES = 16 << 20
COMBINED_TEXT_BYTES = 8 << 20
# Models up to this size fit in a typical worker's page cache.
MAX_MAPPED_BYTES = 16 << 30

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
TEXT_START, TEXT_END = mix(np.array([1, 2], np.uint64))

SUMMARY_FIELDS = ("bytes", "entries", "total", "occurrences", "n1", "n2", "n3", "n4")
BLOCK_SCHEMA = pa.schema(
    {
        "table": pa.string(),
        "shard": pa.int64(),
        "block": pa.binary(),
        "summary": pa.list_(pa.int64()),
    }
)
LOOKUP_SCHEMA = pa.schema(
    {
        "table": pa.string(),
        "shard": pa.int64(),
        "bundle": pa.int64(),
        "block": pa.binary(),
    }
)
SCORE_SCHEMA = "n_tokens bigint, n_known bigint, unigram_score double, score double, perplexity double"


@dataclass(frozen=True)
class KneserNeyModel:
    """The location of a trained model's count tables, and its summary statistics."""

    files: ShardFiles
    size_bytes: int
    tokens: int
    vocabulary: int
    discounts: tuple[tuple[float, float, float], ...]
    """The discounts for counts of 1, 2 and 3+ at each order, starting with unigrams."""
    empty_context: tuple[int, int, int, int]
    """Statistics for the empty context, in the same format as a ``contexts_k`` entry."""

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.discounts)


def train_kneser_ney(
    docs: DataFrame, order: int = ORDER, output_dir: str | None = None
) -> KneserNeyModel:
    """Train a model on all n-grams of up to `order` tokens in the ``text`` column of `docs`.

    Texts are split on ASCII whitespace, with A-Z lowercased. An end token is appended to every
    text, including null and empty ones. Duplicate rows are counted each time. If `docs` is empty,
    the model contains only the unknown word, with probability 1.

    Tables are written to `output_dir`. By default they go to the shared folder and are kept until
    the application exits.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    uri = to_arrow_uri(spark, output_dir or temporary_folder(spark))
    files = ShardFiles(uri, _estimate_num_splits(texts, SHARD_TEXT_BYTES))
    schema = from_arrow_schema(BLOCK_SCHEMA)

    def count_highest_order(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slice_by_text_bytes(
                batch["text"], COMBINED_TEXT_BYTES
            ):
                ngrams, _ = _token_ngrams(batch["text"][row_slice], order)
                ngram_counts = NgramCounts(
                    ngrams, np.ones((1, ngrams.shape[1]), np.uint8)
                )
                yield pa.RecordBatch.from_pylist(
                    _build_block_rows(f"grams_{order}", ngram_counts, files),
                    BLOCK_SCHEMA,
                )

    def write_shard(blocks: pa.Table) -> pa.Table:
        is_written = blocks["block"].null_count > 0
        return (
            blocks
            if is_written
            else pa.Table.from_pylist(_store_shard(blocks, files), BLOCK_SCHEMA)
        )

    blocks = texts.mapInArrow(count_highest_order, schema)
    for length in range(order, 0, -1):
        blocks = blocks.unionByName(_empty_blocks(docs, files, length, order), True)
        blocks = blocks.groupBy("table", "shard").applyInArrow(write_shard, schema)
    totals = (
        F.sum(F.col("summary")[i]).alias(name) for i, name in enumerate(SUMMARY_FIELDS)
    )
    table_stats = {
        row["table"]: row for row in blocks.groupBy("table").agg(*totals).collect()
    }

    unigrams = table_stats["grams_1"]
    return KneserNeyModel(
        files,
        size_bytes=sum(stats.bytes for stats in table_stats.values()),
        tokens=unigrams.occurrences,
        vocabulary=unigrams.entries,
        discounts=tuple(
            _estimate_discounts(table_stats[f"grams_{i + 1}"]) for i in range(order)
        ),
        empty_context=(
            unigrams.total,
            unigrams.n1,
            unigrams.n2,
            unigrams.entries - unigrams.n1 - unigrams.n2,
        ),
    )


def score_texts(
    docs: DataFrame, model: KneserNeyModel, max_mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Add each text's log10 probability as ``score``, and its per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``unigram_score``, a baseline
    from a unigram model with add-one smoothing. A null or empty text is scored as one end token.

    Workers memory-map the model files to avoid a shuffle. If the model exceeds `max_mapped_bytes`
    or is in remote storage, the n-grams are shuffled to its shards instead. The scores are the
    same, and no task opens more than one shard at a time.
    """
    if model.size_bytes > max_mapped_bytes or not model.files.is_mounted():
        return _score_with_shard_lookups(docs, model)

    @F.arrow_udf(SCORE_SCHEMA)
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        open_shard = functools.cache(model.files.open)
        for texts in batches:
            chunks = (
                texts[row_slice] for row_slice in arrays.slice_by_text_bytes(texts)
            )
            yield pa.concat_arrays(
                [
                    _score_batch(chunk, model, model.files.shards, open_shard)
                    for chunk in chunks
                ]
            )

    return with_struct_fields(docs, score_udf("text"))


def _estimate_num_splits(texts: DataFrame, split_bytes: int) -> int:
    """Estimate the number of splits needed for `texts`, with at least one per shuffle partition."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(total_bytes // split_bytes + 1, num_partitions)


def _token_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token (one row per n-gram position) and the text offsets."""
    words = Words.split(texts, NOT_WHITE_SPACE)
    tokens = np.insert(words.hashes, words.bounds[1:], TEXT_END)
    offsets = words.bounds + np.arange(len(words.bounds))
    ngrams = np.empty((order, len(tokens)), np.uint64)
    for lag, row in enumerate(ngrams[::-1]):
        row[:] = np.roll(tokens, lag)
        row[arrays.ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))] = TEXT_START
    return ngrams, offsets


def _build_block_rows(
    table: str, ngram_counts: NgramCounts, files: ShardFiles
) -> list[dict]:
    blocks = ngram_counts.blocks(files.shards)
    return [{"table": table, "shard": shard, "block": block} for shard, block in blocks]


def _empty_blocks(
    docs: DataFrame, files: ShardFiles, length: int, order: int
) -> DataFrame:
    """Return an empty block for every shard written in the pass for this n-gram length.

    This guarantees that every shard has a file, so a missing file can be treated as an error.
    """
    shapes = {f"grams_{length}": (length, 1 if length == order else 2)}
    if length < order:
        shapes[f"contexts_{length + 1}"] = (1, 4)
    blocks = []
    for table, (key_width, num_columns) in shapes.items():
        empty = NgramCounts(
            np.zeros((key_width, 0), np.uint64), np.zeros((num_columns, 0), np.int64)
        )
        blocks.append(
            F.struct(F.lit(table).alias("table"), F.lit(empty.packed()).alias("block"))
        )
    shards = docs.sparkSession.range(files.shards)
    return shards.select(F.col("id").alias("shard"), F.inline(F.array(*blocks)))


def _store_shard(blocks: pa.Table, files: ShardFiles) -> list[dict]:
    """Aggregate and write one shard. Return its blocks for downstream tables and its summary."""
    table = blocks["table"][0].as_py()
    shard = blocks["shard"][0].as_py()
    ngrams, counts = NgramCounts.unpacked(blocks["block"]).added_up()
    rows = []
    if len(ngrams) > 1:
        # An n-gram with two start tokens is a padded lower-order n-gram, so pass its count down.
        is_padded = ngrams[1] == TEXT_START
        lower_order = NgramCounts(
            ngrams[1:], np.stack([np.where(is_padded, counts[0], 1), counts[-1]])
        )
        rows += _build_block_rows(f"grams_{len(ngrams) - 1}", lower_order, files)
        ngrams = ngrams.compress(~is_padded, axis=1)
        counts = counts.compress(~is_padded, axis=1)
        adjusted = counts[0]
        contexts = combine_hashes(ngrams[:-1])[None], np.stack(
            [adjusted, adjusted == 1, adjusted == 2, adjusted > 2]
        )
        rows += _build_block_rows(
            f"contexts_{len(ngrams)}", NgramCounts(*contexts), files
        )

    size_bytes = files.write(table, shard, NgramCounts(ngrams, counts))
    count_freqs = np.bincount(np.minimum(counts[0], 5), minlength=5)[1:5]
    summary = [
        size_bytes,
        counts.shape[1],
        counts[0].sum(),
        counts[-1].sum(),
        *count_freqs,
    ]
    return [*rows, {"table": table, "shard": shard, "summary": summary}]


def _estimate_discounts(stats: Row) -> tuple[float, float, float]:
    """Estimate the discounts for one order from the number of n-grams with counts 1 to 4."""
    count_freqs = (stats.n1, stats.n2, stats.n3, stats.n4)
    if not all(count_freqs):
        return FALLBACK_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = tuple(
        k - (k + 1) * scale * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _lookup_keys(ngrams: np.ndarray) -> dict[str, np.ndarray]:
    """Return the per-token lookup keys for each model table."""
    keys = {"grams_1": ngrams[-1]}
    for length in range(2, len(ngrams) + 1):
        keys[f"grams_{length}"] = combine_hashes(ngrams[-length:])
        keys[f"contexts_{length}"] = combine_hashes(ngrams[-length:-1])
    return keys


def _score_batch(
    texts: pa.Array,
    model: KneserNeyModel,
    num_shards: int,
    open_shard: Callable[[str, int], Shard],
) -> pa.Array:
    ngrams, offsets = _token_ngrams(texts, model.order)
    table_counts = {
        table: look_up(keys, num_shards, functools.partial(open_shard, table))
        for table, keys in _lookup_keys(ngrams).items()
    }
    table_counts["contexts_1"] = np.array(model.empty_context)[:, None]

    probability = np.full(ngrams.shape[1], 1 / (model.vocabulary + 1))
    for length, discounts in enumerate(model.discounts, 1):
        count, (total, *count_freqs) = (
            table_counts[f"grams_{length}"][0],
            table_counts[f"contexts_{length}"],
        )
        discounted = count - np.array([0, *discounts])[np.minimum(count, 3)]
        backoff_mass = sum(
            discount * freq for discount, freq in zip(discounts, count_freqs)
        )
        np.divide(
            discounted + backoff_mass * probability,
            total,
            out=probability,
            where=total > 0,
        )

    occurrences = table_counts["grams_1"][-1]
    unigram_probability = (occurrences + 1) / (model.tokens + model.vocabulary + 1)
    score = arrays.segment_sums(np.log10(probability), offsets)
    columns = {
        "n_tokens": np.diff(offsets),
        "n_known": arrays.segment_sums(occurrences > 0, offsets),
        "unigram_score": arrays.segment_sums(np.log10(unigram_probability), offsets),
        "score": score,
        "perplexity": 10 ** (-score / np.diff(offsets)),
    }
    return pa.record_batch(columns).to_struct_array()


def _score_with_shard_lookups(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Score deduplicated texts in bundles, fetching only the model entries each bundle needs."""
    bundle_id = F.pmod(
        F.xxhash64("key"), _estimate_num_splits(docs, COMBINED_TEXT_BYTES)
    )
    texts = docs.select(text_key().alias("key"), "text").dropDuplicates(["key"])
    bundles = materialize(texts.withColumn("bundle", bundle_id))

    def build_requests(texts: pa.Table) -> pa.Table:
        ngrams, _ = _token_ngrams(texts["text"].combine_chunks(), model.order)
        bundle_id, rows = texts["bundle"][0].as_py(), []
        for table, keys in _lookup_keys(ngrams).items():
            keys = arrays.distinct(keys)
            rows += [
                {
                    "table": table,
                    "shard": shard,
                    "bundle": bundle_id,
                    "block": keys[key_slice].tobytes(),
                }
                for shard, key_slice in shard_slices(keys, model.files.shards)
            ]
        return pa.Table.from_pylist(rows, LOOKUP_SCHEMA)

    def fetch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shard = functools.lru_cache(1)(model.files.open)
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                shard_keys, *columns = open_shard(row["table"], row["shard"])
                _, indices = arrays.find(
                    shard_keys, np.frombuffer(row["block"], np.uint64)
                )
                counts = np.stack([column[indices] for column in columns])
                row["block"] = NgramCounts(shard_keys[None, indices], counts).packed()
            yield pa.RecordBatch.from_pylist(rows, LOOKUP_SCHEMA)

    def score_bundle(texts: pa.Table, responses: pa.Table) -> pa.Table:
        def build_shard(table: str, _: int) -> Shard:
            table_responses = responses.filter(
                responses["table"].to_numpy() == table
            ).sort_by("shard")
            keys, counts = NgramCounts.unpacked(table_responses["block"])
            return [*keys, *counts]

        scores = _score_batch(texts["text"].combine_chunks(), model, 1, build_shard)
        return pa.table({"key": texts["key"], "scores": scores})

    schema = from_arrow_schema(LOOKUP_SCHEMA)
    requests = bundles.groupBy("bundle").applyInArrow(build_requests, schema)
    sorted_requests = requests.repartition("table", "shard").sortWithinPartitions(
        "table", "shard"
    )
    responses = materialize(sorted_requests.mapInArrow(fetch_counts, schema))
    cogrouped = bundles.groupBy("bundle").cogroup(responses.groupBy("bundle"))
    scored = materialize(
        cogrouped.applyInArrow(
            score_bundle, f"key binary, scores struct<{SCORE_SCHEMA}>"
        )
    )

    key_col = unique_column_name(docs, "key")
    scores_col = unique_column_name(docs, "scores")
    joined = docs.withColumn(key_col, text_key()).join(
        scored.toDF(key_col, scores_col), key_col
    )
    return with_struct_fields(joined, F.col(scores_col)).drop(key_col, scores_col)
