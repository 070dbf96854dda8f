"""Byte-level byte-pair encoding (BPE) and decoding, with merges applied by Spark expressions.

A higher-order function applies the ranked merges to the bytes of each distinct word, looking up
ranks in a literal. Texts are processed in bundles of a few megabytes. Words common to many bundles
are encoded once and broadcast, up to a size limit; all others are encoded within their bundle.
Only distinct words are shuffled, so frequent words do not cause skew.
"""

from __future__ import annotations

import base64
import heapq
import json
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from mailweave.llm import arrays
from mailweave.llm.columns import let
from mailweave.llm.pretokenizer import split_words
from mailweave.workspace import materialize, scratch_space

BUNDLE_BYTES = 4 << 20
# Including token IDs, the broadcast can be up to five times this size.
MAX_BROADCAST_WORD_BYTES = 20 << 20
# The fold's running time is quadratic in the word length.
MAX_FOLDED_BYTES = 200
RANKS_PER_BUCKET = 2

TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to merge rank, which is also the token ID."""

    ranks: Mapping[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_broadcast_bytes: int = MAX_BROADCAST_WORD_BYTES,
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column. Null or empty text yields no tokens.

    Within each word, the adjacent pair that forms the lowest-ranked token is merged, leftmost
    first, until no pair forms a token. There are no special tokens. The rare words longer than
    `MAX_FOLDED_BYTES` use a heap-based version of the same algorithm. `max_broadcast_bytes` affects
    how often a word is re-encoded, but never the result.
    """
    rows_df = docs.drop("token_ids").select(F.struct("*").alias("row"))
    member_schema = StructType(
        [*rows_df.schema, *StructType.fromDDL("part_nos array<int>")]
    )
    bundle_schema = StructType.fromDDL("words array<binary>, runs array<array<int>>")
    common_words = _encode_common_words(docs, vocabulary, max_broadcast_bytes)
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
        (common_words, dict(vocabulary.ranks))
    )

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in (batch["row"] for batch in batches):
            for row_slice in arrays.slice_by_text_bytes(
                members.field("text"), BUNDLE_BYTES
            ):
                yield _bundle_rows(members[row_slice], *broadcast_lookups.value)

    def attach_token_ids(parts: Column) -> Column:
        def encode_member(member: Column) -> Column:
            token_ids = F.flatten(F.transform(member["part_nos"], lambda i: parts[i]))
            return F.struct(member["row"].alias("row"), token_ids.alias("token_ids"))

        return F.transform("members", encode_member)

    word_token_ids = F.transform("words", lambda word: encode_word(word, vocabulary))
    bundles_df = rows_df.mapInArrow(
        build_bundles, bundle_schema.add("members", ArrayType(member_schema))
    )
    encoded_df = bundles_df.select(
        F.inline(let(F.concat(word_token_ids, "runs"), attach_token_ids))
    )
    return encoded_df.select("row.*", "token_ids")


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode `token_ids` to bytes. Null input returns null, and an unknown ID raises an error."""
    return _concat_token_bytes(
        token_ids, {rank: token for token, rank in vocabulary.ranks.items()}
    )


def pack_token_ids(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Serialize `token_ids` as little-endian uint32 values, the format that data loaders read."""
    packed_ids = {
        rank: rank.to_bytes(4, "little") for rank in vocabulary.ranks.values()
    }
    return _concat_token_bytes(token_ids, packed_ids)


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a binary `word` as token IDs using only built-in Spark functions."""
    # Spark map lookups are linear scans, so hash the ranks into many small maps.
    num_buckets = len(vocabulary.ranks) // RANKS_PER_BUCKET
    buckets: list[dict[str, int]] = [{} for _ in range(num_buckets)]
    for token, rank in vocabulary.ranks.items():
        buckets[zlib.crc32(token) % num_buckets][token.hex().upper()] = rank

    def encode_with_ranks(ranks: Column) -> Column:
        def get_rank(piece: Column) -> Column:
            return ranks[F.crc32(piece) % num_buckets][F.hex(piece)]

        word_rank = get_rank(word)
        return F.when(word_rank.isNull(), _fold_merges(word, get_rank)).otherwise(
            F.array(word_rank)
        )

    return let(_foldable_literal(buckets, "array<map<string, int>>"), encode_with_ranks)


def _foldable_literal(value: list, data_type: str) -> Column:
    """Embed a large constant as a single plan node that the optimizer folds into a literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _concat_token_bytes(token_ids: Column, bytes_by_id: Mapping[int, bytes]) -> Column:
    base64_by_id = {
        token_id: base64.b64encode(data).decode()
        for token_id, data in bytes_by_id.items()
    }
    lookup_table = _foldable_literal(
        list(map(base64_by_id.get, range(max(base64_by_id) + 1))), "array<binary>"
    )
    # array_join only accepts strings. Casting between string and binary preserves the bytes.
    strings = lookup_table.cast("array<string>")
    unknown_id_error = F.raise_error("the vocabulary has no such id")
    pieces = F.transform(
        token_ids,
        lambda token_id: F.coalesce(F.get(strings, token_id), unknown_id_error),
    )
    return F.array_join(pieces, "").cast("binary")


def _fold_merges(word: Column, get_rank: Callable[[Column], Column]) -> Column:
    """Apply BPE merges to a `word` that is not itself a token, and return its token IDs.

    The accumulator holds ``cuts``, the piece boundaries, and ``ranks``, the rank of each piece
    merged with the next. Each merge removes one boundary and updates the two adjacent ranks.
    """

    def get_span_rank(bounds: Column, start_idx: Column, num_pieces: int) -> Column:
        return get_rank(
            word.substr(
                bounds[start_idx],
                F.get(bounds, start_idx + num_pieces) - bounds[start_idx],
            )
        )

    def build_state(bounds: Column, ranks: Column) -> Column:
        return F.struct(bounds.alias("cuts"), ranks.alias("ranks"))

    def merge_best_pair(acc: Column, _: Column) -> Column:
        def remove_boundary(bound_idx: Column) -> Column:
            def update_state(bounds: Column) -> Column:
                def get_pair_rank(_: Column, i: Column) -> Column:
                    shifted_rank = F.when(i >= bound_idx, acc["ranks"][i + 1])
                    cached_rank = shifted_rank.when(i < bound_idx - 2, acc["ranks"][i])
                    return cached_rank.otherwise(get_span_rank(bounds, i, 2))

                return build_state(bounds, F.transform(bounds, get_pair_rank))

            remaining_bounds = F.array_remove(acc["cuts"], acc["cuts"][bound_idx])
            return F.when(bound_idx.isNull(), acc).otherwise(
                let(remaining_bounds, update_state)
            )

        return let(
            F.array_position(acc["ranks"], F.array_min(acc["ranks"])).cast("int"),
            remove_boundary,
        )

    def get_token_ids(final_state: Column) -> Column:
        piece_indices = F.sequence(F.lit(0), F.size(final_state["cuts"]) - 2)
        return F.transform(
            piece_indices, lambda i: get_span_rank(final_state["cuts"], i, 1)
        )

    def get_byte_pair_rank(start: Column) -> Column:
        return F.when(start < F.length(word), get_rank(word.substr(start, F.lit(2))))

    byte_bounds = F.sequence(F.lit(1), F.length(word) + 1)
    initial_state = build_state(
        byte_bounds, F.transform(byte_bounds, get_byte_pair_rank)
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), F.length(word) - 2),
        initial_state,
        merge_best_pair,
        get_token_ids,
    )


def _encode_common_words(
    docs: DataFrame, vocabulary: Vocabulary, max_bytes: int
) -> pa.Table:
    """Return ``word`` and ``ids`` for up to `max_bytes` of the words found in the most bundles."""

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            for row_slice in arrays.slice_by_text_bytes(texts, BUNDLE_BYTES):
                words = split_words(texts[row_slice])[0].unique().cast(pa.binary())
                yield pa.record_batch({"word": words})

    word_size = F.length("word")
    words_df = docs.select("text").mapInArrow(extract_distinct_words, "word binary")
    frequency_level = F.floor(4 * F.log2(F.count("*"))).alias("level")
    repeated_df = (
        words_df.filter(word_size <= MAX_FOLDED_BYTES)
        .groupBy("word")
        .agg(frequency_level)
        .filter("level > 0")
    )
    with scratch_space(docs.sparkSession):
        candidates_df = materialize(repeated_df)
        level_sizes = (
            candidates_df.groupBy("level")
            .agg(F.sum(word_size))
            .orderBy(F.desc("level"))
            .collect()
        )
        cumulative_sizes = accumulate(size for _, size in level_sizes)
        selected_levels = [
            level
            for (level, _), total in zip(level_sizes, cumulative_sizes)
            if total <= max_bytes
        ]
        selected_df = candidates_df.filter(F.col("level").isin(selected_levels))
        repartitioned_df = selected_df.repartition(
            docs.sparkSession.sparkContext.defaultParallelism
        )
        return repartitioned_df.select(
            "word", encode_word(F.col("word"), vocabulary).alias("ids")
        ).toArrow()


def _bundle_rows(
    rows: pa.StructArray, common_words: pa.Table, ranks: Mapping[bytes, int]
) -> pa.RecordBatch:
    """Pack `rows` into a single bundle row.

    ``words`` holds the distinct words still to be encoded, and ``runs`` the precomputed token IDs
    between them. ``members`` pairs each input row with its ``part_nos``, which index into the
    concatenation of ``words`` and ``runs``.
    """
    words, text_bounds = split_words(rows.field("text"))
    dict_encoded = words.dictionary_encode()
    words = dict_encoded.dictionary.cast(pa.binary())
    word_indices = dict_encoded.indices.to_numpy()
    precomputed_ids = _precompute_token_ids(words, common_words, ranks)
    is_pending = precomputed_ids.is_null().to_numpy(zero_copy_only=False)

    pending_positions = np.flatnonzero(is_pending[word_indices])
    part_bounds = arrays.distinct(
        np.concatenate([text_bounds, pending_positions, pending_positions + 1])
    )
    first_words = word_indices[part_bounds[:-1]]
    run_indices = is_pending.sum() + np.arange(len(first_words))
    part_indices = np.where(
        is_pending[first_words], is_pending.cumsum()[first_words] - 1, run_indices
    ).astype(np.int32)
    row_parts = arrays.list_array(
        part_indices, np.searchsorted(part_bounds, text_bounds)
    )

    token_ids = precomputed_ids.take(word_indices)
    columns = {
        "words": words.filter(is_pending),
        "runs": arrays.list_array(
            token_ids.values, token_ids.offsets.to_numpy()[part_bounds]
        ),
        "members": pa.StructArray.from_arrays([rows, row_parts], ["row", "part_nos"]),
    }
    return pa.record_batch(
        {
            name: arrays.list_array(values, [0, len(values)])
            for name, values in columns.items()
        }
    )


def _precompute_token_ids(
    words: pa.Array, common_words: pa.Table, ranks: Mapping[bytes, int]
) -> pa.Array:
    """Return token IDs for `words` that are common or too long to fold, and null for the rest."""
    common_indices = pc.index_in(common_words["word"], words)
    long_indices = np.flatnonzero(pc.binary_length(words).to_numpy() > MAX_FOLDED_BYTES)
    long_token_ids = [
        _merge_with_heap(word, ranks) for word in words.take(long_indices).to_pylist()
    ]
    common_token_ids = (
        common_words["ids"].filter(common_indices.is_valid()).cast(TOKEN_IDS_TYPE)
    )
    token_ids = pa.concat_arrays(
        [*common_token_ids.chunks, pa.array([*long_token_ids, None], TOKEN_IDS_TYPE)]
    )
    take_indices = np.full(len(words), len(token_ids) - 1)
    take_indices[np.append(common_indices.drop_null().to_numpy(), long_indices)] = (
        np.arange(len(token_ids) - 1)
    )
    return token_ids.take(take_indices)


def _merge_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(middle: int) -> None:
        if 0 < middle < len(word):
            start = start_by_end[middle]
            end = end_by_start[middle]
            if word[start:end] in ranks:
                heapq.heappush(heap, (ranks[word[start:end]], start, middle, end))

    for middle in range(len(word)):
        push_candidate(middle)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
