"""Near-duplicate text clustering with bottom-k MinHash sketches.

A text's sketch is the k smallest values of one hash function over its shingles (Broder, "On the
resemblance and containment of documents", 1997). Texts that share a posting list in the inverted
index are candidate pairs. Their similarity is estimated from the sketch of their union, and pairs
that pass are verified against their full shingle sets.

Exact duplicates are collapsed into one node up front. Near duplicates and common passages still
produce long posting lists, whose members are compared with the list's leader rather than pairwise.
If a list still spans several clusters, an exact prefix filter on the full sets (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008) finds any matches between them.
Near duplicates also share rare edits, so a bitmap filter (Sandes et al., "Bitmap Filter: Speeding
up Exact Set Similarity Joins with Bitwise Operations", 2020) prunes pairs that provably cannot
reach the similarity threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailweave.llm import arrays
from mailweave.llm.columns import text_key, unique_column_name, with_struct_fields
from mailweave.llm.words import NOT_WHITE_SPACE, Words, mix
from mailweave.operators.graphs import find_connected_components
from mailweave.operators.skew import HotKeys, broadcast_if_small, salted_join
from mailweave.workspace import materialize, scratch_space, temporary_folder

POSTINGS_PER_FILE = 100_000
# Values that collide on the same bit cancel out, so the bitmap width scales with the set size.
PARITY_BITS_PER_VALUE = 16
MAX_PARITY_WORDS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 75
    """The minimum Jaccard similarity, in percent, for two texts to match."""
    sketch_size: int = 64
    miss_rate: float = 1e-8
    """The sketch filter's maximum false negative rate for a pair exactly at the threshold."""
    short_list: int = 16
    """The maximum posting list length for pairwise comparison. Affects performance, not results."""

    def min_shared(self, union_size: Column) -> Column:
        """Return the minimum number of values in their union's sketch that two texts must share."""
        p, k = self.min_percent / 100, self.sketch_size
        binomial_pmf = (math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        cutoff = sum(tail <= self.miss_rate for tail in accumulate(binomial_pmf))
        return F.least(self.min_overlap(union_size), F.lit(max(cutoff, 1)))

    def min_overlap(self, union_size: Column) -> Column:
        """Return the minimum number of shingles that two texts must share to match."""
        return F.ceil(union_size * self.min_percent / 100)

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes sharing `overlap` shingles reach the threshold."""
        percent = self.min_percent
        return (100 + percent) * overlap.cast("bigint") >= percent * (size + other_size)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` (whether ``doc_id`` is the component id).

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text is represented by the set
    of its 64-bit shingle hashes; a text shorter than a shingle counts as one shingle.
    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own.

    Null texts and texts without words have an empty set and match nothing. Rows are matched by
    text, regardless of their ids. Duplicate rows get the same result, and null ids sort last.
    """
    key_col = unique_column_name(docs, "key")
    info_col = unique_column_name(docs, "found")
    cluster_info = F.struct("size", "first_id").alias(info_col)
    joined = _join_by_text(
        docs, _cluster_texts(docs, similarity), key_col, cluster_info
    )
    size = F.col(info_col)["size"]
    doc_id = F.col("doc_id")
    component_id = F.when(size > 0, F.col(info_col)["first_id"]).otherwise(doc_id)
    is_canonical = doc_id.eqNullSafe(component_id)
    output_cols = {
        "n_shingles": size,
        "component_id": component_id,
        "kept": is_canonical,
    }
    return joined.drop(*output_cols).withColumns(output_cols).drop(key_col, info_col)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each `find_near_duplicates` cluster, unchanged.

    Ties are broken by the smallest text digest, then arbitrarily among that text's rows.
    Rows without words are never considered duplicates, so all of them are kept.
    """
    key_col = unique_column_name(docs, "key")
    info_col = unique_column_name(docs, "found")
    clustered = _find_clustered_texts(docs, similarity)
    cluster_info = F.struct("doc_id", "is_first", "is_tied").alias(info_col)
    is_canonical = F.col(info_col)["is_first"] & F.col(info_col)["doc_id"].eqNullSafe(
        F.col("doc_id")
    )

    joined = _join_by_text(
        docs, broadcast_if_small(clustered), key_col, cluster_info, "left"
    )
    untied = joined.filter(
        F.col(info_col).isNull() | (is_canonical & ~F.col(info_col)["is_tied"])
    )
    # With unique ids there are no ties, and Spark skips this second scan of the texts.
    tied = _join_by_text(
        docs, broadcast_if_small(clustered.filter("is_tied")), key_col, cluster_info
    )
    return untied.union(tied.filter(is_canonical).dropDuplicates([key_col])).drop(
        key_col, info_col
    )


def _find_clustered_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the texts in multi-row clusters, flagging each canonical text with ``is_first``.

    ``is_tied`` flags a canonical text whose smallest ``doc_id`` may occur in several of its rows.
    """
    clustered = _cluster_texts(docs, similarity).filter(
        (F.col("size") > 0) & (F.col("rows") > 1)
    )
    duplicate_ids = docs.groupBy("doc_id").count().filter(F.col("count") > 1)
    is_canonical = F.col("key") == F.col("first_key")
    is_ambiguous = F.col("doc_id").isNull() | F.col("count").isNotNull()
    return materialize(
        clustered.join(duplicate_ids, "doc_id", "left").select(
            "key",
            "copies",
            "doc_id",
            is_canonical.alias("is_first"),
            (is_canonical & is_ambiguous & (F.col("copies") > 1)).alias("is_tied"),
        )
    )


def _join_by_text(
    docs: DataFrame, texts: DataFrame, key_col: str, payload: Column, how: str = "inner"
) -> DataFrame:
    """Join `docs` to `texts` on the text digest, adding `key_col` and the `payload` column.

    Texts with very many ``copies`` are salted. Exact duplicates compress so well in a shuffle that
    Spark may not detect their partition as skewed.
    """
    hot_keys = HotKeys.from_counts(
        texts.select(F.col("key").alias(key_col), "copies"), [key_col], "copies"
    )
    lookup = texts.select(F.col("key").alias(key_col), payload)
    return hot_keys.join(
        docs.withColumn(key_col, text_key()),
        lookup,
        [key_col],
        how,
        spread_by=["doc_id"],
    )


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Cluster the `_build_sketches` texts, adding ``rows``, ``first_id`` and ``first_key``."""
    spark = docs.sparkSession
    path = f"{temporary_folder(spark)}/classes"
    with scratch_space(spark):
        texts = materialize(_build_sketches(docs, similarity))
        members = materialize(
            _with_component_label(
                texts.drop("values"), _find_component_roots(docs, texts, similarity)
            )
        )
        canonical = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
        clusters = members.groupBy("label").agg(
            F.count("*").alias("texts"),
            F.sum("copies").alias("rows"),
            canonical["doc_id"].alias("first_id"),
            canonical["key"].alias("first_key"),
        )
        _salted_join(members, materialize(clusters), "label", "texts").write.parquet(
            path
        )
    return spark.read.parquet(path)


def _salted_join(
    nodes: DataFrame, groups: DataFrame, key_col: str, count_col: str
) -> DataFrame:
    """Join `nodes` to their materialized `groups`, salting hot keys based on `count_col`."""
    return HotKeys.from_counts(groups, [key_col], count_col).join(
        nodes, groups, [key_col], spread_by=["node"]
    )


def _build_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one ``node`` per distinct text, with its shingle set ``size`` and sketch ``values``."""
    keyed = docs.select(text_key().alias("key"), "doc_id", "text")
    sketched = with_struct_fields(
        keyed, _bottom_k_sketch(similarity.shingle_words, similarity.sketch_size)
    )
    texts = sketched.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("size").alias("size"),
        F.first("values").alias("values"),
    )
    return texts.withColumn("node", F.monotonically_increasing_id())


def _bottom_k_sketch(shingle_words: int, k: int | None) -> Column:
    """Return a text's shingle set ``size`` and its `k` smallest hash ``values`` (all if None)."""

    def sketch_chunk(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, NOT_WHITE_SPACE)
        starts, _, hashes = words.shingles(shingle_words)
        hashes, offsets = mix(hashes).view(np.int64), np.searchsorted(
            starts, words.bounds
        )
        sets = [arrays.distinct(hashes[start:end]) for start, end in pairwise(offsets)]
        sketches = [values[:k] for values in sets]
        values = arrays.list_array(
            np.concatenate(sketches), arrays.sizes_to_offsets(list(map(len, sketches)))
        )
        return pa.record_batch(
            {"size": list(map(len, sets)), "values": values}
        ).to_struct_array()

    @F.arrow_udf("size bigint, values array<bigint>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                sketch_chunk(texts[row_slice])
                for row_slice in arrays.slice_by_text_bytes(texts)
            ]
        )

    return sketch_udf("text")


def _find_component_roots(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `find_connected_components` roots for the graph of matches between `texts`."""
    postings = _build_postings(texts, similarity.min_shared(F.col("size")), materialize)
    # Only candidates remain at this point, so their tables need far fewer files than the corpus.
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    search = _SimilaritySearch(
        similarity, files=max(postings.count() // POSTINGS_PER_FILE, parallelism)
    )
    return search.roots(docs, texts, postings)


def _build_postings(
    sets: DataFrame,
    min_overlap: Column,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build a prefix-filtered inverted index covering all pairs with at least `min_overlap`.

    ``values`` are ordered by ascending frequency, and a posting's ``rest`` is the length of the
    suffix starting at its ``value``. The overlap of two sets cannot exceed either suffix length at
    their first shared value, so postings with too short a suffix (the most frequent values) are
    dropped.
    """
    postings = sets.select("node", "size", F.explode("values").alias("value"))
    shared_values = materialize_fn(
        postings.groupBy("value").count().filter(F.col("count") > 1)
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "value")
    )
    ranked = _salted_join(postings, shared_values, "value", "count").withColumn(
        "rest", suffix_length
    )
    return materialize_fn(ranked.filter(F.col("rest") >= min_overlap).drop("count"))


@dataclass(frozen=True)
class _SimilaritySearch:
    """Clusters texts from their sketch postings, materializing each step in `files` partitions."""

    similarity: SimilarityConfig
    files: int

    def roots(
        self, docs: DataFrame, texts: DataFrame, postings: DataFrame
    ) -> DataFrame:
        shared_postings = self._with_leaders(postings)
        is_short = F.col("length") <= self.similarity.short_list
        short_lists = shared_postings.filter(is_short)
        long_lists = shared_postings.filter(~is_short)
        sets = self._full_sets(
            docs, texts.join(_distinct_nodes(shared_postings), "node")
        )

        size_filter = _can_reach_threshold(
            F.least("size", "other_size"), self.similarity
        )
        pairs = short_lists.join(_with_other_prefix(short_lists, "value"), "value")
        candidate_pairs = pairs.filter(
            (F.col("node") < F.col("other_node")) & size_filter
        )
        leader_pairs = long_lists.filter(F.col("node") != F.col("leader")).select(
            "node", "leader"
        )
        edges = self._links(
            candidate_pairs.select("node", "other_node").union(leader_pairs), sets
        )
        roots = find_connected_components(edges, store=self._store)

        unresolved = self._store(
            sets.join(self._in_mixed_lists(long_lists, roots), "node")
        )
        if unresolved.isEmpty():
            return roots
        edges = self._store(
            self._links(self._pairs_across_classes(unresolved, roots), unresolved)
        )
        return (
            roots
            if edges.isEmpty()
            else find_connected_components(roots.union(edges), store=self._store)
        )

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize(df.repartition(self.files))

    def _with_leaders(self, postings: DataFrame) -> DataFrame:
        """Add each posting list's ``length`` and ``leader``, dropping single-entry lists."""
        # The leader has the least unique content, so it is likely to match most other members.
        shared_fraction = F.col("rest") / F.least(
            "size", F.lit(self.similarity.sketch_size)
        )
        list_stats = postings.groupBy("value").agg(
            F.count("*").alias("length"),
            F.max_by("node", F.struct(shared_fraction, "node")).alias("leader"),
        )
        shared_values = self._store(list_stats.filter(F.col("length") > 1))
        return self._store(_salted_join(postings, shared_values, "value", "length"))

    def _full_sets(self, docs: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute the full shingle set (``values``) and the ``sketch`` for the given `texts`."""
        candidates = broadcast_if_small(
            self._store(texts.select("key", "copies", "node"))
        )
        joined = _join_by_text(
            docs.select("doc_id", "text"), candidates, "key", F.col("node")
        )
        deduplicated = (
            joined.select("node", "text")
            .dropDuplicates(["node"])
            .repartition(self.files)
        )
        sets = with_struct_fields(
            deduplicated, _bottom_k_sketch(self.similarity.shingle_words, None)
        )
        sketch = F.slice("values", 1, self.similarity.sketch_size)
        return materialize(sets.drop("text").withColumn("sketch", sketch))

    def _links(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Filter candidate `pairs` by their sketch estimate, then by exact Jaccard similarity."""

        def join_both_sides(pairs: DataFrame, *columns: str) -> DataFrame:
            node_attrs = sets.select("node", *columns)
            return (
                self._store(pairs)
                .join(node_attrs, "node")
                .join(_with_other_prefix(node_attrs), "other_node")
            )

        union = F.sort_array(F.array_union("sketch", "other_sketch"))
        union_sketch = F.slice(union, 1, self.similarity.sketch_size)
        shared_values = F.array_intersect(
            F.array_intersect("sketch", "other_sketch"), union_sketch
        )
        sketch_filter = F.size(shared_values) >= self.similarity.min_shared(
            F.size(union)
        )
        candidates = join_both_sides(pairs.distinct(), "sketch").filter(sketch_filter)

        overlap = F.size(F.array_intersect("values", "other_values"))
        set_pairs = join_both_sides(
            candidates.select("node", "other_node"), "size", "values"
        )
        return set_pairs.filter(_can_reach_threshold(overlap, self.similarity)).select(
            "node", "other_node"
        )

    def _in_mixed_lists(self, postings: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the nodes in posting lists that span more than one cluster."""
        labelled = self._store(_with_component_label(postings, roots))
        is_mixed = (F.min("label") < F.max("label")).alias("is_mixed")
        mixed_lists = self._store(
            labelled.groupBy("value").agg(is_mixed).filter("is_mixed")
        )
        return _distinct_nodes(labelled.join(mixed_lists, "value"))

    def _pairs_across_classes(self, sets: DataFrame, roots: DataFrame) -> DataFrame:
        """Return candidate pairs of `sets` from different clusters, with no false negatives."""
        postings = _build_postings(
            sets, self.similarity.min_overlap(F.col("size")), self._store
        )
        list_bounds = postings.groupBy("value").agg(
            F.min("size").alias("other_size"), F.max("rest").alias("other_rest")
        )
        positional_filter = _can_reach_threshold(
            F.least("rest", "other_rest"), self.similarity
        )
        candidates = postings.join(self._store(list_bounds), "value").filter(
            positional_filter
        )
        bitmaps = self._store(_parity_bitmaps(sets).join(roots, "node", "left"))
        labelled = self._store(
            _with_component_label(candidates.select(*postings.columns), bitmaps)
        )

        # Members of a posting list's largest cluster don't need to be joined with each other.
        cluster_sizes = labelled.groupBy("value", "label").count()
        largest_clusters = cluster_sizes.groupBy("value").agg(
            F.max_by("label", "count").alias("largest")
        )
        other_postings = _with_other_prefix(labelled, "value").join(
            self._store(largest_clusters), "value"
        )
        minority_postings = self._store(
            other_postings.filter(F.col("other_label") != F.col("largest"))
        )
        pairs = salted_join(labelled, minority_postings, ["value"], spread_by=["node"])
        is_ordered_pair = (F.col("label") == F.col("largest")) | (
            F.col("label") < F.col("other_label")
        )
        bitmap_filter = _can_reach_threshold(_overlap_upper_bound(), self.similarity)
        return pairs.filter(is_ordered_pair & positional_filter & bitmap_filter).select(
            "node", "other_node"
        )


def _parity_bitmaps(sets: DataFrame) -> DataFrame:
    """Build each node's ``parity`` bitmap by XORing one bit for each of its ``values``."""
    (mean_size,) = sets.agg(F.avg("size")).first()
    num_words = min(math.ceil(mean_size * PARITY_BITS_PER_VALUE / 64), MAX_PARITY_WORDS)

    @F.arrow_udf("array<bigint>")
    def parity_udf(value_lists: pa.Array) -> pa.Array:
        values = value_lists.flatten().to_numpy()
        sizes = value_lists.value_lengths().to_numpy()
        offsets = arrays.sizes_to_offsets([num_words] * len(value_lists))
        words = np.zeros(offsets[-1], np.int64)
        word_indices = np.repeat(offsets[:-1], sizes) + (values >> 6) % num_words
        np.bitwise_xor.at(words, word_indices, 1 << (values & 63))
        return arrays.list_array(words, offsets)

    return sets.select("node", parity_udf("values").alias("parity"))


def _overlap_upper_bound() -> Column:
    """Bound a pair's overlap from above: each differing parity bit implies an unshared value."""
    xor_words = F.zip_with(
        "parity", "other_parity", lambda left, right: left.bitwiseXOR(right)
    )
    hamming_distance = F.aggregate(
        xor_words, F.lit(0), lambda acc, word: acc + F.bit_count(word)
    )
    return F.shiftright(F.col("size") + F.col("other_size") - hamming_distance, 1)


def _can_reach_threshold(overlap: Column, similarity: SimilarityConfig) -> Column:
    return similarity.is_reached(overlap, F.col("size"), F.col("other_size"))


def _distinct_nodes(postings: DataFrame) -> DataFrame:
    return postings.select("node").distinct()


def _with_component_label(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``label`` column holding the component root of each row's ``node``."""
    joined = df.join(roots, "node", "left")
    return joined.withColumn("label", F.coalesce("parent", "node")).drop("parent")


def _with_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix all columns except `join_keys` with ``other_``, for the right side of a self-join."""
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )
