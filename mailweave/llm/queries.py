"""Queries that run each corpus operator with production settings on a data directory's tables.

Operators that train on the corpus hold out a fixed fold of documents, so the results also show
how well the model performs on unseen text.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailweave.llm import byte_pairs
from mailweave.llm.columns import text_or_empty
from mailweave.llm.decontamination import find_benchmark_passages
from mailweave.llm.kneser_ney import score_texts, train_kneser_ney
from mailweave.llm.language import identify_languages, train_language_model
from mailweave.llm.near_duplicates import find_near_duplicates
from mailweave.llm.pseudonyms import pseudonymise
from mailweave.llm.quality import evaluate_quality, build_language_profiles
from mailweave.llm.sharding import assign_shards
from mailweave.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from mailweave.operators.skew import ensure_parallelism
from mailweave.sources.tables import Tables

SHARDS = 8
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

SECRET_SETTING = "spark.mailweave.pseudonyms.secret"
# For trial runs only: this secret is public, so anyone can reverse the resulting pseudonyms.
PUBLIC_TRIAL_SECRET = "trial"

_logger = logging.getLogger(__name__)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    benchmark = Tables(spark, data_dir)["benchmark"]
    overlaps = find_benchmark_passages(_load_documents(spark, data_dir), benchmark)
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to `SHARDS` shards, balanced by row count and stratified by source."""
    text = text_or_empty().cast("binary")
    return assign_shards(Tables(spark, data_dir)["documents"], SHARDS).select(
        "doc_id",
        (F.length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Kneser-Ney log10 probability and an add-one unigram baseline."""
    docs = _load_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=7))
    model = train_kneser_ney(docs.filter(~F.col("held_out")))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token IDs and of their decoded bytes."""
    vocabulary = load_multilingual_vocabulary()
    token_ids = F.col("token_ids")
    encoded = byte_pairs.encode(
        _load_documents(spark, data_dir).select("doc_id", "text"), vocabulary
    )
    return encoded.select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(byte_pairs.pack_token_ids(token_ids, vocabulary), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_pairs.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    scored = score_toxicity(
        _load_documents(spark, data_dir), build_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the kinds of PII that were replaced."""
    pseudonymised = pseudonymise(
        _load_documents(spark, data_dir), get_pseudonym_secret(spark)
    )
    kinds = F.array_join(F.array_sort(F.array_distinct("replaced_kinds")), ",")
    return pseudonymised.select("doc_id", "text", "n_replaced", kinds.alias("kinds"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language as the one whose context tree compresses it best."""
    docs = _load_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "code_bits"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    clusters = find_near_duplicates(_load_documents(spark, data_dir))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, language profile distances and filter result."""
    docs = _load_documents(spark, data_dir).select("doc_id", "text", "lang")
    return evaluate_quality(docs, build_language_profiles(docs)).drop("text", "lang")


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on two thirds of the labels in `data_dir`."""
    tables = Tables(spark, data_dir)
    return train_toxicity_model(
        tables["documents"], tables["labels"].filter(~_in_fold(1, of=3))
    )


def load_multilingual_vocabulary(
    tokenizer_dir: str | None = None,
) -> byte_pairs.Vocabulary:
    """Load BPE ranks from `tokenizer_dir`, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return byte_pairs.Vocabulary.read(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Read the `SECRET_SETTING` config, falling back to the public trial secret with a warning."""
    secret = spark.conf.get(SECRET_SETTING, PUBLIC_TRIAL_SECRET)
    if secret == PUBLIC_TRIAL_SECRET:
        _logger.warning(
            "anyone can undo these pseudonyms; set %s for real data", SECRET_SETTING
        )
    return secret


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(Tables(spark, data_dir)["documents"], ["doc_id"])


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to `fold`. A null ID belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
