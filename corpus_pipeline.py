"""Corpus pipeline: filter toxicity, deduplicate, decontaminate, pseudonymise and tokenise.

Each stage takes the session, the previous stage's output, and the data directory containing the
other input tables. All stages except the last preserve the input schema.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailweave.llm import byte_pairs
from mailweave.llm.columns import text_or_empty
from mailweave.llm.decontamination import drop_contaminated
from mailweave.llm.near_duplicates import drop_near_duplicates
from mailweave.llm.pseudonyms import pseudonymise_text
from mailweave.llm.queries import (
    load_multilingual_vocabulary,
    get_pseudonym_secret,
    build_toxicity_model,
)
from mailweave.llm.toxicity import drop_toxic
from mailweave.session import default_settings
from mailweave.sources.tables import Tables
from mailweave.workspace import temporary_folder

MEMORY_SETTINGS = {
    # Python workers are reused across stages, and each retains the memory of its largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": 1_000_000,
    # Spark retains every plan string, and the BPE ranks add megabytes to these strings.
    "spark.sql.maxPlanStringLength": 100_000,
}
BROADCAST_WORD_BYTES = 4 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_settings(stage: Stage) -> Stage:
    """Decorate a stage to apply any `MEMORY_SETTINGS` not already set on the session."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in MEMORY_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_memory_settings
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Each row is classified by its text alone. Null text is treated as empty.
    """
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


@_with_memory_settings
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping each group's lowest id.

    Rows with null or empty text are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


@_with_memory_settings
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark passage from `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, Tables(spark, sf_dir)["benchmark"])


def disguise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise personal data (PII), preserving all rows and null texts.

    Text length is unchanged, so ``n_chars`` remains valid.
    """
    return docs.withColumn(
        "text", pseudonymise_text(F.col("text"), get_pseudonym_secret(spark))
    )


@_with_memory_settings
def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-trip check ``decodes_back``.

    All rows are kept, and null or empty text yields no tokens. Existing columns with these names
    are overwritten.
    """
    vocabulary = load_multilingual_vocabulary()
    token_ids = F.col("token_ids")
    checks = {
        "n_tokens": F.size(token_ids).cast("bigint"),
        "decodes_back": byte_pairs.decode(token_ids, vocabulary)
        == text_or_empty().cast("binary"),
    }
    encoded = byte_pairs.encode(docs, vocabulary, BROADCAST_WORD_BYTES)
    return encoded.withColumns(checks).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", disguise_personal_data),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all `STAGES` on the documents in `sf_dir` and return the final output.

    Each stage is checkpointed to Parquet, so losing an executor only recomputes part of one stage.
    Checkpoints go to new subdirectories of `output_dir`, or by default to the shared temporary
    directory until the session ends. The session configuration is restored afterwards.
    """
    checkpoint_dir = output_dir or temporary_folder(spark)
    docs = Tables(spark, sf_dir)["documents"]
    with default_settings(spark, MEMORY_SETTINGS):
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
            docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
