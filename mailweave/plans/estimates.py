"""Low-cost approximate queries with known error bounds, for planning a build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailweave.jobs.preparation import active_definitions
from mailweave.operators import key_filter, sketches
from mailweave.operators.hotels import OFFER_KEY, filter_valid_offers
from mailweave.operators.recipients import get_recipient_offer_keys
from mailweave.sinks.stored_table import store_table
from mailweave.sources.tables import Tables
from mailweave.workspace import materialize, new_folder


def approx_lookup_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hotel lookup's key cardinality per point of sale, per site and overall."""
    return sketches.estimate_key_counts(Tables(spark, data_dir)["hotel_content"])


def approx_value_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value size quantiles per text column, for sizing dictionaries and e-mails."""
    return sketches.estimate_value_sizes(Tables(spark, data_dir).content)


def approx_hot_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which hotel keys recipients request most, for the template renderer to cache."""
    return sketches.find_frequent_hotel_keys(Tables(spark, data_dir)["travelers"])


def approx_content_precheck(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of hotel keys that have content, and probe it with recipient keys."""
    tables = Tables(spark, data_dir)
    blocks = key_filter.build_bloom_filter(
        filter_valid_offers(tables["hotel_content"]), OFFER_KEY
    )
    bloom_filter = store_table(
        blocks, output_dir or new_folder(spark, "hotel_key_filter")
    )
    keys = materialize(
        get_recipient_offer_keys(
            tables["travelers"], active_definitions(tables).scopes()
        )
    )
    return key_filter.probe_bloom_filter(
        keys, OFFER_KEY, bloom_filter, spread_by=["recipient_id"]
    ).select("recipient_id", "run_id", F.col("may_exist").alias("may_have_content"))
