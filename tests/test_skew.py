"""Salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from mailweave.operators import skew
from mailweave.operators.skew import HotKeys, salted_join, ensure_parallelism
from mailweave.workspace import materialize
from tests.support import (
    SHUFFLE_JOIN_SETTINGS,
    row_multiset,
    physical_plan,
    session_settings,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and some have a null key."""
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 7).when(id_col % 50 != 1, id_col % 400)
    return spark.range(9000).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.createDataFrame(
        [(7, 1), (7, 2), (8, 3), (None, 4)], "key int, partner int"
    )
    joined_df = salted_join(skewed, right_df, ["key"], how, spread_by=["id"])
    assert row_multiset(joined_df) == row_multiset(skewed.join(right_df, ["key"], how))


def test_hot_key_is_split_across_partitions(spark, skewed):
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        joined_df = salted_join(
            skewed, spark.range(400).toDF("key"), ["key"], spread_by=["id"]
        )
        partition_counts_df = (
            joined_df.filter("key = 7").groupBy(F.spark_partition_id()).count()
        )
        assert (
            max(row_count for _, row_count in partition_counts_df.collect()) < 3000 / 3
        )


def test_salted_join_handles_hot_keys_on_either_or_both_sides(spark, skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    left_df = skewed.filter("id < 500")
    for hot_key in (7, 8):
        right_df = spark.range(2000).selectExpr(
            "id AS no", f"if(id < 400, id, {hot_key}) AS key"
        )
        right_hot_keys = HotKeys.find(right_df, ["key"])
        joined_df = hot_keys.join(
            left_df, right_df, ["key"], spread_by=["id"], hot_in_small=right_hot_keys
        )
        assert hot_keys and right_hot_keys
        assert row_multiset(joined_df) == row_multiset(left_df.join(right_df, "key"))


def test_precomputed_counts_salt_hot_key_without_column_name_collisions(spark, skewed):
    counts_df = materialize(skewed.groupBy("key").count())
    hot_keys = HotKeys.from_counts(counts_df, ["key"], "count")
    assert not HotKeys.from_counts(counts_df.filter("key != 7"), ["key"], "count")
    left_df = skewed.withColumn("_Slice", F.lit("mine"))
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        joined_df = hot_keys.join(left_df, counts_df, ["key"], spread_by=["id"])
        assert row_multiset(joined_df) == row_multiset(left_df.join(counts_df, "key"))
        partition_counts_df = (
            joined_df.filter("key = 7").groupBy(F.spark_partition_id()).count()
        )
        assert (
            max(row_count for _, row_count in partition_counts_df.collect()) < 3000 / 3
        )


def test_uniform_distribution_has_no_hot_keys(spark):
    uniform_df = spark.range(64_000).select((F.col("id") % 64).alias("key"))
    assert not HotKeys.find(uniform_df, ["key"])


def test_hot_key_detection_skips_small_materialized_tables(skewed):
    assert HotKeys.find(skewed, ["key"])
    assert not HotKeys.find(materialize(skewed), ["key"])


def test_repartitions_only_when_input_is_small_or_has_few_files(skewed, monkeypatch):
    single_file_df = materialize(skewed.coalesce(1))
    file_per_core_df = materialize(skewed)
    assert "Exchange" in physical_plan(ensure_parallelism(file_per_core_df, ["key"]))
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    assert "Exchange" in physical_plan(ensure_parallelism(single_file_df, ["key"]))
    assert ensure_parallelism(file_per_core_df, ["key"]) is file_per_core_df
    assert ensure_parallelism(skewed, ["key"]) is skewed


def test_rejects_joins_that_cannot_be_salted_correctly(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    with pytest.raises(ValueError, match="full join"):
        hot_keys.join(skewed, skewed, ["key"], "full", spread_by=["id"])
    with pytest.raises(ValueError, match="left join"):
        hot_keys.join(
            skewed, skewed, ["key"], "left", spread_by=["id"], hot_in_small=hot_keys
        )
    with pytest.raises(ValueError, match="must include"):
        hot_keys.join(skewed, skewed, ["id"], spread_by=["id"])
