"""Resolve inherited destination images and detect route key collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailweave.functions.text import lookup_key
from mailweave.operators.definitions import SCOPE_COLUMNS, has_scope
from mailweave.operators.graphs import inherit_ancestor_value
from mailweave.operators.sequences import latest_by_row_id


def inherit_images(destinations: DataFrame) -> DataFrame:
    """Return each destination's image, falling back to the nearest ancestor that has one."""
    tree_keys = [*SCOPE_COLUMNS, "locale"]
    nodes = _filter_complete_keys(destinations).select(
        *SCOPE_COLUMNS,
        F.lower("locale").alias("locale"),
        "row_id",
        F.col("destination_id").alias("node"),
        F.col("parent_id").alias("parent"),
        F.col("hero_url").alias("value"),
    )
    return inherit_ancestor_value(
        latest_by_row_id(nodes, ["node", *tree_keys]), tree_keys
    ).select(
        *tree_keys,
        F.col("node").alias("destination_id"),
        F.col("value").alias("hero_url"),
        F.col("source").alias("source_destination_id"),
        "hops",
    )


def find_route_key_collisions(destinations: DataFrame) -> DataFrame:
    """Find colliding lookup keys (e.g. routes 1 to 23 and 12 to 3) and each key's latest route."""
    key = lookup_key("origin_id", "destination_id", "locale").alias("lookup_key")
    routes = (
        _filter_complete_keys(destinations)
        .filter(F.col("origin_id").isNotNull())
        .groupBy(*SCOPE_COLUMNS, key, "origin_id", "destination_id")
        .agg(F.count("*").alias("rows"), F.max("row_id").alias("row_id"))
    )
    key_stats = routes.groupBy(*SCOPE_COLUMNS, "lookup_key").agg(
        F.count("*").alias("route_count"),
        F.max_by("origin_id", "row_id").alias("winner_origin_id"),
        F.max_by("destination_id", "row_id").alias("winner_destination_id"),
        (F.sum("rows") - F.max_by("rows", "row_id")).alias("hidden_rows"),
    )
    return key_stats.filter(F.col("route_count") > 1)


def _filter_complete_keys(destinations: DataFrame) -> DataFrame:
    return destinations.filter(
        has_scope() & F.col("locale").isNotNull() & F.col("destination_id").isNotNull()
    )
