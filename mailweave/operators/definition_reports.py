"""Usage and data quality reports for the editors of variable definitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailweave.functions import templates
from mailweave.functions.text import join_names, split_names
from mailweave.operators.catalog import column_catalog
from mailweave.operators.definitions import DEFINITION_COLUMNS, VARIABLE_KEY, is_valid
from mailweave.operators.gates import Content, available_columns, is_known_table
from mailweave.operators.graphs import find_connected_components
from mailweave.operators.sequences import running_total, collapse_streaks
from mailweave.operators.skew import HotKeys, salted_join
from mailweave.workspace import materialize

MAX_SUGGESTION_DISTANCE = 2


def index_markers(definitions: DataFrame) -> DataFrame:
    """Return each marker's kind, occurrence count and template count per module."""
    distinct_templates = (
        definitions.filter(F.col("var_structure").contains("%%"))
        .select("module_id", "var_position", "var_structure")
        .distinct()
    )
    template_markers = distinct_templates.select(
        "module_id", templates.markers(F.col("var_structure")).alias("markers")
    )
    # Append the distinct markers to the full list so one explode counts occurrences and templates.
    exploded_markers = template_markers.select(
        "module_id",
        F.size("markers").alias("marker_count"),
        F.posexplode(F.concat("markers", F.array_distinct("markers"))).alias(
            "place", "marker"
        ),
    )
    is_occurrence = F.col("place") < F.col("marker_count")
    marker = F.col("marker")
    kind = (
        F.when(templates.is_recipient_marker(marker), "traveler")
        .when(templates.column_of(marker).isNull(), "malformed")
        .otherwise("content")
    )
    return exploded_markers.groupBy("module_id", "marker").agg(
        templates.token_prefix(marker).alias("prefix"),
        templates.column_of(marker).alias("col_name"),
        kind.alias("kind"),
        F.count_if(is_occurrence).alias("occurrences"),
        F.count_if(~is_occurrence).alias("template_count"),
    )


def find_cross_table_references(parsed: DataFrame) -> DataFrame:
    """Find keys and markers of valid definitions that name a table other than the source table."""

    def parse_references(role: str, tokens_col: str) -> Column:
        return F.transform(
            tokens_col,
            lambda token: F.struct(
                F.lit(role).alias("col_role"),
                templates.token_prefix(token).alias("named_table"),
                templates.column_of(token).alias("col_name"),
            ),
        )

    refs = F.concat(
        parse_references("key", "entries"), parse_references("content", "markers")
    )
    return (
        parsed.filter(is_valid())
        .select(*VARIABLE_KEY, "table_name", F.inline(refs))
        .filter(
            (F.col("col_name") != "") & (F.col("named_table") != F.col("table_name"))
        )
        .distinct()
    )


def shared_content_ids(specs: DataFrame) -> DataFrame:
    """Find content ids shared by several specs in a run, and the columns only some specs have.

    Lookups merge these specs. A consumer that overwrites one with another loses ``at_risk_cols``.
    """
    columns = specs.select(
        "run_id",
        templates.content_id().alias("content_id"),
        F.posexplode(F.array_distinct(split_names("content_cols"))).alias(
            "place", "col_name"
        ),
    )
    # Every spec has exactly one column at position 0, so counting those gives the spec count.
    column_stats = columns.groupBy("run_id", "content_id", "col_name").agg(
        F.count("*").alias("specs"), F.count_if(F.col("place") == 0).alias("first_in")
    )
    content_id_stats = column_stats.groupBy("run_id", "content_id").agg(
        F.sum("first_in").alias("spec_count"),
        F.sort_array(F.collect_list(F.struct("col_name", "specs"))).alias("columns"),
    )
    at_risk = F.filter("columns", lambda column: column["specs"] < F.col("spec_count"))
    return content_id_stats.filter(F.col("spec_count") > 1).select(
        "run_id",
        "content_id",
        "spec_count",
        join_names("columns.col_name").alias("all_cols"),
        join_names(at_risk["col_name"]).alias("at_risk_cols"),
    )


def compare_sources(all_definitions: DataFrame) -> DataFrame:
    """Find variables whose live and backup definitions differ, for runs that have both sources."""
    is_live = F.col("def_source") == "live"
    presence = [
        F.bool_or(is_live).alias("in_live"),
        F.bool_or(~is_live).alias("in_backup"),
    ]
    change_kind = (
        F.when(~F.bool_or("in_live"), "added")
        .when(~F.bool_or("in_backup"), "removed")
        .otherwise("changed")
    )
    diffs = (
        all_definitions.groupBy(*DEFINITION_COLUMNS)
        .agg(*presence)
        .groupBy(*VARIABLE_KEY)
        .agg(
            change_kind.alias("change_kind"),
            F.count_if(~F.col("in_backup")).alias("live_only"),
            F.count_if(~F.col("in_live")).alias("backup_only"),
        )
        .filter(F.col("live_only") + F.col("backup_only") > 0)
    )
    runs = (
        all_definitions.groupBy("run_id")
        .agg(*presence)
        .filter(F.col("in_live") & F.col("in_backup"))
    )
    return HotKeys.find(all_definitions, ["run_id"]).join(
        diffs, runs, ["run_id"], "left_semi", spread_by=["module_id", "var_position"]
    )


def module_versions(definitions: DataFrame, requests: DataFrame) -> DataFrame:
    """Build each module's version history, merging consecutive runs with the same definition set.

    Sets are compared by size and an order-independent 128-bit fingerprint, which avoids shuffling
    the text or collecting the sets.
    """
    hash_inputs = [
        "var_position",
        *(
            part
            for name in ("var_source", "var_structure")
            for part in (name, F.isnull(name))
        ),
    ]
    definition_hashes = definitions.select(
        "module_id",
        "run_id",
        F.xxhash64(F.lit(1), *hash_inputs).alias("high"),
        F.xxhash64(F.lit(2), *hash_inputs).alias("low"),
    ).distinct()
    fingerprint = F.struct(
        F.count("*").alias("size"),
        F.bit_xor("high").alias("high"),
        F.bit_xor("low").alias("low"),
    )
    states = HotKeys.find(definitions, ["run_id"]).join(
        definition_hashes.groupBy("module_id", "run_id").agg(
            fingerprint.alias("state")
        ),
        requests.select("run_id", "submitted_at"),
        ["run_id"],
        spread_by=["module_id"],
    )
    order_by = ["submitted_at", "run_id"]
    versions = materialize(
        collapse_streaks(materialize(states), ["module_id"], order_by, "state")
    )
    return running_total(versions, ["module_id"], order_by, F.lit(1)).select(
        "module_id",
        F.col("running_total").alias("version_no"),
        F.col("run_id").alias("first_run_id"),
        F.col("submitted_at").alias("valid_from"),
        F.col("following.submitted_at").alias("valid_to"),
        F.col("streak_length").alias("run_count"),
        F.col("state.size").alias("variable_count"),
    )


def column_usage(specs: DataFrame, content: Content) -> DataFrame:
    """Count the specs, modules and runs that depend on each content table column."""
    known_table_specs = specs.filter(is_known_table(content)).withColumns(
        {
            "keys": split_names(F.lower("key_cols")),
            "shown": split_names(F.lower("content_cols")),
        }
    )
    counts = {
        "key_specs": F.count_if(F.array_contains("keys", F.col("name"))),
        "content_specs": F.count_if(F.array_contains("shown", F.col("name"))),
        "module_count": F.count_distinct("module_id"),
        "run_count": F.count_distinct("run_id"),
    }
    usage = (
        known_table_specs.withColumn("name", F.explode(F.array_union("keys", "shown")))
        .groupBy("table_name", "name")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return (
        column_catalog(content)
        .withColumn("name", F.lower("col_name"))
        .join(usage, ["table_name", "name"], "left")
        .select("table_name", "col_name", *counts)
        .fillna(0)
    )


def suggest_columns(missing: DataFrame, content: Content) -> DataFrame:
    """Suggest the closest column in the same table for each unknown name, by edit distance."""
    candidates = F.transform(
        available_columns(content),
        lambda name: F.struct(
            F.levenshtein(F.lower("col_name"), name).alias("distance"),
            name.alias("name"),
        ),
    )
    is_close_match = F.col("best.distance") <= MAX_SUGGESTION_DISTANCE
    return (
        missing.groupBy("table_name", "col_name")
        .agg(F.count_distinct("run_id").alias("run_count"))
        .withColumn("best", F.array_min(candidates))
        .select(
            "*",
            "best.distance",
            F.when(is_close_match, F.col("best.name")).alias("suggestion"),
        )
        .drop("best")
    )


def release_groups(definitions: DataFrame) -> DataFrame:
    """Group campaigns that are directly or transitively connected by shared modules.

    Each campaign is linked only to the minimum campaign id of each of its modules. This gives the
    same connected components as linking all pairs, with one edge per campaign-module pair.
    """
    usages = materialize(definitions.select("module_id", "campaign_id").distinct())
    owners = usages.groupBy("module_id").agg(F.min("campaign_id").alias("owner_id"))
    edges = materialize(
        salted_join(usages, owners, ["module_id"], spread_by=["campaign_id"])
    )
    roots = find_connected_components(edges.select("campaign_id", "owner_id"))

    owned_module_count = F.count_if(F.col("campaign_id") == F.col("owner_id"))
    members = materialize(
        edges.groupBy("campaign_id")
        .agg(owned_module_count.alias("owned_modules"))
        .join(roots.toDF("campaign_id", "root"), "campaign_id", "left")
        .withColumn("group_id", F.coalesce("root", "campaign_id"))
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_campaigns"),
        F.sum("owned_modules").alias("group_modules"),
    )
    return salted_join(
        members, group_sizes, ["group_id"], spread_by=["campaign_id"]
    ).select("campaign_id", *group_sizes.columns)
