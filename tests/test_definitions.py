"""Tests for parsing and selecting variable definitions. The malformed inputs are synthetic."""

import random

from pyspark.sql import functions as F

from mailweave.jobs.preparation import active_definitions
from mailweave.operators.definitions import Definitions, parse_definitions
from mailweave.sources.schemas import VAR_DEFS_SCHEMA
from mailweave.sources.tables import Tables
from tests.support import (
    SHUFFLE_JOIN_SETTINGS,
    row_multiset,
    make_definition,
    session_settings,
    write_tables,
)

NO_SPEC = (None, None, None)

CASES = {
    ("tbl|t.a;t.b", "%%t.y%% %%t.x%% %%t.y%%"): ("valid", "t", "a##b", "x##y"),
    ("tbl|t.b;t.a;t.b", "%%t.x%%%%t.Y%%"): ("valid", "t", "b##a##b", "Y##x"),
    ("tbl|t.a", "%%traveler.n%% %%t.x%% 100%% off"): ("valid", "t", "a", "x"),
    ("tbl|t.a", "%%Traveler.n%%"): ("valid", "t", "a", "n"),
    ("tbl|t.a|u.b", "%%t.x%%"): ("valid", "t", "a", "x"),
    ("tbl|t.a.z", "%%t.x.q%%"): ("valid", "t", "a", "x"),
    ("tbl|t.a;u.b", "%%v.x%%"): ("valid", "t", "a##b", "x"),
    ("tbl|t.a;t.", "%%t.x%% %%t.%%"): ("valid", "t", "a", "x"),
    ("| t. a", "%%t.x\n%%"): ("valid", " t", " a", "x\n"),
    (None, "%%t.x%%"): ("skip:no_source", *NO_SPEC),
    ("literal", None): ("skip:no_table_ref", *NO_SPEC),
    ("tbl|t.", "%%t.x%%"): ("skip:empty_keys", *NO_SPEC),
    ("tbl|t.a", "no markers"): ("skip:no_content_cols", *NO_SPEC),
    ("tbl|t.a", "%%traveler%% %%t.%%"): ("skip:no_content_cols", *NO_SPEC),
    ("tbl|t.a;", "%%t.x%%"): ("reject:key_without_dot", *NO_SPEC),
    ("tbl|", None): ("reject:key_without_dot", *NO_SPEC),
    ("tbl|.a", "%%t.x%%"): ("reject:empty_table_name", *NO_SPEC),
    ("tbl|t.a", None): ("reject:null_template", *NO_SPEC),
    ("tbl|t.a", "%%x%%"): ("reject:token_without_dot", *NO_SPEC),
    ("tbl|t.a", "%%%%"): ("reject:token_without_dot", *NO_SPEC),
}


def parse(spark, definitions):
    df = spark.createDataFrame(
        list(definitions), "var_source string, var_structure string"
    )
    columns = [*df.columns, "status", "table_name", "key_cols", "content_cols"]
    return {
        tuple(row[:2]): tuple(row[2:])
        for row in parse_definitions(df)[columns].collect()
    }


def reference_spec(source, template):
    entries = [entry.split(".") for entry in source.split("|")[1].split(";")]
    markers = [marker.split(".") for marker in template.split("%%")[1:-1:2]]
    markers = [marker for marker in markers if marker[0] != "traveler"]
    if any(len(token) == 1 for token in entries + markers):
        return NO_SPEC
    key_cols = "##".join(entry[1] for entry in entries if entry[1])
    content_cols = "##".join(sorted({marker[1] for marker in markers} - {""}))
    return (
        (entries[0][0], key_cols, content_cols)
        if entries[0][0] and key_cols and content_cols
        else NO_SPEC
    )


def test_parse_returns_expected_status_and_spec(spark):
    assert parse(spark, CASES) == CASES


def test_parse_matches_reference_on_random_inputs(spark):
    rng = random.Random(3)
    sources = ["t.a", "t.a", "u.b", ";t.c", ";", ".", "|", " ", "é"]
    templates = [
        "%%t.x%%",
        "%%t.\U0001f3dd%%",
        "%%t.～%%",
        "%%",
        "%",
        "traveler",
        ".",
        "\n",
        "$1",
    ]
    definitions = {
        (
            "tbl|" + "".join(rng.choices(sources, k=rng.randrange(4))),
            "".join(rng.choices(templates, k=rng.randrange(7))),
        )
        for _ in range(3000)
    }
    specs = {
        definition: result[1:]
        for definition, result in parse(spark, definitions).items()
    }
    assert specs == {
        definition: reference_spec(*definition) for definition in definitions
    }
    assert sum(spec != NO_SPEC for spec in specs.values()) > 200


def test_parse_finds_marker_after_very_long_text(spark):
    long_texts = ["% " * 500_000, "%%traveler." + "x" * 500_000 + "%%"]
    results = parse(spark, [("tbl|t.a", f"{text}%%t.y%%") for text in long_texts])
    assert list(results.values()) == [("valid", "t", "a", "y")] * 2


def test_backup_selection_requires_exact_flag_and_has_no_fallback(spark, tmp_path):
    flags = [(1, "1"), (1, "0"), (2, "01"), (2, " 1"), (3, None), (4, "1")]
    tables = {
        "run_flags": [dict(run_id=run_id, flag=flag) for run_id, flag in flags],
        "var_defs": [make_definition(run_id) for run_id in (1, 2, 3, 3, 4, 5)],
        "var_defs_backup": [make_definition(run_id) for run_id in (1, 2, 5)],
    }
    active_df = active_definitions(Tables(spark, write_tables(tmp_path, tables))).active
    assert row_multiset(active_df.select("run_id", "def_source")) == {
        (1, "backup"): 1,
        (2, "live"): 1,
        (3, "live"): 2,
    }


def test_duplicate_definitions_are_preserved_without_partition_skew(spark):
    values = (F.lit(value).alias(name) for name, value in make_definition(1).items())
    duplicates_df = spark.range(9000, numPartitions=40).select(
        F.inline(F.array(F.struct(*values)))
    )
    flags_df = spark.createDataFrame([(1, "0")], "run_id bigint, flag string")
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        active_df = Definitions.select(
            flags_df, duplicates_df, duplicates_df.limit(0)
        ).active
        partition_sizes = [
            count
            for _, count in active_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 9000 / 2


def test_scope_is_smallest_non_null_tpid_eapid_pair(spark, tmp_path):
    pairs = [(2, 0), (1, 9), (1, 9), (0, None), (None, 0)]
    df = spark.createDataFrame(
        [make_definition(1, tpid=t, eapid=e) for t, e in pairs], VAR_DEFS_SCHEMA
    )
    tables = Tables(spark, write_tables(tmp_path, {"run_flags": [dict(run_id=1)]}))
    scopes_df = active_definitions(tables.replacing({"var_defs": df})).scopes()
    assert scopes_df.collect() == [(1, 1, 9, 2)]
