"""Tests for lookup semantics and the physical plans that build lookups."""

import re
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from mailweave.functions.text import MAX_UNROLLED_ELEMENTS
from mailweave.jobs.preparation import active_definitions
from mailweave.operators import dictionaries
from mailweave.operators.lookups import Lookups
from mailweave.sources.tables import Tables
from tests.support import (
    row_multiset,
    make_definition,
    make_hotel,
    mailing,
    physical_plan,
    write_tables,
)

CONTENT_ID = "7hotel_contenthotel_idlocale1"


def build_lookups(spark, directory, definitions, hotels, **options):
    tables = Tables(spark, write_tables(directory, mailing([], definitions, hotels)))
    return Lookups(active_definitions(tables), tables.content, **options)


def values(lookups, *columns):
    return set(row_multiset(lookups.entries().select(*columns, "col_value")))


def test_deduplication_keeps_entire_row_with_highest_row_id(spark, tmp_path):
    hotels = [
        make_hotel(2, 5, None, locale="EN_us"),
        make_hotel(1, 5, "edited later", updated_at=datetime(2024, 9, 1)),
        make_hotel(3, None, "no id"),
        make_hotel(4, 6, "no locale", locale=None),
        make_hotel(5, 5, "other affiliate", eapid=3),
    ]
    lookups = build_lookups(spark, tmp_path, [make_definition(1)], hotels)
    assert values(lookups, "content_id", "lookup_key") == {
        (CONTENT_ID, "5en_us", None),
        (CONTENT_ID, None, "no locale"),
    }


def test_definitions_of_same_variable_merge_columns_as_strings(spark, tmp_path):
    definitions = [
        make_definition(1, "%%h.price%% %%h.Refundable%%"),
        make_definition(
            1, "%%h.price%% %%h.valid_until%% %%h.updated_at%% %%h.locale%%"
        ),
        make_definition(1, "%%h.stars%% %%h.no_such_column%%"),
    ]
    row = make_hotel(
        1, 5, "", price=Decimal("1.50"), refundable=True, valid_until=date(2024, 1, 2)
    )
    row["updated_at"] = datetime(2024, 1, 2, 3, 4, 5, 120000)
    assert values(build_lookups(spark, tmp_path, definitions, [row]), "col_name") == {
        ("price", "1.50"),
        ("Refundable", "true"),
        ("valid_until", "2024-01-02"),
        ("updated_at", "2024-01-02 03:04:05.12"),
        ("locale", "en_us"),
    }


def test_key_separator_prevents_composite_key_collisions(spark, tmp_path):
    definitions = [
        make_definition(1, var_source="tbl|hotel_content.hotel_id;h.destination_id")
    ]
    hotels = [
        make_hotel(1, 1, "first", destination_id=23),
        make_hotel(2, 12, "second", destination_id=3),
    ]
    without_separator = build_lookups(spark, tmp_path / "joined", definitions, hotels)
    with_separator = build_lookups(
        spark, tmp_path / "apart", definitions, hotels, key_separator="|"
    )
    assert values(without_separator, "lookup_key") == {("123", "second")}
    assert values(with_separator, "lookup_key") == {
        ("1|23", "first"),
        ("12|3", "second"),
    }


def test_builds_keys_exceeding_unroll_limit_alongside_short_keys(spark, tmp_path):
    long_key_source = "tbl|" + ";".join(
        ["hotel_content.hotel_id", "h.stars"] * MAX_UNROLLED_ELEMENTS
    )
    definitions = [make_definition(1), make_definition(2, var_source=long_key_source)]
    hotels = [make_hotel(1, 5, "rated", stars=4), make_hotel(2, 6, "unrated")]
    assert values(
        build_lookups(spark, tmp_path, definitions, hotels), "run_id", "lookup_key"
    ) == {
        (1, "5en_us", "rated"),
        (1, "6en_us", "unrated"),
        (2, "54" * MAX_UNROLLED_ELEMENTS, "rated"),
        (2, None, "unrated"),
    }


def test_content_is_scanned_once_with_filter_pushdown_and_column_pruning(
    spark, tmp_path
):
    definitions = [
        make_definition(1, tpid=4),
        make_definition(2, "%%h.price%%", tpid=4),
    ]
    plan = physical_plan(
        build_lookups(spark, tmp_path, definitions, [make_hotel(1, 5, "")]).entries()
    )
    (scan,) = re.findall(
        r"hotel_content.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert (
        "GreaterThanOrEqual(tpid,4)" in scan[0] and "LessThanOrEqual(tpid,4)" in scan[0]
    )
    scanned_cols = set(re.findall(r"(\w+):", scan[1]))
    assert scanned_cols == {
        "row_id",
        "tpid",
        "eapid",
        "locale",
        "hotel_id",
        "hotel_name",
        "price",
    }
    assert "destination_content.parquet" not in plan
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_listing_keys_prunes_content_columns(spark, tmp_path):
    plan = physical_plan(
        build_lookups(
            spark, tmp_path, [make_definition(1)], [make_hotel(1, 5, "")]
        ).keys()
    )
    assert "hotel_id:bigint" in plan and "hotel_name:string" not in plan


def test_large_dictionary_is_split_into_parts_without_data_loss(
    spark, tmp_path, like_a_cluster
):
    hotels = [make_hotel(i, i, "x" * 40) for i in range(200)]
    lookups = build_lookups(
        spark, tmp_path, [make_definition(1), make_definition(2, tpid=9)], hotels
    )
    parts_df = dictionaries.dictionary_parts(lookups, part_bytes=100)
    assert dictionaries.explode_dictionaries(parts_df).agg(
        F.max(F.size("keyed"))
    ).first() <= (3,)
    assert set(row_multiset(dictionaries.flatten(parts_df))) == {
        (2, CONTENT_ID, "hotel_name", None, None, 0),
        *(
            (1, CONTENT_ID, "hotel_name", f"{i}en_us", "x" * 40, 200)
            for i in range(200)
        ),
    }
