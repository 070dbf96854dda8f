"""Tests for the definition and content reports against manually computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from mailweave.plans import content, definitions, lookups, recipients
from tests.support import (
    NOON,
    row_multiset,
    make_definition,
    make_hotel,
    mailing,
    make_request,
    write_tables,
)

NAME = "%%hotel_content.hotel_name%%"
PRICE = "%%other.price%% %%other.price%% %%traveler.tier%%"
HOTEL_TABLE = "hotel_content"
LAUNCH = NOON.date()
LATER = NOON + timedelta(minutes=1)
JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))


def make_route(row_id, origin_id, destination_id):
    defaults = dict(tpid=1, eapid=0, locale="en_US")
    return dict(
        row_id=row_id, origin_id=origin_id, destination_id=destination_id, **defaults
    )


REQUESTS = [make_request(1), make_request(2), make_request(3, submitted_at=LATER)]
LIVE_DEFINITIONS = [
    *[make_definition(1, NAME)] * 2,
    make_definition(2, NAME),
    make_definition(3, NAME),
    make_definition(3, NAME + PRICE),
    make_definition(3, "%%hotel_content.Prize%%", module_id=8),
]
OFFERS = [
    make_hotel(1, 5, "Seaview", price=Decimal(10), updated_at=JANUARY),
    make_hotel(2, 5, "Seaview", price=Decimal(10), updated_at=MARCH),
    make_hotel(3, 5, "Seaview", price=None, updated_at=FEBRUARY, valid_until=LAUNCH),
    make_hotel(4, 6, "Bellevue", locale="fr-CA", valid_until=date(2024, 4, 30)),
    make_hotel(5, None, "Elsewhere", tpid=2),
]
OTHER_TABLES = {
    "var_defs_backup": [
        make_definition(1, NAME, var_source=None),
        make_definition(1, None, module_id=9),
    ],
    "destination_content": [
        make_route(1, 1, 23),
        make_route(2, 1, 23),
        make_route(3, 12, 3),
        make_route(4, 4, 5),
    ],
}

EXPECTED = {
    definitions.template_markers: [
        (7, "hotel_content.hotel_name", HOTEL_TABLE, "hotel_name", "content", 2, 2),
        (7, "other.price", "other", "price", "content", 2, 1),
        (7, "traveler.tier", "traveler", "tier", "traveler", 1, 1),
        (8, "hotel_content.Prize", HOTEL_TABLE, "Prize", "content", 1, 1),
    ],
    definitions.foreign_table_references: [
        (3, 7, 1, HOTEL_TABLE, "content", "other", "price")
    ],
    definitions.content_id_conflicts: [
        (3, "7hotel_contenthotel_idlocale1", 2, "hotel_name##price", "price")
    ],
    definitions.backup_definition_diff: [
        (1, 7, 1, "changed", 1, 1),
        (1, 9, 1, "added", 0, 1),
    ],
    definitions.suggest_column_fixes: [(HOTEL_TABLE, "Prize", 1, 1, "price")],
    definitions.module_version_history: [
        (7, 1, 1, NOON, LATER, 2, 1),
        (7, 2, 3, LATER, None, 1, 2),
        (8, 1, 3, LATER, None, 1, 1),
    ],
    content.overwritten_content: [(1, 0, 5, "en_us", "price", 3, 2, 1, True)],
    content.hotel_price_history: [
        (1, 0, 5, "en_us", JANUARY, FEBRUARY, 10),
        (1, 0, 5, "en_us", FEBRUARY, MARCH, None),
        (1, 0, 5, "en_us", MARCH, None, 10),
        (1, 0, 6, "fr-ca", JANUARY, None, None),
    ],
    content.expired_offers_at_launch: [
        (run_id, LAUNCH, 2, 1, 0, LAUNCH) for run_id in (1, 2, 3)
    ],
    content.translation_gaps: [(1, 0, "en_us", 6, 1)],
    content.misspelt_locales: [(HOTEL_TABLE, "fr-ca", 1, "fr_ca")],
    content.composite_key_collisions: [(1, 0, "123en_us", 2, 12, 3, 2)],
    content.scope_coverage: [
        (1, 0, 3, 4, 4, 0, "incomplete"),
        (2, 0, 0, 1, 0, 0, "unused"),
    ],
    lookups.content_row_usage: [
        (HOTEL_TABLE, 1, 0, 4, 2),
        (HOTEL_TABLE, 2, 0, 1, 0),
        ("destination_content", 1, 0, 4, 0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = mailing(REQUESTS, LIVE_DEFINITIONS, OFFERS) | OTHER_TABLES
    return write_tables(tmp_path_factory.mktemp("editors"), tables)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_returns_expected_rows(spark, data_dir, query):
    assert row_multiset(query(spark, data_dir)) == dict.fromkeys(EXPECTED[query], 1)


def test_column_usage_includes_every_column(spark, data_dir):
    usage = {
        row[:2]: row[2:]
        for row in definitions.content_column_usage(spark, data_dir).collect()
    }
    assert (
        usage.pop((HOTEL_TABLE, "hotel_id"))
        == usage.pop((HOTEL_TABLE, "locale"))
        == (5, 0, 2, 3)
    )
    assert usage.pop((HOTEL_TABLE, "hotel_name")) == (0, 4, 1, 3)
    assert usage.pop((HOTEL_TABLE, "price")) == (0, 1, 1, 1)
    assert len(usage) == 36 and set(usage.values()) == {(0, 0, 0, 0)}


def test_column_profile_includes_all_null_columns_and_empty_tables(spark, data_dir):
    metric_cols = (
        "row_count",
        "null_count",
        "distinct_count",
        "top_count",
        "max_chars",
    )
    df = content.content_column_profile(spark, data_dir).select(
        "table_name", "col_name", *metric_cols
    )
    profiles = {row[:2]: row[2:] for row in df.collect()}
    assert profiles[HOTEL_TABLE, "hotel_name"] == (5, 0, 3, 3, 9)
    assert profiles[HOTEL_TABLE, "price"] == (5, 3, 1, 2, None)
    assert profiles[HOTEL_TABLE, "headline"] == (5, 5, 0, 0, None)
    assert profiles["config_loyalty", "tier"] == (0, 0, 0, 0, None)
    assert len(profiles) == 40


def test_misdirected_recipients_only_reports_routes_overwritten_by_key_collision(
    spark, tmp_path
):
    source = "tbl|destination_content.origin_id;destination_content.destination_id"
    tables = mailing(
        [make_request(1)], [make_definition(1, "%%d.title%%", var_source=source)], []
    )
    tables["destination_content"] = OTHER_TABLES["destination_content"]
    tables["travelers"] = [
        dict(
            recipient_id=i,
            run_id=1,
            campaign_id=1,
            origin_id=origin,
            destination_id=destination,
        )
        for i, (origin, destination) in enumerate(
            [(1, 23), (12, 3), (4, 5), (9, 9), (None, 123)]
        )
    ]
    misdirected_df = recipients.misdirected_recipients(
        spark, write_tables(tmp_path, tables)
    )
    content_id = "7destination_contentorigin_iddestination_id1"
    assert row_multiset(misdirected_df) == {(0, 1, content_id, "1|23", "12|3", 3): 1}
