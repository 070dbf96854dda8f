"""Tests for rendering, send decisions and reports on a small mailing with manually computed results.

All names and email addresses are synthetic.
"""

import pytest

from mailweave.operators import key_filter
from mailweave.plans import lookups, recipients
from mailweave.plans.definitions import classify_var_defs
from tests.support import (
    add_file,
    row_multiset,
    make_definition,
    make_hotel,
    mailing,
    make_request,
    shuffled_columns,
    write_tables,
)

OFFER_CONTENT_ID = "7hotel_contenthotel_idlocale1"
TEST_SEND = dict(
    job_type="test", test_type="MANUAL", run_date="2024-06-01", campaign_id=2
)


def traveler(recipient_id, hotel_id, **overrides):
    defaults = dict(run_id=1, campaign_id=1, first_name="Ada", locale="EN_us")
    defaults |= dict(email="ada@mail.invalid")
    return dict(recipient_id=recipient_id, hotel_id=hotel_id, **defaults) | overrides


def write_mailing(directory):
    greeting = dict(module_id=3, var_source=None)
    definitions = [
        make_definition(1, "See %%h.hotel_name%% at 50%%"),
        make_definition(1, "See more: %%h.hotel_name%%"),
        make_definition(1, "Hi %%traveler.FIRST_NAME%%%%traveler.age%%", **greeting),
        make_definition(2, "%%no dot%%"),
        make_definition(3, "Test for %%traveler.locale%%", campaign_id=2, **greeting),
        make_definition(3, "Another campaign", **greeting),
    ]
    hotels = [
        make_hotel(1, 5, "outdated"),
        make_hotel(2, 5, "$1 %%traveler.email%%"),
        make_hotel(3, 6, "  "),
        make_hotel(4, 7, None),
        make_hotel(5, None, "no key"),
        make_hotel(6, 8, "é"),
    ]
    travelers = [
        *[traveler(1, 5)] * 2,
        traveler(2, 5, first_name=None, email=" "),
        traveler(3, 6),
        traveler(4, 7),
        traveler(5, 99),
        traveler(6, None),
        traveler(7, 5, campaign_id=None),
        traveler(8, 5, run_id=2),
        traveler(9, 5, run_id=3, campaign_id=2),
        traveler(10, 5, run_id=3),
    ]
    requests = [
        make_request(1),
        make_request(2),
        make_request(3, **TEST_SEND, email_address="qa@mail.invalid"),
    ]
    return write_tables(
        directory, mailing(requests, definitions, hotels) | {"travelers": travelers}
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_mailing(tmp_path_factory.mktemp("recipients"))


def distinct_multiset(*rows):
    return dict.fromkeys(rows, 1)


def test_template_values_are_substituted_literally(spark, data_dir):
    assert row_multiset(
        recipients.render_module_text(spark, data_dir)
    ) == distinct_multiset(
        *((recipient_id, 3, 1, "Hi Ada", 1) for recipient_id in (1, 3, 4, 5, 6)),
        (2, 3, 1, "Hi ", 2),
        *(
            (recipient_id, 7, 1, "See $1 %%traveler.email%% at 50%%", 0)
            for recipient_id in (1, 2)
        ),
        (3, 7, 1, "See    at 50%%", 0),
        *((recipient_id, 7, 1, "See  at 50%%", 1) for recipient_id in (4, 5, 6)),
        (8, 7, 1, "", 1),
        (9, 3, 1, "Test for EN_us", 0),
        (10, 3, 1, "Another campaign", 0),
    )


def test_incomplete_recipients_are_suppressed_from_send_list(spark, data_dir, tmp_path):
    assert row_multiset(
        recipients.suppress_incomplete_recipients(spark, data_dir, str(tmp_path))
    ) == distinct_multiset(
        *((recipient_id, 1, "send", None) for recipient_id in (1, 2)),
        *(
            (recipient_id, 1, "empty_content", OFFER_CONTENT_ID)
            for recipient_id in (3, 4)
        ),
        *(
            (recipient_id, 1, "missing_content", OFFER_CONTENT_ID)
            for recipient_id in (5, 6)
        ),
        (7, 1, "no_campaign", None),
        (8, 2, "run_failed", None),
        *((recipient_id, 3, "send", None) for recipient_id in (9, 10)),
    )
    for name, expected in {
        "send": {1, 2, 9, 10},
        "held_back": {3, 4, 5, 6, 7, 8},
    }.items():
        stored_df = spark.read.parquet(*map(str, tmp_path.glob(f"rows/*/list={name}")))
        assert {row.recipient_id for row in stored_df.collect()} == expected


def test_outbox_uses_only_published_content(spark, tmp_path):
    data_dir = write_mailing(tmp_path)
    output_dir = str(tmp_path / "output")
    for _ in range(2):
        assert row_multiset(
            recipients.mail_outbox_job(spark, data_dir, output_dir).drop("folder")
        ) == distinct_multiset(
            (
                1,
                1,
                1,
                "ada@mail.invalid",
                "Hi Ada\nSee $1 %%traveler.email%% at 50%%",
                1,
            ),
            (9, 3, 2, "qa@mail.invalid", "Test for EN_us", 0),
        )
        add_file(data_dir, "hotel_content", [make_hotel(70, 5, "not published")])


def test_each_recipient_is_matched_once(spark, data_dir):
    joined_df = recipients.traveler_content_join(spark, data_dir)
    assert row_multiset(
        joined_df.drop("run_id", "content_id", "col_name")
    ) == distinct_multiset(
        *(
            (recipient_id, "5en_us", True, "$1 %%traveler.email%%")
            for recipient_id in (1, 2)
        ),
        (3, "6en_us", True, "  "),
        (4, "7en_us", True, None),
        (5, "99en_us", False, None),
        (6, None, False, None),
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (recipients.lookup_hit_rates, [(1, OFFER_CONTENT_ID, 6, 1, 4, 1, 4 / 6)]),
        (
            recipients.top_missing_keys,
            [(1, "hotel_content", 1, "hotel_id##locale", "99en_us", 1, 1)],
        ),
        (
            recipients.audience_pruned_lookup,
            [
                (
                    1,
                    OFFER_CONTENT_ID,
                    "hotel_name",
                    "5en_us",
                    "$1 %%traveler.email%%",
                    2,
                ),
                (1, OFFER_CONTENT_ID, "hotel_name", "6en_us", "  ", 1),
                (1, OFFER_CONTENT_ID, "hotel_name", "7en_us", None, 1),
            ],
        ),
        (recipients.missing_recipient_columns, [(1, 3, 1, "field", "age")]),
        (
            lookups.dictionary_sizes,
            [
                (1, 1, 0, 5, 24 + 31, OFFER_CONTENT_ID),
                (2, 0, 0, 0, 0, None),
                (3, 0, 0, 0, 0, None),
            ],
        ),
        (
            lookups.lookup_fill_rates,
            [(1, 0, "hotel_content", "hotel_id##locale", "hotel_name", 4, 1, 1, 0.5)],
        ),
    ],
)
def test_report_returns_expected_rows(spark, data_dir, query, expected):
    assert row_multiset(query(spark, data_dir)) == distinct_multiset(*expected)


def test_malformed_definitions_are_quarantined(spark, data_dir, tmp_path):
    classify_var_defs(spark, data_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(
        *map(str, tmp_path.glob("rows/*/disposition=quarantine"))
    )
    assert quarantined_df.select("run_id", "var_structure").collect() == [
        (2, "%%no dot%%")
    ]


def test_templates_are_not_shuffled_with_every_recipient(
    spark, data_dir, like_a_cluster
):
    shuffles = shuffled_columns(recipients.render_module_text(spark, data_dir))
    assert shuffles and not any(
        {"recipient_id", "blanks"} <= columns for columns in shuffles
    )


@pytest.mark.parametrize("blocks, most", [(100, 200), (1, 5_000)])
def test_prefilter_prunes_unrequested_keys_without_shuffle(
    spark, like_a_cluster, monkeypatch, blocks, most
):
    monkeypatch.setattr(key_filter, "MAX_BROADCAST_BLOCKS", blocks)
    filtered_df = key_filter.prefilter_by_keys(
        spark.range(5_000), spark.range(0, 5_000, 50), ["id"]
    )
    assert not shuffled_columns(filtered_df)
    actual = row_multiset(filtered_df)
    assert (
        all(actual[(key,)] == 1 for key in range(0, 5_000, 50)) and len(actual) <= most
    )
