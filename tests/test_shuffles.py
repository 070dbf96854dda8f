"""Tests that jobs avoid unnecessary shuffles of content text."""

from contextlib import nullcontext, suppress

import pytest

from mailweave.jobs.preparation import (
    active_definitions,
    all_lookups,
    load_validated_requests,
    definitions_for_valid_requests,
)
from mailweave.operators import lookups
from mailweave.operators.lookups import ENTRY_COLUMNS, Lookups, with_arrival_order
from mailweave.queries import all_queries
from mailweave.sinks.publication import Publication
from mailweave.sources.tables import CONTENT_TABLES, Tables
from tests.support import (
    row_multiset,
    make_definition,
    make_hotel,
    large_input_paths,
    mailing,
    make_request,
    session_settings,
    shuffled_bytes,
    shuffled_columns,
    write_tables,
)

LONG_TEXT = "x" * 100_000


def assert_publishes_after_one_shuffle(job, spark, base_dir, stop_early=True):
    shuffle_counts = []
    original_stage = Publication.stage

    def stage_spy(publication, outcomes, entries):
        text_shuffles = [
            cols for cols in shuffled_columns(entries) if cols & {"texts", "values"}
        ]
        shuffle_counts.append(len(text_shuffles))
        if stop_early:
            raise SystemExit
        return original_stage(publication, outcomes, entries)

    data_dir = write_tables(
        base_dir,
        mailing([make_request(1)], [make_definition(1)], [make_hotel(1, 5, "Sea")]),
    )
    with pytest.MonkeyPatch.context() as patch, suppress(SystemExit):
        patch.setattr(Publication, "stage", stage_spy)
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job(spark, data_dir)
    assert shuffle_counts == [1]


@pytest.mark.parametrize(
    "name",
    [
        "content_lookup_job",
        "publish_without_row_ids",
        "live_run_progress",
        "replace_run_folders",
        "job_audit_trail",
        "resume_stopped_job",
    ],
)
def test_publishing_shuffles_text_once(spark, tmp_path, name):
    assert_publishes_after_one_shuffle(all_queries()[name], spark, tmp_path)


def test_streaming_requests_shuffle_text_once(spark, tmp_path):
    stream = all_queries()["stream_run_requests"]
    assert_publishes_after_one_shuffle(stream, spark, tmp_path, stop_early=False)


def test_content_with_order_column_is_not_materialized_for_sorting(spark, tmp_path):
    hotels = [make_hotel(1, 5, "Sea"), make_hotel(2, 5, "Bay")]
    tables = Tables(
        spark,
        write_tables(
            tmp_path, mailing([make_request(1)], [make_definition(1)], hotels)
        ),
    )
    content = {"hotel_content": tables["hotel_content"].drop("row_id")}
    order_columns = {"hotel_content": "updated_at"}
    entries_df = Lookups(
        active_definitions(tables), content, order_columns=order_columns
    ).entries()
    assert set(tables["hotel_content"].inputFiles()) <= set(entries_df.inputFiles())
    assert row_multiset(entries_df.select("col_value")) == {("Sea",): 1}


@pytest.mark.parametrize(
    ("ordered", "is_large"), [(CONTENT_TABLES, True), (["hotel_content"], False)]
)
def test_order_columns_match_precomputed_arrival_order(
    spark, odd_dir, ordered, is_large
):
    tables = Tables(spark, odd_dir)
    definitions = active_definitions(tables).parsed_once()
    without_ids = {name: tables[name].drop("row_id") for name in ordered}
    with_ids = {
        name: with_arrival_order(df, "updated_at") for name, df in without_ids.items()
    }
    expected = row_multiset(
        Lookups(definitions, tables.content | with_ids).entries().select(*ENTRY_COLUMNS)
    )
    with large_input_paths(spark) if is_large else nullcontext():
        order_columns = dict.fromkeys(ordered, "updated_at")
        entries_df = Lookups(
            definitions, tables.content | without_ids, order_columns=order_columns
        ).entries()
        assert expected and row_multiset(entries_df.select(*ENTRY_COLUMNS)) == expected


def build_entries(spark, base_dir, definitions, hotels):
    data_dir = write_tables(base_dir, mailing([], definitions, hotels))
    return (
        all_lookups(Tables(spark, data_dir)).entries().select("lookup_key", "col_value")
    )


def test_partition_count_scales_with_content_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookups, "CONTENT_ROWS_PER_TASK", 2)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    hotels = [make_hotel(i, i, "Sea") for i in range(2 * num_tasks)]
    assert (
        build_entries(
            spark, tmp_path, [make_definition(1)], hotels
        ).rdd.getNumPartitions()
        == num_tasks
    )


def test_unreferenced_points_of_sale_are_not_shuffled(spark, tmp_path):
    definitions = [make_definition(1), make_definition(2, tpid=3)]
    hotels = [
        make_hotel(1, 5, "Sea"),
        make_hotel(2, 6, LONG_TEXT, tpid=2),
        make_hotel(3, 7, "Bay", tpid=3),
    ]
    entries_df = build_entries(spark, tmp_path, definitions, hotels)
    assert 0 < shuffled_bytes(entries_df) < len(LONG_TEXT)
    assert row_multiset(entries_df) == {("5en_us", "Sea"): 1, ("7en_us", "Bay"): 1}


def requested_templates(spark, base_dir, table_data):
    tables = Tables(spark, write_tables(base_dir, table_data))
    return definitions_for_valid_requests(
        tables, load_validated_requests(tables)
    ).parsed.select("run_id", "var_structure")


def test_request_batch_shuffles_only_requested_definitions(spark, tmp_path):
    definitions = [
        make_definition(1, "first"),
        make_definition(2, LONG_TEXT),
        make_definition(3, "last"),
    ]
    table_data = mailing([make_request(1), make_request(3)], definitions, [])
    templates_df = requested_templates(spark, tmp_path, table_data)
    assert 0 < shuffled_bytes(templates_df) < len(LONG_TEXT)
    assert row_multiset(templates_df) == {(1, "first"): 1, (3, "last"): 1}


def test_columns_used_only_by_other_points_of_sale_are_not_shuffled(spark, tmp_path):
    definitions = [make_definition(1), make_definition(2, "%%h.description%%", tpid=2)]
    hotels = [
        make_hotel(1, 5, "Sea", description=LONG_TEXT),
        make_hotel(2, 6, "", tpid=2, description="Spa"),
    ]
    entries_df = build_entries(spark, tmp_path, definitions, hotels)
    assert 0 < shuffled_bytes(entries_df) < len(LONG_TEXT)
    assert row_multiset(entries_df) == {("5en_us", "Sea"): 1, ("6en_us", "Spa"): 1}


def test_definitions_from_unused_source_are_not_shuffled(spark, tmp_path):
    table_data = mailing(
        [make_request(1), make_request(2)],
        [make_definition(1, "live"), make_definition(2, LONG_TEXT)],
        [],
    )
    table_data["run_flags"].append(dict(run_id=2, flag="1"))
    table_data["var_defs_backup"] = [
        make_definition(1, LONG_TEXT),
        make_definition(2, "backup"),
    ]
    templates_df = requested_templates(spark, tmp_path, table_data)
    assert 0 < shuffled_bytes(templates_df) < len(LONG_TEXT)
    assert row_multiset(templates_df) == {(1, "live"): 1, (2, "backup"): 1}


def test_keys_used_only_by_other_points_of_sale_are_not_shuffled(spark, tmp_path):
    definitions = [
        make_definition(1),
        make_definition(2, tpid=2, var_source="tbl|hotel_content.headline"),
    ]
    hotels = [
        make_hotel(1, 5, "Sea", headline=LONG_TEXT),
        make_hotel(2, 6, "Bay", tpid=2, headline="Sale"),
    ]
    entries_df = build_entries(spark, tmp_path, definitions, hotels)
    assert 0 < shuffled_bytes(entries_df) < len(LONG_TEXT)
    assert row_multiset(entries_df) == {("5en_us", "Sea"): 1, ("Sale", "Bay"): 1}
