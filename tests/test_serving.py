"""Tests for publishing runs: reruns, failures, restarts, compaction and the CLI."""

import ast
import json
from datetime import timedelta

import pytest

from mailweave import cli
from mailweave.sinks.publication import Publication
from mailweave.sources.tables import Tables
from tests.support import (
    NOON,
    add_file,
    row_multiset,
    make_definition,
    make_hotel,
    mailing,
    make_request,
    read_text_extents,
    write_tables,
)

MARKETING_FOLDER = "Environment_prod/Job_prod/2024-05-01/en_us/marketing"
LOYALTY_FOLDER = "Environment_prod/Job_prod/2024-05-01/en_us/loyalty"

REQUESTS = {
    "early": make_request(1, submitted_at=NOON - timedelta(hours=1)),
    "first": make_request(2),
    "loyalty": make_request(3, cpgn_type="loyalty"),
    "rerun": make_request(4, submitted_at=NOON + timedelta(hours=1)),
    "broken": make_request(5, submitted_at=NOON + timedelta(hours=2)),
    "empty": make_request(
        6, cpgn_type="loyalty", submitted_at=NOON + timedelta(hours=3)
    ),
}
DEFINITIONS = [
    make_definition(1, "%%h.brand%%"),
    make_definition(2),
    make_definition(3),
    make_definition(4, "%%h.row_id%%"),
    make_definition(5),
    make_definition(5, "%%h.no_such_column%%", var_position=2),
    make_definition(6, "no markers"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    table_data = mailing(
        list(REQUESTS.values()), DEFINITIONS, [make_hotel(70, 5, "Seaview")]
    )
    return Tables(spark, write_tables(tmp_path_factory.mktemp("mailing"), table_data))


@pytest.fixture
def publication(spark, tmp_path):
    return Publication(spark, str(tmp_path / "output"))


def published_entries(publication):
    return set(
        row_multiset(publication.entries().select("folder", "run_id", "col_value"))
    )


def run_arguments(tables, publication, **overrides):
    params = REQUESTS["first"] | overrides
    paths = {"data_dir": tables.folder, "output_dir": publication.store.path}
    return ["run", *(f"--{name}={value}" for name, value in (paths | params).items())]


def test_cli_audits_invalid_parameters_and_fails(tables, publication, capsys):
    assert (
        cli.main(
            run_arguments(tables, publication, job_type="test", test_type="BACKUP")
        )
        == 1
    )
    assert "run 2 failed: bad_parameters" in capsys.readouterr().err
    assert publication.audit().orderBy("seq").select(
        "log_table", "status"
    ).collect() == [
        ("details_log_backup", "step_failed"),
        ("details_log_backup", "run_failed"),
        ("central_log_backup", "run_failed"),
    ]


def test_cli_loads_definitions_from_run_folder(tables, publication, tmp_path):
    run_dir = tmp_path / "handed_over" / MARKETING_FOLDER
    add_file(run_dir, "run_flags", [dict(flag="1")])
    add_file(run_dir, "var_defs_backup", [make_definition(None, "%%h.hotel_id%%")])
    args = run_arguments(tables, publication, definitions_root=tmp_path / "handed_over")
    assert (
        cli.execute(tables.spark, args)
        == f"run 2 stored 1 entries for {MARKETING_FOLDER}"
    )
    assert published_entries(publication) == {(MARKETING_FOLDER, 2, "5")}


def test_cli_exports_dictionary_and_locates_it_after_compaction(
    tables, publication, capsys
):
    assert (
        cli.main([*run_arguments(tables, publication), "--text", "json", "literal"])
        == 0
    )
    expected = {"7hotel_contenthotel_idlocale1": {"hotel_name": {"5en_us": "Seaview"}}}
    source = publication.store.path
    compacted = f"{publication.store.path} 50% ü"
    cli.execute(
        tables.spark, ["compact", "--source_dir", source, "--output_dir", compacted]
    )
    locate_args = ["locate", "--output_dir", compacted, "--text"]
    for text_format, parse in {"json": json.loads, "literal": ast.literal_eval}.items():
        lines = cli.execute(
            tables.spark, [*locate_args, text_format, MARKETING_FOLDER]
        ).splitlines()
        assert parse(read_text_extents(line.split("\t") for line in lines)) == expected
    assert cli.main([*locate_args, "json", LOYALTY_FOLDER]) == 1
    assert f"holds no text for {LOYALTY_FOLDER}" in capsys.readouterr().err


def test_cli_serves_all_requests_and_compacts(spark, tables, tmp_path):
    served_dir = str(tmp_path / "served")
    compacted_dir = str(tmp_path / "compacted")
    report = cli.execute(
        spark, ["serve", "--data_dir", tables.folder, "--output_dir", served_dir]
    )
    assert report == "missing_column: 1\nok: 5"
    cli.execute(
        spark, ["compact", "--source_dir", served_dir, "--output_dir", compacted_dir]
    )
    assert published_entries(Publication(spark, compacted_dir)) == {
        (MARKETING_FOLDER, 4, "70")
    }


def test_cli_lists_and_runs_queries(tables, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "\nrun_outcomes: A dry run" in capsys.readouterr().out
    result_dir = str(tmp_path / "result")
    args = ["query", "failure_notices", "--data_dir", tables.folder]
    args += ["--result_dir", result_dir]
    assert cli.main([*args, "--output_dir", str(tmp_path / "notices")]) == 0
    assert tables.spark.read.parquet(result_dir).first().table_names == "hotel_content"
    assert (tmp_path / "notices").is_dir()
