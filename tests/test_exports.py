"""Tests for the text exports, using Python's JSON parser and ``repr`` as references."""

import json
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mailweave.functions.literals import string_literal
from mailweave.plans.publishing import dictionary_text_export, legacy_literal_export
from mailweave.statements import load_statement
from tests.odd_rows import TEXTS, generate_edge_case_tables
from tests.support import (
    make_definition,
    mailing,
    make_request,
    run_sql,
    read_text_extents,
    write_tables,
)

EXPORTED_COLUMNS = [
    "hotel_name",
    "price",
    "refundable",
    "row_id",
    "stars",
    "updated_at",
    "valid_until",
]


def list_part_files(directory):
    return sorted(Path(directory).glob("**/part-*"))


def test_json_export_round_trips_entries(spark, odd_dir, tmp_path):
    dictionary_text_export(spark, odd_dir, str(tmp_path))
    (file,) = list_part_files(tmp_path / "json")
    exported = {
        (extent["run_id"], content_id, column, key, value)
        for extent in pq.read_table(tmp_path / "json_index").to_pylist()
        for line in read_text_extents(
            [(file, extent["offset"], extent["length"])]
        ).split("\n")[:-1]
        for content_id, columns in json.loads(line).items()
        for column, values_by_key in columns.items()
        for key, value in values_by_key.items()
    }
    _, entries = run_sql(odd_dir, load_statement("content_lookup_job"))
    assert exported and exported == {
        entry[1:] for entry in entries if entry[4] is not None
    }


def test_string_literal_matches_python_repr(spark):
    characters = "".join(
        map(chr, [*range(0x250), 0x2028, 0xE000, 0xFEFF, 0x1F600, 0xE0001])
    )
    df = spark.createDataFrame(
        [(text,) for text in [*TEXTS, characters]], "text string"
    )
    for text, literal in df.select("text", string_literal(F.col("text"))).collect():
        assert literal == repr(text)


@pytest.fixture(scope="module")
def typed_mailing(tmp_path_factory):
    """Return a data directory and each run's expected record, built with pandas and ``repr``."""
    hotels = sorted(
        generate_edge_case_tables(seed=4)["hotel_content"],
        key=lambda row: row["row_id"],
    )
    template = " ".join(f"%%h.{name}%%" for name in EXPORTED_COLUMNS)
    definitions = [
        make_definition(1, template),
        make_definition(
            1, "%%h.stars%%", module_id=8, var_source="tbl|hotel_content.brand"
        ),
        make_definition(2, template, tpid=9),
        make_definition(3, "no markers"),
    ]
    requests = [
        make_request(run_id, locale_name=f"en_us_{run_id}") for run_id in (1, 2, 3)
    ]
    tables = mailing(requests, definitions, hotels)
    data_dir = write_tables(tmp_path_factory.mktemp("typed"), tables)

    def build_lookup(rows, columns, key_fn):
        return pd.DataFrame(rows, [key_fn(row) for row in rows], columns).to_dict()

    def get_hotel_key(row):
        if row["hotel_id"] is not None and row["locale"] is not None:
            return f"{row['hotel_id']}{row['locale'].lower()}"

    scoped_hotels = [row for row in hotels if (row["tpid"], row["eapid"]) == (1, 0)]
    dictionaries = {
        1: {
            "7hotel_contenthotel_idlocale1": build_lookup(
                scoped_hotels, EXPORTED_COLUMNS, get_hotel_key
            ),
            "8hotel_contentbrand1": build_lookup(
                scoped_hotels, ["stars"], lambda row: row["brand"]
            ),
        },
        2: {
            "7hotel_contenthotel_idlocale1": build_lookup(
                [], EXPORTED_COLUMNS, get_hotel_key
            )
        },
        3: {},
    }
    return data_dir, {
        run_id: f"{dictionary!r}\n" for run_id, dictionary in dictionaries.items()
    }


def test_literal_export_writes_one_file_per_run_matching_python_repr(
    spark, typed_mailing, tmp_path
):
    data_dir, expected = typed_mailing
    result_df = legacy_literal_export(spark, data_dir, str(tmp_path))
    files = list_part_files(tmp_path / "literal")
    assert [file.read_bytes() for file in files] == [
        text.encode() for text in expected.values()
    ]
    assert dict(result_df.select("run_id", "text").collect()) == expected
