"""Test JDBC reads and writes against in-memory Derby databases embedded in the Spark JVM."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from mailweave import cli
from mailweave.sinks.publication import Publication
from mailweave.sources import databases
from mailweave.sources.databases import ContentStores, Database
from mailweave.sources.tables import Tables
from tests.support import (
    NOON,
    row_multiset,
    make_definition,
    make_hotel,
    mailing,
    physical_plan,
    make_request,
    write_tables,
)

# The store that each edge-case table is routed to.
STORE_BY_TABLE = {
    "hotel_content": "default",
    "destination_content": "linked",
    "config_loyalty": "environment",
    "table_routes": "environment",
    "process_config": "environment",
}


def new_database():
    return dict(
        url=f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", namespace="app"
    )


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture(scope="module")
def settings(tables):
    """Load the edge-case tables into three stores and return their connection settings."""
    store_settings = {store: new_database() for store in STORE_BY_TABLE.values()}
    for name, store in STORE_BY_TABLE.items():
        # Derby resolves an unquoted column name only if the column was created in upper case.
        df = tables[name].toDF(*map(str.upper, tables[name].columns))
        Database(**store_settings[store]).append(df, name)
    return store_settings


@pytest.fixture(scope="module")
def stores(settings):
    return ContentStores.from_settings(settings)


def test_reads_table_in_parallel_with_predicate_pushdown(
    spark, tables, stores, monkeypatch
):
    monkeypatch.setattr(databases, "ROWS_PER_CONNECTION", 30)
    hotels = stores.open(spark, "default", "hotel_content")
    assert hotels.select(F.spark_partition_id()).distinct().count() == 4
    assert hotels.dtypes == tables["hotel_content"].dtypes
    assert row_multiset(hotels) == row_multiset(tables["hotel_content"])
    plan = physical_plan(hotels.filter("tpid = 2").select("price"))
    assert (
        "*EqualTo(TPID,2)" in plan and "ReadSchema: struct<PRICE:decimal(10,2)>" in plan
    )


def test_routes_by_environment_and_writes_audit_rows_after_outage(spark, tmp_path):
    requests = [
        make_request(1),
        make_request(2, env_type="test"),
        make_request(3, env_type=None),
    ]
    settings = {}
    for env_type in ("prod", "test"):
        hotels = [
            make_hotel(1, 5, f"latest in {env_type}", updated_at=NOON),
            make_hotel(2, 5, "outdated"),
        ]
        routes = {
            "table_routes": [
                dict(route_id=1, env_type=env_type, table_name="hotel_content")
            ]
        }
        env_tables = Tables(
            spark, write_tables(tmp_path / env_type, mailing([], [], hotels) | routes)
        )
        settings[env_type] = {
            store: new_database() for store in (*STORE_BY_TABLE.values(), "audit")
        }
        for name in ("hotel_content", "table_routes", "process_config"):
            df = env_tables[name].drop("row_id")
            database = Database(**settings[env_type][STORE_BY_TABLE[name]])
            database.append(df.toDF(*map(str.upper, df.columns)), name)
    (tmp_path / "databases.json").write_text(json.dumps(settings))
    input_tables = mailing(requests, [make_definition(1), make_definition(2)], []) | {
        "process_config": []
    }
    arguments = [
        *("serve", "--data_dir", write_tables(tmp_path, input_tables)),
        *(
            "--output_dir",
            str(tmp_path / "output"),
            "--databases",
            f"{tmp_path}/databases.json",
        ),
        *("--order_by", "hotel_content", "updated_at"),
    ]

    def raise_connection_error(*_):
        raise ConnectionError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Database, "append", raise_connection_error)
        cli.execute(spark, arguments)
    for _ in range(2):
        assert cli.execute(spark, arguments) == "bad_parameters: 1\nok: 2"

    entries = (
        Publication(spark, str(tmp_path / "output"))
        .entries()
        .select("run_id", "col_value")
    )
    assert set(row_multiset(entries)) == {(1, "latest in prod"), (2, "latest in test")}
    logs = (
        Database(**env_settings["audit"]).table(spark, "details_log")
        for env_settings in settings.values()
    )
    assert [log.count() for log in logs] == [6, 6 + 2]


def test_rejects_sql_injection_in_table_names():
    with pytest.raises(ValueError, match="plain table name"):
        Database("jdbc:any").qualified("hotels; DROP TABLE hotels")


def test_database_repr_does_not_expose_credentials():
    # The URL and password are dummy test values.
    database = Database("jdbc:any://host;password=made-up", {"password": "made-up"})
    assert "made-up" not in repr(database)
