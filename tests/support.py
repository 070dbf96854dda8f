"""Helpers to write input tables and to compare results."""

import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mailweave.operators import skew

ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()
TIME = pa.timestamp("us")
MONEY = pa.decimal128(10, 2)


def _content_schema(**columns):
    return dict(
        row_id=ID,
        tpid=ID,
        eapid=ID,
        brand=TEXT,
        locale=TEXT,
        **columns,
        updated_at=TIME,
    )


_DEFINITION_COLUMNS = dict(
    run_id=ID,
    campaign_id=ID,
    module_id=ID,
    var_position=INT,
    var_source=TEXT,
    var_structure=TEXT,
    tpid=ID,
    eapid=ID,
)
_HOTEL_COLUMNS = _content_schema(
    hotel_id=ID,
    destination_id=ID,
    hotel_name=TEXT,
    headline=TEXT,
    description=TEXT,
    image_url=TEXT,
    price=MONEY,
    stars=INT,
    refundable=pa.bool_(),
    valid_until=pa.date32(),
)
COLUMNS = {
    "run_requests": dict(
        run_id=ID,
        submitted_at=TIME,
        locale_name=TEXT,
        job_type=TEXT,
        env_type=TEXT,
        cpgn_type=TEXT,
        run_date=TEXT,
        test_type=TEXT,
        campaign_id=ID,
        email_address=TEXT,
    ),
    "run_flags": dict(run_id=ID, flag=TEXT),
    "var_defs": _DEFINITION_COLUMNS,
    "var_defs_backup": _DEFINITION_COLUMNS,
    "process_config": dict(id=ID, process_name=TEXT, locale=TEXT, brand=TEXT),
    "table_routes": dict(route_id=ID, env_type=TEXT, table_name=TEXT, server_name=TEXT),
    "hotel_content": _HOTEL_COLUMNS,
    "destination_content": _content_schema(
        destination_id=ID,
        origin_id=ID,
        parent_id=ID,
        title=TEXT,
        tagline=TEXT,
        hero_url=TEXT,
        lead_fare=MONEY,
    ),
    "config_loyalty": _content_schema(
        tier=TEXT,
        tier_label=TEXT,
        min_points=INT,
        bonus_rate=pa.decimal128(4, 2),
        terms=TEXT,
    ),
    "hotel_changes": dict(change_id=ID, op=TEXT, **_HOTEL_COLUMNS),
    "travelers": dict(
        recipient_id=ID,
        run_id=ID,
        campaign_id=ID,
        queued_at=TIME,
        first_name=TEXT,
        email=TEXT,
        locale=TEXT,
        tier=TEXT,
        points=INT,
        hotel_id=ID,
        destination_id=ID,
        origin_id=ID,
    ),
    "audit_log": dict(
        log_id=ID,
        attempt_id=ID,
        log_table=TEXT,
        source_name=TEXT,
        source_id=ID,
        is_complete=INT,
        status=TEXT,
        start_date=TIME,
        end_date=TIME,
        error_message=TEXT,
        row_counts=INT,
        file_path=TEXT,
    ),
}

NOON = datetime(2024, 5, 1, 19)

# Disable auto-broadcast and AQE so rows stay in the partitions assigned by the join's shuffle.
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def add_file(data_dir, table_name, rows):
    """Append `rows` (dictionaries) to a table as a new Parquet file. Missing columns are null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    arrow_table = pa.Table.from_pylist(list(rows), pa.schema(COLUMNS[table_name]))
    pq.write_table(arrow_table, table_dir / f"part-{part_number}.parquet")


def write_tables(data_dir, tables):
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name in COLUMNS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def make_request(run_id, **overrides):
    """Build a valid production request row."""
    defaults = dict(
        locale_name="en_us", job_type="prod", env_type="prod", cpgn_type="marketing"
    )
    return dict(run_id=run_id, submitted_at=NOON, **defaults) | overrides


def make_definition(run_id, template="%%hotel_content.hotel_name%%", **overrides):
    """Build a definition row that looks up hotels by id and locale."""
    defaults = dict(
        run_id=run_id, campaign_id=1, module_id=7, var_position=1, tpid=1, eapid=0
    )
    source = "tbl|hotel_content.hotel_id;hotel_content.locale"
    return dict(**defaults, var_source=source, var_structure=template) | overrides


def make_hotel(row_id, hotel_id, name, **overrides):
    """Build a hotel row in the point of sale that `make_definition` uses."""
    defaults = dict(
        tpid=1, eapid=0, brand="HOUSE", locale="en_US", updated_at=datetime(2024, 1, 1)
    )
    return (
        dict(row_id=row_id, hotel_id=hotel_id, hotel_name=name, **defaults) | overrides
    )


def make_change(change_id, op, row):
    """Build a change feed record for the hotel `row`."""
    return dict(change_id=change_id, op=op, **row)


def mailing(requests, definitions, hotels):
    """Build consistent input tables from `make_request`, `make_definition` and `make_hotel` rows."""
    return {
        "run_requests": requests,
        "run_flags": [dict(run_id=row["run_id"], flag="0") for row in definitions],
        "var_defs": definitions,
        "hotel_content": hotels,
        "process_config": [
            dict(id=5, process_name="mailer", locale="en_US", brand="Brand House")
        ],
        "table_routes": [dict(route_id=1, env_type="prod", table_name="hotel_content")],
    }


def row_multiset(df):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def read_text_extents(extents):
    """Read and decode byte ranges of local files without using the library under test."""
    chunks = (
        Path(path).read_bytes()[int(start) :][: int(size)]
        for path, start, size in extents
    )
    return b"".join(chunks).decode()


def run_sql(data_dir, sql):
    """Run `sql` in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` has the same columns and rows as the result of `sql`, ignoring row order."""
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    actual, expected = row_multiset(df), Counter(rows)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert not unexpected and not missing, f"surplus: {unexpected}\nlacking: {missing}"


def physical_plan(df):
    """Return the physical plan of a DataFrame as text."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def shuffled_columns(df):
    """Return the set of input column names for each shuffle in a DataFrame's plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", physical_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def shuffled_bytes(df):
    """Execute `df` with `SHUFFLE_JOIN_SETTINGS` and return the total uncompressed shuffle bytes."""

    def sum_shuffle_bytes(node):
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    with session_settings(df.sparkSession, SHUFFLE_JOIN_SETTINGS):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_shuffle_bytes(replanned_df._jdf.queryExecution().executedPlan())


@contextmanager
def large_input_paths(spark):
    """Force the large-input code paths on small inputs: disable broadcasts and use salted joins."""
    no_broadcasts = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with pytest.MonkeyPatch.context() as patch, no_broadcasts:
        patch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
        patch.setattr(skew, "MIN_HOT_ROWS", 2)
        patch.setattr(skew, "PROBE_SHARE", 1.0)
        patch.setattr(skew, "ROW_GROUP_BYTES", 0)
        patch.setattr(skew, "SMALL_INPUT_BYTES", 0)
        yield


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
