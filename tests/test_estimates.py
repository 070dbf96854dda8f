"""Tests that approximate queries stay within their error bounds of the exact results."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from mailweave.plans import estimates
from mailweave.statements import compose_sql
from tests.odd_rows import generate_edge_case_tables
from tests.support import make_definition, make_hotel, run_sql, write_tables


@pytest.fixture(scope="module")
def many_keys(tmp_path_factory):
    """Extend the edge-case tables with enough distinct keys that the sketches are no longer exact."""
    rng = random.Random(6)
    tables = generate_edge_case_tables(seed=3)
    tables["run_flags"].append(dict(run_id=100))
    tables["var_defs"].append(make_definition(100))
    tables["hotel_content"] += [
        make_hotel(
            1000 + i, i // 2, "é" * int(rng.expovariate(0.02)), eapid=rng.choice([0, 5])
        )
        for i in range(60_000)
    ]
    for i in range(90_000):
        hotel_id = int(rng.paretovariate(0.7)) if i % 2 else rng.randrange(90_000)
        recipient = dict(
            recipient_id=1000 + i, run_id=100, hotel_id=hotel_id, locale="EN_us"
        )
        tables["travelers"].append(recipient)
    return write_tables(tmp_path_factory.mktemp("many_keys"), tables), tables


def test_lookup_cardinality_is_within_error_bounds(spark, many_keys):
    data_dir, tables = many_keys
    keys_by_group = defaultdict(list)
    for row in tables["hotel_content"]:
        if None not in (row["tpid"], row["eapid"], row["hotel_id"], row["locale"]):
            tpid, eapid = row["tpid"], row["eapid"]
            for group in (
                ("scope", tpid, eapid),
                ("site", tpid, None),
                ("all", None, None),
            ):
                keys_by_group[group].append((row["hotel_id"], row["locale"].lower()))
    actual = {
        row[:3]: row
        for row in estimates.approx_lookup_cardinality(spark, data_dir).collect()
    }
    assert actual.keys() == keys_by_group.keys()
    for group, row in actual.items():
        assert row.row_count == len(keys_by_group[group])
        assert row.key_estimate == pytest.approx(
            len(set(keys_by_group[group])), rel=0.05, abs=2
        )


def test_value_size_quantiles_are_within_error_bounds(spark, many_keys):
    data_dir, tables = many_keys
    sizes = defaultdict(list)
    for table in ("hotel_content", "destination_content", "config_loyalty"):
        for row in tables[table]:
            for name, value in row.items():
                if isinstance(value, str):
                    sizes[table, name].append(len(value.encode()))
    actual = estimates.approx_value_size_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in actual} == sizes.keys()
    for row in actual:
        sorted_sizes = sorted(sizes[row[:2]])
        count = row.value_count
        assert (count, row.max_bytes) == (len(sorted_sizes), sorted_sizes[-1])
        for quantile, size in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = (quantile - 0.005) * count - 1
            max_rank = (quantile + 0.005) * count + 1
            assert size in sorted_sizes[max(int(min_rank), 0) : int(max_rank)]


def test_hot_keys_are_detected_within_error_bounds(spark, many_keys):
    data_dir, tables = many_keys
    exact_counts = Counter(
        f"{row['hotel_id']}{row['locale'].lower()}"
        for row in tables["travelers"]
        if None not in (row["hotel_id"], row["locale"])
    )
    actual = dict(estimates.approx_hot_lookup_keys(spark, data_dir).collect())
    total = exact_counts.total()
    assert {
        key for key, count in exact_counts.items() if count > 0.001 * total
    } <= actual.keys()
    for key, estimate in actual.items():
        assert exact_counts[key] >= 0.0005 * total >= abs(estimate - exact_counts[key])


def test_key_filter_is_compact_and_has_no_false_negatives(
    spark, many_keys, tmp_path, like_a_cluster
):
    data_dir, tables = many_keys
    sql = """
        -- Uses: run_scopes
        SELECT DISTINCT recipient_id, tpid, eapid, hotel_id, lower(locale)
        FROM travelers LEFT JOIN run_scopes USING (run_id)
    """
    _, recipients = run_sql(data_dir, compose_sql(sql.strip()))
    content_keys = {
        (row["tpid"], row["eapid"], row["hotel_id"], row["locale"].lower())
        for row in tables["hotel_content"]
        if row["locale"] is not None
    }
    precheck_rows = estimates.approx_content_precheck(
        spark, data_dir, str(tmp_path)
    ).collect()
    result_by_recipient = {
        row.recipient_id: row.may_have_content for row in precheck_rows
    }
    key_results = {(row[1:], result_by_recipient[row[0]]) for row in recipients}
    assert len(precheck_rows) == len(recipients) and len(key_results) == len(
        dict(key_results)
    )
    assert all(
        result == (None not in key)
        for key, result in key_results
        if key in content_keys
    )
    assert not any(result for key, result in key_results if None in key)
    absent_key_results = [
        result for key, result in key_results if key not in content_keys
    ]
    assert sum(absent_key_results) < 0.01 * len(absent_key_results)
    stored_bytes = sum(
        file.stat().st_size for file in Path(tmp_path).rglob("*") if file.is_file()
    )
    assert stored_bytes < 4 * len(tables["hotel_content"])


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_lookup_cardinality,
        estimates.approx_value_size_quantiles,
        estimates.approx_hot_lookup_keys,
        estimates.approx_content_precheck,
    ],
)
def test_empty_input_returns_no_estimates(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, {})).collect() == []
