"""Shards are balanced and shuffled, with contiguous slots and the same source distribution."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from mailweave.llm import queries, sharding
from mailweave.llm.sharding import assign_shards, write_shards
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)

SOURCES = {"hot": 1_000, "mid": 333, "rare": 17, None: 50}
ROWS = [
    *(
        (i, f"text {i}", "en", name, 0)
        for name, size in SOURCES.items()
        for i in range(size)
    ),
    *((None, text, None, f"single{i}", None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(7, "the same row", "en", "hot", 0)] * 600,
]


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert (
        set(sizes) == set(range(num_shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_shards_and_their_prefixes_preserve_source_distribution(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 100)
    monkeypatch.setattr(sharding, "MIN_BUCKETS", 1)
    docs = with_conflicting_columns(
        spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA), "Shard"
    )
    rows = assign_shards(docs, 7).collect()
    assert_balanced_and_contiguous(rows, 7)
    assert Counter(row[:5] for row in rows) == Counter(ROWS)
    corpus.assert_conflicting_columns_preserved(rows)

    totals = Counter(row.source for row in rows)
    for shard in range(7):
        for prefix_length in (50, 1_000):
            prefix = [
                row.source
                for row in rows
                if row.shard == shard and row.slot < prefix_length
            ]
            for source, total in totals.items():
                assert abs(prefix.count(source) - total * len(prefix) / len(rows)) < 3


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, [f"text {i}" for i in range(200)])
    baseline = collect_by_doc_id(assign_shards(docs, 4))
    assert collect_by_doc_id(assign_shards(docs.repartition(5), 4)) == baseline
    assert collect_by_doc_id(assign_shards(docs, 4, seed=1)) != baseline
    assert [row.shard for row in baseline] != sorted(row.shard for row in baseline)


def test_fewer_rows_than_shards(spark):
    assert not assign_shards(documents(spark, []), 3).collect()
    rows = assign_shards(documents(spark, ["a", "b"]), 5).collect()
    assert len({row.shard for row in rows}) == 2 and {row.slot for row in rows} == {0}
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)


def test_files_contain_consecutive_slots(spark, tmp_path):
    sharded = spark.range(50).selectExpr(
        "int(id % 2) AS shard", "24 - id div 2 AS slot"
    )
    write_shards(sharded, str(tmp_path / "out"), rows_per_file=10)
    (file,) = tmp_path.glob("out/shard=1/part=1/*.parquet")
    assert pq.read_table(file)["slot"].to_pylist() == list(range(10, 20))


def test_query_assigns_every_document_to_a_shard(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = collect_by_doc_id(queries.mixed_shards(spark, data_dir))
    assert_balanced_and_contiguous(rows, 8)
    texts = [
        doc.text.encode()
        for doc in collect_by_doc_id(
            spark.read.parquet(f"{data_dir}/documents.parquet")
        )
    ]
    assert [(r.size, r.text_crc32) for r in rows] == [
        (len(t) + 1, zlib.crc32(t)) for t in texts
    ]
