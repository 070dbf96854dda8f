"""Tests for benchmark decontamination against a naive n-gram search."""

import hashlib

import pyarrow as pa
import pytest

from mailweave.llm import decontamination, queries, words
from mailweave.llm.decontamination import (
    redact_benchmark_passages,
    drop_contaminated,
    find_benchmark_passages,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    with_conflicting_columns,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id bigint, text string"
PASSAGE = random_text(1, 14)
BENCHMARK = [
    (10, PASSAGE),
    (10, PASSAGE),
    (9, f"{random_text(2, 3)} {PASSAGE}"),
    (3, "Grüße, WORLD!"),
    (4, "one"),
    (5, "?!"),
    (6, None),
    (None, "no id"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"é {PASSAGE.upper().replace(' ', ' -- ')}. grüße world",
    " ".join(PASSAGE.split()[:9]),
    " ".join(PASSAGE.split()[9:]),
    "GRÜßE world, with no id",
    f"{random_text(3, 400_000)} {PASSAGE} {PASSAGE}",
    PASSAGE,
    PASSAGE,
]


def build_ngram_index(items):
    index = {}
    for item_id, text in items:
        tokens = words_of(text, WORD_PATTERN)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            index.setdefault(tuple(tokens[start : start + 10]), set()).add(item_id)
    return index


def reference_overlap(text, index):
    tokens = words_of(text, WORD_PATTERN)
    matched_positions = set()
    item_ids = set()
    for width in set(map(len, index)):
        for start in range(len(tokens) - width + 1):
            if matched_ids := index.get(tuple(tokens[start : start + width])):
                matched_positions.update(range(start, start + width))
                item_ids |= matched_ids
    return len(tokens), len(matched_positions), sorted(item_ids - {None})


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 120])
def test_overlap_matches_reference_with_single_or_multiple_blocks(
    spark, max_broadcast_bytes
):
    docs = with_conflicting_columns(documents(spark, TEXTS), "SPANS", "n_hit")
    benchmark = spark.createDataFrame(BENCHMARK, ITEMS_SCHEMA)
    rows = collect_by_doc_id(
        find_benchmark_passages(
            docs, benchmark, max_broadcast_bytes=max_broadcast_bytes
        )
    )
    index = build_ngram_index(BENCHMARK)
    assert [(r.n_words, r.n_hit, r.item_ids) for r in rows] == [
        reference_overlap(t, index) for t in TEXTS
    ]
    assert all(row.n_hit == sum(span.n_words for span in row.spans) for row in rows)
    corpus.assert_conflicting_columns_preserved(rows)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(words, "mix", lambda values: values * 0)
    items = pa.table(
        {"item_id": [1, 2, 3], "text": ["red fox", "grey wolf", "red fox"]}
    )
    index = decontamination._WindowIndex.build(items, 10)
    tokens = words.Words.split(
        pa.array(["red wolf grey wolf"]), words.LETTERS_AND_DIGITS
    )
    ((starts, windows),) = index.occurrences(tokens)
    assert starts.tolist() == [2]
    assert index.items(starts * 0, windows)[1].to_pylist() == [2]


def test_redact_and_drop_remove_contamination_and_preserve_clean_rows(spark):
    texts = [f"Für ({PASSAGE}), später ONE", "clean", None]
    docs = with_conflicting_columns(documents(spark, texts), "n_hit")
    benchmark = spark.createDataFrame(BENCHMARK, ITEMS_SCHEMA)
    redacted = collect_by_doc_id(redact_benchmark_passages(docs, benchmark))
    assert [row.text for row in redacted] == [
        "Für ([removed]), später [removed]",
        "clean",
        None,
    ]
    assert (
        collect_by_doc_id(drop_contaminated(docs, benchmark))
        == collect_by_doc_id(docs)[1:]
        == redacted[1:]
    )


def test_empty_inputs(spark):
    empty_benchmark, benchmark = (
        spark.createDataFrame(rows, ITEMS_SCHEMA) for rows in ([], BENCHMARK)
    )
    assert drop_contaminated(documents(spark, [PASSAGE]), empty_benchmark).count() == 1
    assert not find_benchmark_passages(documents(spark, []), benchmark).collect()


def test_query_hashes_matched_item_ids(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    index = build_ngram_index(
        spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
    )
    expected = []
    for doc in collect_by_doc_id(spark.read.parquet(f"{data_dir}/documents.parquet")):
        n_words, n_hit, item_ids = reference_overlap(doc.text, index)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((doc.doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert collect_by_doc_id(queries.benchmark_overlap(spark, data_dir)) == expected
    assert any(row[-1] for row in expected)
