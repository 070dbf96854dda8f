"""End-to-end tests for the corpus pipeline. The texts and the email address are synthetic."""

import corpus_pipeline
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    random_text,
    with_conflicting_columns,
)

PASSAGE = random_text(-1, 12, 10**6)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = [random_text(i, 40) + " turnip" * 3 * (i % 4 == 0) for i in range(200)]
    texts += [
        f"{texts[1]} more",
        f"{random_text(201, 40)} {PASSAGE}",
        "To jo@example.com",
        None,
        "",
    ]
    texts += [random_text(205, 100_000), texts[2], random_text(207, 40)]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(206), 2, None]), "score", "kept", "n_hit"
    )
    docs.write.parquet(f"{path}/documents.parquet")
    labels = spark.range(150).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    labels.write.parquet(f"{path}/labels.parquet")
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_affects_only_expected_rows(spark, folder, tmp_path):
    original_conf = spark.conf.getAll
    encoded = corpus_pipeline.run(spark, folder, str(tmp_path)).fillna(-1, "doc_id")
    assert spark.conf.getAll == original_conf
    tables = [spark.read.parquet(f"{folder}/documents.parquet")]
    tables += [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.schema == tables[0].schema for table in tables)

    raw, non_toxic, deduplicated, decontaminated, pseudonymised = (
        collect_by_doc_id(table.fillna(-1, "doc_id")) for table in tables
    )
    assert non_toxic == [row for row in raw if "turnip" not in (row.text or "")]
    assert deduplicated == [
        row for row in dict.fromkeys(non_toxic) if row.doc_id != 200
    ]
    assert decontaminated == [row for row in deduplicated if row.doc_id != 201]
    assert [
        new.doc_id
        for old, new in zip(decontaminated, pseudonymised, strict=True)
        if old != new
    ] == [202]

    rows = collect_by_doc_id(encoded)
    assert [row.doc_id for row in rows] == [row.doc_id for row in pseudonymised]
    assert all(row.decodes_back and row.n_tokens == len(row.token_ids) for row in rows)
    corpus.assert_conflicting_columns_preserved(rows)


def test_each_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert not stage(spark, documents(spark, []), folder).collect()
