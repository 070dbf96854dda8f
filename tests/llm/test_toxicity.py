"""The classifier learns words and word order, stays sparse, and generalises to held-out texts."""

import math

import numpy as np
from pytest import approx

from mailweave.llm import queries
from mailweave.llm.toxicity import (
    Ftrl,
    FtrlSettings,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    in_fold,
    random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_unregularised_ftrl_matches_gradient_descent_with_per_coordinate_rates():
    learner = Ftrl(3, FtrlSettings(alpha=0.5, beta=1, l1=0))
    weights = np.zeros(3)
    squared_gradients = np.zeros(3)
    for indices, values, label in [
        ([0, 1], [1, 2], 1),
        ([0, 2], [1, 0.5], 0),
        ([0, 1], [3, 1], 1),
    ]:
        indices = np.array(indices)
        values = np.array(values)
        learner.learn(indices, values, label)
        gradient = (1 / (1 + math.exp(-weights[indices] @ values)) - label) * values
        squared_gradients[indices] += gradient**2
        weights[indices] -= 0.5 / (1 + np.sqrt(squared_gradients[indices])) * gradient
    assert learner.weights(np.arange(3)) == approx(weights, abs=1e-6)


def test_skip_grams_capture_word_order(spark):
    # The insults are synthetic: the label depends only on the order of two words.
    def make_text(i):
        first, second = ("you", "turnip") if i % 2 else ("turnip", "you")
        return f"{random_text(i, 10)} {first} {random_text(-i - 1000, 1)} {second} {random_text(i + 5000, 10)}"

    labels = [
        *((i, i % 2) for i in range(600)),
        (1, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (-5, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*map(make_text, range(700)), *EDGE_CASE_TEXTS]),
        "toxic",
        "Score",
    )
    model = train_toxicity_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=500
    )
    assert len(model.weights) < 100

    rows = collect_by_doc_id(score_toxicity(docs, model))
    assert [row.predicted for row in rows[600:700]] == [i % 2 for i in range(600, 700)]
    assert (
        all(0 <= row.score <= 1 for row in rows) and rows[700].score == rows[701].score
    )
    corpus.assert_conflicting_columns_preserved(rows)
    clean = [
        doc for doc, row in zip(collect_by_doc_id(docs), rows) if not row.predicted
    ]
    assert collect_by_doc_id(drop_toxic(docs.union(docs), model)) == [
        doc for doc in clean for _ in range(2)
    ]

    long_text = random_text(1, 400_000)
    long_docs = documents(spark, [long_text, f"{long_text} {make_text(1)}"])
    clean_row, toxic_row = collect_by_doc_id(score_toxicity(long_docs, model))
    assert toxic_row.score > clean_row.score


def test_handles_empty_inputs(spark):
    model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    rows = collect_by_doc_id(score_toxicity(documents(spark, ["a", None]), model))
    assert [row.score for row in rows] == [0.5, 0.5]
    assert not score_toxicity(documents(spark, []), model).collect()


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = queries.toxicity_scores(spark, data_dir).join(labels, "doc_id").collect()
    assert all(row.held_out == in_fold(row.doc_id, 1, 3) for row in rows)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    clean, toxic = (
        [r.predicted for r in rows if r.held_out and r.toxic == label]
        for label in (0, 1)
    )
    assert np.mean(toxic) > 0.9 and np.mean(clean) < 0.01
