"""Tests for the Kneser-Ney model against a recursive, pure-Python reference implementation."""

import math
from collections import Counter, defaultdict

import pytest
from pytest import approx

from mailweave.llm import queries
from mailweave.llm.kneser_ney import FALLBACK_DISCOUNTS, score_texts, train_kneser_ney
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    in_fold,
    random_text,
    with_conflicting_columns,
    words_of,
)

START, END = 0, 1


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        ngram_counts = Counter(
            ngram[offset:]
            for text in texts
            for ngram in self.grams(text)
            for offset in range(len(ngram))
        )
        continuation_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.followers = defaultdict(Counter)
        counts_of_counts = defaultdict(Counter)
        for ngram, raw_count in ngram_counts.items():
            count = (
                raw_count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram)][count] += 1
        self.discounts = [
            self.estimate(counts_of_counts[length]) for length in range(1, order + 1)
        ]
        self.masses = {
            context: (
                counts.total(),
                sum(self.discount(context, n) for n in counts.values()),
            )
            for context, counts in self.followers.items()
        }

    @staticmethod
    def estimate(n):
        if not all(n[k] for k in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        y = n[1] / (n[1] + 2 * n[2])
        discounts = (
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        )
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def grams(self, text):
        tokens = (START, *words_of(text), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def discount(self, context, count):
        return (0, *self.discounts[len(context)])[min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.masses:
            return lower_order_prob
        count, (total, backoff_mass) = (
            self.followers[context][ngram[-1]],
            self.masses[context],
        )
        return (
            count - self.discount(context, count) + backoff_mass * lower_order_prob
        ) / total

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


TRAINING_TEXTS = [
    *(random_text(i, i % 40, 5 + i // 10) for i in range(400)),
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
]
EVALUATION_TEXTS = [
    *TRAINING_TEXTS[::9],
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "</s> <s> unseen w1",
    random_text(0, 50_000, 60),
]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference(spark, order):
    model = train_kneser_ney(documents(spark, TRAINING_TEXTS), order)
    reference = ReferenceKneserNey(TRAINING_TEXTS, order)
    rows = collect_by_doc_id(
        score_texts(
            with_conflicting_columns(documents(spark, EVALUATION_TEXTS), "Score"), model
        )
    )
    assert [row.score for row in rows] == approx(
        list(map(reference.score, EVALUATION_TEXTS)), rel=1e-9
    )
    assert all(
        row.perplexity == approx(10 ** (-row.score / row.n_tokens)) for row in rows
    )
    assert order == 1 or model.discounts[-1] != FALLBACK_DISCOUNTS
    corpus.assert_conflicting_columns_preserved(rows)


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey(TRAINING_TEXTS, 3)
    tokens = [*reference.followers[()], "unseen"]
    for context in [(START,), (START, "w1"), ("w1", "w2"), ("unseen", "w2")]:
        assert sum(
            reference.probability((*context, token)) for token in tokens
        ) == approx(1)


def test_scores_are_unchanged_when_model_exceeds_memory_map_limit(spark, tmp_path):
    model = train_kneser_ney(
        documents(spark, TRAINING_TEXTS), 3, str(tmp_path / "a model")
    )
    docs = with_conflicting_columns(documents(spark, EVALUATION_TEXTS))
    assert collect_by_doc_id(
        score_texts(docs, model, max_mapped_bytes=0)
    ) == collect_by_doc_id(score_texts(docs, model))


def test_empty_inputs(spark):
    model = train_kneser_ney(documents(spark, []))
    (row,) = score_texts(documents(spark, ["any words"], [None]), model).collect()
    assert (row.n_tokens, row.n_known, row.score, row.unigram_score) == (3, 0, 0, 0)
    assert not score_texts(documents(spark, []), model).collect()


def test_query_excludes_held_out_fold_from_training(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = collect_by_doc_id(spark.read.parquet(f"{data_dir}/documents.parquet"))
    training_texts = [doc.text for doc in docs if not in_fold(doc.doc_id, 2, 7)]
    counts = Counter(
        token for text in training_texts for token in [*words_of(text), END]
    )
    reference = ReferenceKneserNey(training_texts, 2)
    total = counts.total()
    for doc, row in zip(
        docs,
        collect_by_doc_id(queries.language_model_scores(spark, data_dir)),
        strict=True,
    ):
        token_counts = [counts[token] for token in [*words_of(doc.text), END]]
        assert row[1:5] == (
            in_fold(doc.doc_id, 2, 7),
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        unigram_probs = [
            (count + 1) / (total + len(counts) + 1) for count in token_counts
        ]
        assert row.base_score == approx(sum(map(math.log10, unigram_probs)))
        assert row.score == approx(reference.score(doc.text))
