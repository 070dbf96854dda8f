"""Tests for language identification: agreement with a reference PPM coder and held-out accuracy."""

import math
import re
from collections import Counter, defaultdict

from pytest import approx

from mailweave.llm import language, queries
from mailweave.llm.language import identify_languages, train_language_model
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    in_fold,
    random_text,
    with_conflicting_columns,
)

TRAINING_SAMPLES = [
    ("en", "The quick brown fox jumps over the lazy dog, and then the other one."),
    ("en", "Another thing: that is neither here nor there"),
    ("de", "Der schnelle braune Fuchs springt über den faulen Hund. Ärger!"),
    ("twin", "Der schnelle braune Fuchs springt über den faulen Hund. Ärger!"),
]
IGNORED_SAMPLES = [(None, "no language"), ("xx", None), ("yy", ""), TRAINING_SAMPLES[0]]


def byte_contexts(text):
    words = re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    data = b"   " + b"".join(word + b" " for word in words)
    return [
        ([data[i - n : i] for n in (3, 2, 1, 0)], data[i]) for i in range(3, len(data))
    ]


def code_bits(text, lang):
    context_counts = defaultdict(Counter)
    for contexts, byte in (
        step
        for label, sample in TRAINING_SAMPLES
        if label == lang
        for step in byte_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1

    def probability(contexts, byte, excluded):
        if not contexts:
            return 1 / (256 - len(excluded))
        counts = context_counts[contexts[0]]
        total = sum(n for symbol, n in counts.items() if symbol not in excluded) + len(
            counts
        )
        if byte in counts:
            return counts[byte] / total
        return (len(counts) / total if counts else 1) * probability(
            contexts[1:], byte, set(counts)
        )

    return sum(-math.log2(probability(*step, set())) for step in byte_contexts(text))


def test_code_lengths_and_scores_match_reference(spark):
    training_df = with_conflicting_columns(
        spark.createDataFrame(
            TRAINING_SAMPLES + IGNORED_SAMPLES, "lang string, text string"
        )
    )
    texts = [
        "the other fox",
        "the other fox",
        "ÜBER den Hund?!",
        "a",
        "名前",
        "x" * 20_000 + " the",
    ]
    undetermined_texts = [None, "", " 123 ... 😀"]
    docs = with_conflicting_columns(
        documents(spark, texts + undetermined_texts, lang=None), "Score"
    )
    rows = collect_by_doc_id(
        identify_languages(docs, train_language_model(training_df))
    )
    for text, row in zip(texts, rows):
        bits_by_lang = {lang: code_bits(text, lang) for lang in ("de", "en", "twin")}
        assert row.lang_pred == min(bits_by_lang, key=bits_by_lang.get)
        assert row.code_bits == approx(bits_by_lang[row.lang_pred])
        assert row.score == approx(
            1 / sum(2 ** (row.code_bits - bits) for bits in bits_by_lang.values())
        )
    assert [row[-3:] for row in rows[len(texts) :]] == [("und", 0, None)] * 3
    corpus.assert_conflicting_columns_preserved(rows)


def test_sampling_caps_common_languages_and_keeps_rare_ones(spark):
    rows = [
        ("rare" if i < 3 else "hot", random_text(i, 20)[:100]) for i in range(1_000)
    ]
    sample = language._sample_per_language(
        spark.createDataFrame(rows, "lang string, text string"), 4_000
    )
    assert Counter(row.lang for row in sample.collect()) == {"hot": 20, "rare": 3}


def test_empty_inputs(spark):
    model = train_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["words"]), model).first().lang_pred
        == "und"
    )
    assert not identify_languages(documents(spark, []), model).collect()


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, data_dir).join(docs, "doc_id").collect()
    assert all(row.held_out == in_fold(row.doc_id, 2, 4) for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_duplicates_do_not_shrink_training_sample(spark):
    texts = [
        f"{first}{second} " * 10 for first in "abcdefghij" for second in "klmnopqrst"
    ]
    texts_with_duplicates = texts + ["spam " * 100] * 5_000
    baseline_tree, tree_with_duplicates = (
        train_language_model(
            documents(spark, training_texts), sample_bytes=4_000
        ).trees["en"]
        for training_texts in (texts_with_duplicates[:101], texts_with_duplicates)
    )
    assert [
        [column.tolist() for column in level] for level in tree_with_duplicates
    ] == [[column.tolist() for column in level] for level in baseline_tree]
