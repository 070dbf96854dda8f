"""Quality metrics match a pure Python reference, and the filter separates junk from prose."""

import math
import re
from collections import Counter

from pytest import approx

from mailweave.llm import quality, queries
from mailweave.llm.quality import evaluate_quality, build_language_profiles
from mailweave.sources.tables import Tables
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    with_conflicting_columns,
    words_of,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text):
    words = words_of(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def distance(p_counts, q_counts):
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    p, q = ([n / sum(counts) for n in counts] for counts in (p_counts, q_counts))
    return math.sqrt(
        entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2
    )


def test_counts_match_reference_on_edge_cases(spark):
    phrase = random_text(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join("a" * length) for length in (7, 8, 9)),
        f"{phrase} x {phrase} {random_text(2, 41)}",
        f"{phrase} x {phrase.upper()} {phrase} {random_text(2, 31)}",
        "a\n\n \na\na\r\n <b> | 5% \n \na",
        f"{phrase} {random_text(3, 200_000)} {phrase}",
        *(random_text(seed, 80, 2) for seed in range(20)),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "Kept")
    rows = collect_by_doc_id(evaluate_quality(docs, build_language_profiles(docs)))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(plain_counts, texts)
    )
    assert all(
        row.kept is not None and not (row.kept and row.base_failed) for row in rows
    )
    corpus.assert_conflicting_columns_preserved(rows)


def test_distances_match_reference_or_are_null_when_undefined(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_LANGUAGES", 0)
    reference_rows = [
        ("en", "The cat, the dog and the 7 öwls #"),
        (None, "no language"),
        ("empty", None),
    ]
    profiles = build_language_profiles(
        spark.createDataFrame(reference_rows, "lang string, text string"), 2
    )
    text = "the END! " * 30
    rows = [(0, "en", text), (1, "en", "short"), (2, None, text)]
    rows += [(3, "new", text), (4, "empty", text)]
    docs = spark.createDataFrame(rows, "doc_id int, lang string, text string")
    english, short, null_lang, *unknown = collect_by_doc_id(
        evaluate_quality(docs, profiles)
    )
    assert english.char_distance == approx(
        distance([3, 2, 3, 0, 1, 0], [6364, 2424, *[303] * 4])
    )
    assert english.word_distance == approx(distance([1, 0, 1], [2, 1, 6]))
    assert null_lang.char_distance > 0 and null_lang.word_distance is None
    assert {(row.char_distance, row.word_distance) for row in (short, *unknown)} == {
        (None, None)
    }


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert not evaluate_quality(docs, build_language_profiles(docs)).collect()


def test_query_matches_labels_without_python_udfs(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs, labels = (Tables(spark, data_dir)[name] for name in ("documents", "labels"))
    result = queries.quality_verdicts(spark, data_dir)
    rows = result.join(docs, "doc_id").join(labels, "doc_id").collect()
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS) == plain_counts(row.text)
        for row in rows
    )
    junk, clean = (
        [r.kept for r in rows if r.quality == label and not r.base_failed]
        for label in (0, 1)
    )
    assert sum(clean) > 0.98 * len(clean) and sum(junk) < 0.1 * len(junk)
    assert not re.search("Python|Arrow|Pandas", result._jdf.queryExecution().toString())
