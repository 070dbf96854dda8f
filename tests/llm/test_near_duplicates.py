"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

from mailweave.llm import near_duplicates, queries
from mailweave.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from mailweave.operators import skew
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    with_conflicting_columns,
    words_of,
)


def brute_force_clusters(texts):
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def edited(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["the", "of", f"new{seed}"])
    return " ".join(words)


def adversarial_texts():
    words = random_text(1, 1_000).split()
    shared_passage = random_text(2, 60)
    variants = [edited(random_text(3, 200), i % 12, i) for i in range(120)]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *variants,
        *(edited(text, 2, 1_000 + i) for i, text in enumerate(variants[::3])),
        *(f"{shared_passage} {random_text(100 + i, 4 + i % 25)}" for i in range(60)),
        # A chain where only adjacent texts match, and pairs at and just below the Jaccard threshold.
        *(" ".join(words[start : start + 100]) for start in range(0, 400, 10)),
        *(" ".join(words[600 : 604 + size]) for size in (300, 225)),
        *(" ".join(random_text(4, 404).split()[: 4 + size]) for size in (400, 299)),
        "a b c",
        "A  b\nc",
        "a b c d",
    ]


def to_result_tuples(rows):
    return [(row.doc_id, row.n_shingles, row.component_id, row.kept) for row in rows]


def test_clusters_match_brute_force_on_adversarial_texts(spark):
    texts = adversarial_texts()
    rows = collect_by_doc_id(
        find_near_duplicates(with_conflicting_columns(documents(spark, texts), "Kept"))
    )
    assert to_result_tuples(rows) == brute_force_clusters(texts)
    corpus.assert_conflicting_columns_preserved(rows)


def test_finds_all_matches_when_posting_lists_exceed_limit(spark, like_a_cluster):
    texts = adversarial_texts()
    result = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(short_list=1)
    )
    assert to_result_tuples(collect_by_doc_id(result)) == brute_force_clusters(texts)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    long_text = random_text(1, 100_000)
    duplicate_text = random_text(2, 30)
    null_id_text = random_text(3, 30)
    rows = [
        (5, long_text),
        (3, edited(long_text, 500, 1)),
        (None, long_text),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, null_id_text),
        (None, null_id_text),
        (8, None),
        (8, None),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(documents(spark, texts, ids), "kept")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [rows[i] for i in (1, 3, 5, 7, 8)]
    assert sorted((row[:2] for row in deduplicated.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_skewed_clusters_are_salted_and_texts_are_shuffled_once(spark, like_a_cluster):
    variants = [f"{random_text(2_000, 30)} end{i}" for i in range(1_200)]
    texts = [
        *(random_text(i, 12) for i in range(600)),
        *[random_text(1_000, 30)] * 1_200,
        *variants,
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, texts), "_slice")
    )
    rows = collect_by_doc_id(deduplicated)
    assert [row.doc_id for row in rows] == [*range(601), 1_800]
    assert all(row["_slice"] == "mine" for row in rows)
    corpus.assert_conflicting_columns_preserved(rows)

    plan = (
        deduplicated._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    (join,) = [line for line in plan.splitlines() if "Join" in line]
    assert "_slice" in join and plan.count("Scan ExistingRDD") == 1


def test_prunes_below_threshold_candidates_with_shared_edits(spark, monkeypatch):
    def make_variant(seed):
        words = [f"word{i}" for i in range(200)]
        for position in random.Random(seed).sample(range(4, 196, 5), 7):
            words[position] = "edit"
        return " ".join(words)

    pair_counts = []
    find_pairs = near_duplicates._SimilaritySearch._pairs_across_classes

    def find_and_count_pairs(search, shingle_sets, roots):
        pairs = find_pairs(search, shingle_sets, roots)
        pair_counts.append(pairs.distinct().count())
        return pairs

    monkeypatch.setattr(
        near_duplicates._SimilaritySearch, "_pairs_across_classes", find_and_count_pairs
    )
    texts = [make_variant(seed) for seed in range(300)]
    assert to_result_tuples(
        collect_by_doc_id(find_near_duplicates(documents(spark, texts)))
    ) == brute_force_clusters(texts)
    assert 0 < sum(pair_counts) < len(texts)


def test_empty_input(spark):
    assert not find_near_duplicates(documents(spark, [])).collect()


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = [
        doc.text
        for doc in collect_by_doc_id(
            spark.read.parquet(f"{data_dir}/documents.parquet")
        )
    ]
    assert collect_by_doc_id(
        queries.near_duplicate_classes(spark, data_dir)
    ) == brute_force_clusters(texts)
