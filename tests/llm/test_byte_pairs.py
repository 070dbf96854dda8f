"""Tests that byte-pair encoding matches tiktoken and decodes to the original text."""

import hashlib
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mailweave.llm import byte_pairs, queries
from mailweave.llm.byte_pairs import Vocabulary, decode, encode
from mailweave.llm.pretokenizer import SPLIT_PATTERN, split_words
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    with_conflicting_columns,
)

ALPHABET = [*"aeth sS'  \n\t\r019.!é語😀\xa0\u2003\x1f\x85٣", "'ll", "'re", "'l"]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


def reference_encoder(vocabulary):
    ranks = dict(vocabulary.ranks)
    enc = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: enc.encode_ordinary(text or "")


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.text() | st.lists(st.sampled_from(ALPHABET)).map("".join)))
def test_split_words_matches_regex(texts):
    words, offsets = split_words(pa.array(texts, pa.string()))
    actual = [
        words[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000])
def test_encode_matches_tiktoken_on_edge_cases(
    spark, vocabulary, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(byte_pairs, "BUNDLE_BYTES", 5_000)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<|endoftext|> it's   I'LL\n\n x ",
        *("".join(rng.choices(ALPHABET, k=60)) for _ in range(200)),
        *(char * length for char in "a =語" for length in (7, 200, 201)),
        "".join(rng.choices("etaoinshré", k=30_000)),
        random_text(1, 100_000),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "Token_Ids")
    encoded = encode(docs, vocabulary, broadcast_bytes)
    rows = collect_by_doc_id(
        encoded.withColumn("decoded", decode(F.col("token_ids"), vocabulary))
    )
    assert [row.token_ids for row in rows] == list(
        map(reference_encoder(vocabulary), texts)
    )
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert [row.text for row in rows] == texts
    corpus.assert_conflicting_columns_preserved(rows)


def test_merges_by_rank_with_out_of_order_vocabulary(spark):
    merged_tokens = [b"aba", b"aab", b"ab", b"aa", b"ba", b"bbbb", b"abab"]
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = [f"{i:b}".translate({48: "a", 49: "b"})[1:] for i in range(2, 512)]
    texts.append("".join(texts))
    rows = collect_by_doc_id(encode(documents(spark, texts), vocabulary))
    assert [row.token_ids for row in rows] == list(
        map(reference_encoder(vocabulary), texts)
    )

    assert not encode(documents(spark, []), vocabulary).collect()
    with pytest.raises(PySparkException, match="no such id"):
        spark.range(1).select(decode(F.array(F.col("id") + 999), vocabulary)).collect()


def test_vocabulary_requires_token_for_every_byte():
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})


def test_query_hashes_token_ids_and_decoded_bytes(spark, data_root, vocabulary):
    data_dir = f"{data_root}/sf0.001"
    reference_encode = reference_encoder(vocabulary)
    expected = []
    for doc in collect_by_doc_id(spark.read.parquet(f"{data_dir}/documents.parquet")):
        ids = reference_encode(doc.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        expected.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert collect_by_doc_id(queries.byte_pair_round_trip(spark, data_dir)) == expected
