"""Tests that pseudonymisation is format-preserving, deterministic and reversible.

All card numbers, accounts, addresses, phone numbers and secrets in this module are synthetic.
"""

import ipaddress
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from mailweave.llm import queries
from mailweave.llm.feistel import permute
from mailweave.llm.personal_formats import CardNumber
from mailweave.llm.pseudonyms import pseudonymise, restore_text
from mailweave.session import default_settings
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)

SECRET = "made up"
SAMPLES = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("card", "4111111111111112"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("ssn", "123-45-6789"),
    ("ip", "192.0.2.17"),
    ("date", "1984-02-29"),
    ("date", "29.02.1984"),
    ("date", "02/29/1984"),
    ("email", "Jo.Doe+7@mail.example.com"),
    ("email", "jo.doe+7@mail.example.com"),
]
NON_PII_TEXT = (
    "Version 2.0, 3.1415926535897932, 2023-02-30, 999.1.1.1, 1.2.3.4.5, 666-12-3456, "
    "1700000000001, DE88 3704 0044 0532 0130 00, a@b, x4111111111111111, commit "
    + "0a" * 20
)


def pseudonymise_texts(spark, texts, secret=SECRET, **options):
    return [
        row.text
        for row in collect_by_doc_id(
            pseudonymise(documents(spark, texts), secret, **options)
        )
    ]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def luhn(text):
    products = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(sum(divmod(product, 10)) for product in products) % 10


def test_feistel_network_permutes_entire_domain(spark):
    symbols = F.expr("array(id % 7, id div 7 % 10, id div 70)").cast("array<int>")
    radices, key = F.lit([7, 10, 3]), F.lit("key")
    permuted = permute(symbols, radices, key)
    rows = (
        spark.range(210)
        .select(symbols, permuted, permute(permuted, radices, key, True))
        .collect()
    )
    assert sorted(row[1] for row in rows) == sorted(row[0] for row in rows)
    assert (
        all(row[0] == row[2] for row in rows)
        and sum(row[0] == row[1] for row in rows) < 6
    )


def test_pseudonyms_are_valid_consistent_and_reversible_for_each_format(spark):
    texts = [f"é ({value})." for _, value in SAMPLES] + [f'API_KEY = "{"0a" * 20}"']
    docs = pseudonymise(
        with_conflicting_columns(documents(spark, texts), "N_Replaced"), SECRET
    )
    rows = collect_by_doc_id(
        docs.withColumn("back", restore_text(F.col("text"), SECRET))
    )
    assert [row.replaced_kinds for row in rows] == [[kind] for kind, _ in SAMPLES] + [
        ["secret"]
    ]
    assert [row.back for row in rows] == texts
    assert all(
        row.text != row.back and shape(row.text) == shape(row.back) for row in rows
    )
    corpus.assert_conflicting_columns_preserved(rows)

    pseudonyms = [row.text[3:-2] for row in rows]
    assert extract_digits(pseudonyms[0]) == extract_digits(pseudonyms[1]) and list(
        map(luhn, pseudonyms[:4])
    ) == [0, 0, 0, 1]
    for iban in (text.replace(" ", "") for text in pseudonyms[4:6]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert extract_digits(pseudonyms[6]) == "1" + extract_digits(
        pseudonyms[7]
    ) and pseudonyms[8].startswith("+44")
    parsed_date = date.fromisoformat(pseudonyms[11])
    assert pseudonyms[12:14] == [f"{parsed_date:%d.%m.%Y}", f"{parsed_date:%m/%d/%Y}"]
    assert pseudonyms[14].lower() == pseudonyms[15] and pseudonyms[15].endswith(
        "@mail.example.com"
    )


def test_accented_email_local_parts_are_fully_pseudonymised(spark):
    texts = [
        "josé.garcía@example.com",
        "JOSÉ.GARCÍA@example.com",
        "jürgen.weiß@bücher.example",
    ]
    docs = pseudonymise(documents(spark, texts), SECRET)
    lowercase, uppercase, german = rows = collect_by_doc_id(
        docs.withColumn("back", restore_text(F.col("text"), SECRET))
    )
    assert [row.back for row in rows] == texts
    assert re.fullmatch(
        r"[a-z]{3}[à-ö]\.[a-z]{4}[à-ö][a-z]@example\.com", lowercase.text
    )
    assert uppercase.text.lower() == lowercase.text and german.text.endswith(
        "ß@bücher.example"
    )
    assert not re.search("jos|garc|rgen|wei", lowercase.text + german.text)


def test_trailing_text_does_not_prevent_detection(spark):
    cases = [
        ("ES91 2100 0418 4502 0005 1332", " 100 EUR"),
        ("BE68 5390 0754 7034", " BANK"),
        ("AT611904300234573201", " 2024"),
        ("1984-02-29", "T10:15:00Z"),
    ]
    results = pseudonymise_texts(
        spark, [text for value, suffix in cases for text in (value, value + suffix)]
    )
    for (value, suffix), without_suffix, with_suffix in zip(
        cases, results[::2], results[1::2], strict=True
    ):
        assert without_suffix != value and with_suffix == without_suffix + suffix


def test_distinct_values_map_to_distinct_valid_pseudonyms(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(offset)) for offset in range(0, 73_049, 184)
    ]
    ip_addresses = [f"{octet}.{255 - octet}.9.100" for octet in range(256)]
    ssns = [f"{area:03d}-99-9999" for area in range(600, 900) if area != 666]
    groups = [dates, ip_addresses, ssns]
    pseudonyms = [
        text.split("; ")
        for text in pseudonymise_texts(spark, list(map("; ".join, groups)))
    ]
    assert [len(set(values)) for values in pseudonyms] == list(map(len, groups))
    assert all(
        1900 <= date.fromisoformat(iso_date).year <= 2099 for iso_date in pseudonyms[0]
    )
    assert all(map(ipaddress.IPv4Address, pseudonyms[1]))
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)
        for ssn in pseudonyms[2]
    )


def test_non_pii_is_unchanged_and_pseudonyms_depend_on_secret(spark):
    long_text = "word 12 " * 200_000 + "192.0.2.17"
    texts = [
        *EDGE_CASE_TEXTS,
        NON_PII_TEXT,
        "1" * 100_000,
        "a." * 50_000,
        long_text,
        *["192.0.2.17"] * 2,
    ]
    *unchanged, long_result, first_ip, second_ip = pseudonymise_texts(spark, texts)
    assert unchanged == texts[:-3]
    assert first_ip == second_ip and long_result == long_text[:-10] + first_ip
    assert pseudonymise_texts(spark, ["192.0.2.17"], "another") not in (
        [first_ip],
        ["192.0.2.17"],
    )


def test_strict_mode_skips_cards_with_invalid_checksum(spark):
    strict_options = {"kinds": [CardNumber(mistyped=False)]}
    assert pseudonymise_texts(spark, ["4111111111111112"], **strict_options) == [
        "4111111111111112"
    ]
    assert pseudonymise_texts(spark, [], **strict_options) == []
    with pytest.raises(ValueError):
        pseudonymise_texts(spark, [], "")


def test_warns_only_when_using_public_secret(spark, caplog):
    with default_settings(spark, {queries.SECRET_SETTING: SECRET}):
        assert queries.get_pseudonym_secret(spark) == SECRET and not caplog.text
    assert queries.get_pseudonym_secret(spark) == queries.PUBLIC_TRIAL_SECRET
    assert queries.SECRET_SETTING in caplog.text


def test_query_replaces_all_emails_and_cards_without_python_udfs(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result = queries.pseudonymised_documents(spark, data_dir)
    pairs = list(
        zip(
            collect_by_doc_id(spark.read.parquet(f"{data_dir}/documents.parquet")),
            collect_by_doc_id(result),
        )
    )
    pii_matches = [
        (v, new) for old, new in pairs for v in re.findall(r"\S+@\S+|\d{16}", old.text)
    ]
    assert pii_matches and not any(value in new.text for value, new in pii_matches)
    assert all((old.text != new.text) == (new.n_replaced > 0) for old, new in pairs)
    assert not re.search("Python|Arrow|Pandas", result._jdf.queryExecution().toString())
