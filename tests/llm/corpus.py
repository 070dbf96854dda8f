"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
import zlib

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that operators use for intermediate columns, plus some that require escaping.
CONFLICTING_COLUMNS = (
    *"result key row row_key found first_id reference language scores words members".split(),
    *"count value node size rank part turns bundle".split(),
    "a.b",
    "back`tick",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE  one\nOne",
    "Ärger ärger İstanbul ß  no break\x85",
    "nul\x00inside \x1c and 😀😀 名前 é",
    "x" * 5_000 + " " + "x" * 4_999 + "y",
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text, pattern=r"[^\x20\x09-\x0D]+", lower=True):
    """Tokenize nullable `text` into matches of `pattern`, lowercasing A-Z if `lower` is set."""
    return re.findall(pattern, (text or "").translate(_LOWER_CASE if lower else {}))


def random_text(seed, num_words, vocab_size=5_000):
    """Generate a reproducible text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark, texts, ids=None, lang="en"):
    """Create a documents DataFrame from `texts`, with IDs starting at 0 unless `ids` is given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, lang, "web", len(text or "")) for doc_id, text in zip(ids, texts)
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(docs, *extra_columns):
    """Add a column set to 'mine' for each name in `CONFLICTING_COLUMNS` and `extra_columns`."""
    escaped_names = (
        name.replace("`", "``") for name in (*CONFLICTING_COLUMNS, *extra_columns)
    )
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in escaped_names))


def assert_conflicting_columns_preserved(rows):
    """Assert that `rows` is non-empty and all `CONFLICTING_COLUMNS` values are unchanged."""
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_by_doc_id(df):
    """Collect the rows of `df`, sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def in_fold(doc_id, fold, num_folds):
    """Return whether `doc_id` hashes to the held-out `fold`."""
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold
