"""Quality rules: how far a text's character classes and common words are from its language's.

Prose of one language has a steady share of capitals, punctuation and its most common words.
Menus, shouting, symbol spam and keyword stuffing don't. Both histograms are compared with the
language's by Jensen-Shannon distance. Everything here is made of built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailweave.llm.columns import (
    let,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from mailweave.operators.skew import broadcast_if_small
from mailweave.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
OTHER_WHITE_SPACE = r"[\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

# The classes besides spaces and small letters: capitals, digits, the punctuation of sentences,
# line breaks and tabs, and all other signs.
PUNCTUATION = r""".,;:!?'"()¿¡。、，\p{Pd}\p{Pi}\p{Pf}"""
MARKED_CLASSES = (r"\p{Lu}", r"\p{N}", PUNCTUATION, r"\x09-\x0D")
NON_SYMBOL_PATTERN = rf"[\p{{L}}{PUNCTUATION}\s\p{{N}}\p{{M}}]+"

SHARE_SCALE = 10_000
NUM_COMMON_WORDS = 16
# A reference takes about a kilobyte.
MAX_BROADCAST_LANGUAGES = 10_000


@dataclass(frozen=True)
class QualityThresholds:
    """What a text must meet to be kept. Distances run from 0 to 1."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.18
    max_word_distance: float = 0.25
    min_histogram_chars: int = 100
    min_histogram_words: int = 50
    """A histogram of fewer characters or words says too little to reject a text."""


def build_language_profiles(
    docs: DataFrame, common_words: int = NUM_COMMON_WORDS
) -> DataFrame:
    """The histograms of all texts of each ``lang``, with null as a language of its own.

    The columns are ``lang``, ``char_shares``, the most frequent ``common_words`` made of letters
    (ties go to the first by spelling) and their ``word_counts``, the last of which is for all other
    words. A class's share is its median over the texts, so that junk doesn't shift it.
    """
    # Shares in whole parts take few values, which keeps the state of an exact median small.
    share = F.round(SHARE_SCALE * F.col("chars").cast("bigint") / F.col("length"))
    classes = docs.filter(F.col("text") != "").select(
        "lang",
        F.length("text").alias("length"),
        _char_counts(F.col("text")).alias("counts"),
    )
    each = classes.select(
        "lang", "length", F.posexplode_outer("counts").alias("no", "chars")
    )
    by_class = each.groupBy("lang", "no").agg(
        F.median(share).cast("bigint").alias("share")
    )
    chars = by_class.groupBy("lang").agg(
        _collect_ordered("no", "share").alias("char_shares")
    )

    occurrences = docs.select(
        "lang", F.explode(_split_words(F.col("text"))).alias("word")
    )
    counted = materialize(occurrences.groupBy("lang", "word").count())
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    spelt = counted.filter(F.col("word").rlike(r"^[\p{L}\p{M}]++\z"))
    common = spelt.withColumn("rank", rank).filter(F.col("rank") <= common_words)
    listed = common.groupBy("lang").agg(
        _collect_ordered("rank", "word").alias("common_words"),
        _collect_ordered("rank", "count").alias("counts"),
    )
    totals = counted.groupBy("lang").agg(F.sum("count").alias("total"))
    word_counts = F.array_append("counts", F.col("total") - _array_sum(F.col("counts")))
    return _join_by_language(_join_by_language(chars, listed), totals).select(
        "lang", "char_shares", "common_words", word_counts.alias("word_counts")
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Measure each ``text`` against the `language_references` of its ``lang``.

    Words are split at ASCII white space. The result adds

    * ``n_words``, their ``word_chars``, and ``n_symbols`` of ``#*$%&|<>``;
    * ``n_dup_lines``, the lines with a word that equal an earlier line;
    * ``n_repeat_words``, the words in 8-word windows that the text has more than once;
    * ``base_failed``, for too few words or too many repeated ones;
    * ``char_distance`` and ``word_distance``, and the verdict ``kept``.

    A distance is null, and rejects nothing, if the text is too short for it or the language has
    no reference. Without a language, words aren't compared. Each limit is widened by the distance
    that chance gives a text of that length. A null or empty text has no words and isn't kept.
    """
    name = unique_column_name(docs, "reference")
    histograms = F.struct("char_shares", "common_words", "word_counts").alias(name)
    stored = materialize(references.select("lang", histograms))
    joined = _join_by_language(
        docs, broadcast_if_small(stored, MAX_BROADCAST_LANGUAGES)
    )

    text, reference = text_or_empty(), F.col(name)
    char_fit = _goodness_of_fit(
        _char_counts(text), reference["char_shares"], limits.min_histogram_chars
    )

    def measures(words: Column) -> Column:
        word_counts = let(
            reference["common_words"], lambda common: _word_counts(words, common)
        )
        word_fit = _goodness_of_fit(
            word_counts, reference["word_counts"], limits.min_histogram_words
        )
        return F.struct(
            _text_stats(text, words).alias("counts"),
            char_fit.alias("chars"),
            F.when(F.col("lang").isNotNull(), word_fit).alias("words"),
        )

    verdict = let(
        let(_split_words(text), measures),
        lambda found: _apply_thresholds(found, limits),
    )
    return with_struct_fields(joined, verdict).drop(name)


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """The distance of two histograms: 0 if in proportion, 1 if disjoint, null if one is empty."""

    def shares(bins: Column) -> Column:
        return let(
            _array_sum(bins),
            lambda total: F.transform(bins, lambda n: F.try_divide(n, total)),
        )

    def bits(own: Column, other: Column) -> Column:
        return F.when(own == 0, 0.0).otherwise(own * F.log2(2 * own / (own + other)))

    terms = F.zip_with(
        shares(counts), shares(other_counts), lambda p, q: bits(p, q) + bits(q, p)
    )
    return F.sqrt(
        F.abs(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)) / 2
    )


def _join_by_language(rows: DataFrame, per_language: DataFrame) -> DataFrame:
    name = unique_column_name(rows, "language")
    other = per_language.withColumnRenamed("lang", name)
    return rows.join(other, F.col("lang").eqNullSafe(F.col(name)), "left").drop(name)


def _collect_ordered(order: str, value: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order, value)))[value]


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )


def _split_words(text: Column) -> Column:
    """The matches of `WORD`. Splitting at a single character is much faster than matching."""
    return F.array_remove(
        F.split(F.regexp_replace(text, OTHER_WHITE_SPACE, " "), " "), ""
    )


def _count_matching_chars(text: Column, characters: str) -> Column:
    """How many characters of a class `text` has. Unlike ``regexp_count``, it lists no matches."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _char_counts(text: Column) -> Column:
    """How many characters of each class `text` has. Most classes are counted on a small rest."""

    def marked_in(rest: Column) -> Column:
        signs = F.length(F.regexp_replace(rest, NON_SYMBOL_PATTERN, ""))
        return F.array(
            *(_count_matching_chars(rest, marked) for marked in MARKED_CLASSES), signs
        )

    def counted(unspaced: Column) -> Column:
        marked = let(F.regexp_replace(unspaced, "[a-z]+", ""), marked_in)
        return F.array_prepend(marked, F.octet_length(text) - F.octet_length(unspaced))

    counts = let(F.replace(text, F.lit(" ")), counted)
    return let(
        counts,
        lambda counts: F.array_prepend(counts, F.length(text) - _array_sum(counts)),
    )


def _word_counts(words: Column, common_words: Column) -> Column:
    """How many of `words` are each of the `common_words`, and how many are none of them."""

    def histogram(places: Column) -> Column:
        def of_common(hits: Column) -> Column:
            counts = F.transform(
                common_words,
                lambda _, no: F.size(hits) - F.size(F.array_remove(hits, no + 1)),
            )
            return F.array_append(counts, F.size(places) - F.size(hits))

        return let(F.array_remove(places, 0), of_common)

    def places_in(listed: Column) -> Column:
        return F.transform(words, lambda word: F.find_in_set(word, listed))

    return let(let(F.array_join(common_words, ","), places_in), histogram)


def _goodness_of_fit(counts: Column, reference: Column, min_total: int) -> Column:
    """The ``distance`` of the histogram `counts`, and the ``chance`` one of a sample as large."""

    def measured(counts: Column) -> Column:
        distance = jensen_shannon_distance(counts, reference)
        # In nats, the divergence of a fair sample is an eighth of its chi-square by its size.
        chance = F.sqrt((F.size(counts) - 1) / (8 * math.log(2) * _array_sum(counts)))
        both = F.struct(distance.alias("distance"), chance.alias("chance"))
        return F.when(_array_sum(counts) >= max(min_total, 1), both)

    return let(counts, measured)


def _text_stats(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_matching_chars(text, SYMBOLS),
        "n_dup_lines": let(
            lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """How many of `words` lie in a window that occurs more than once among them.

    A hash of some of their words rules out most windows, and the others are compared in full.
    """
    width = REPEAT_WINDOW_WORDS
    low_bits = (1 << 32) - 1

    def with_twin(entries: Column, key: Callable[[Column], Column]) -> Column:
        def among(ordered: Column) -> Column:
            def has_twin(entry: Column, no: Column) -> Column:
                before, after = (key(F.get(ordered, no + step)) for step in (-1, 1))
                return (key(entry) == before) | (key(entry) == after)

            return F.filter(ordered, has_twin)

        return let(F.sort_array(entries), among)

    def combined(hashes: Column, distance: int) -> Column:
        def with_later(hashes: Column) -> Column:
            length = F.size(hashes) - distance
            own = F.slice(hashes, 1, length)
            later = F.slice(hashes, 1 + distance, length)
            return F.zip_with(
                own, later, lambda a, b: F.shiftleft(a, distance).bitwiseXOR(b)
            )

        return let(hashes, with_later)

    def spelled_out(entry: Column) -> Column:
        start = entry.bitwiseAND(low_bits).cast("int")
        window = F.array_join(F.slice(words, start + 1, width), " ")
        return F.struct(window.alias("window"), start.alias("start"))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, no: F.get(starts, no + 1) - start)
        return _array_sum(F.transform(gaps, lambda gap: F.least(gap, F.lit(width))))

    def count(hashes: Column) -> Column:
        placed = F.transform(
            hashes, lambda hashed, start: F.shiftleft(hashed, 32) + start
        )
        suspects = with_twin(placed, lambda entry: F.shiftright(entry, 32))
        repeats = with_twin(
            F.transform(suspects, spelled_out), lambda entry: entry["window"]
        )
        may_repeat = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            may_repeat, let(F.sort_array(repeats["start"]), covered)
        ).otherwise(0)

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    window_hashes = combined(combined(word_hashes, 2), width - 3)
    return F.when(F.size(words) > width, let(window_hashes, count)).otherwise(0)


def _apply_thresholds(found: Column, limits: QualityThresholds) -> Column:
    def too_far(fit: Column, limit: float) -> Column:
        return F.coalesce(
            fit["distance"] > F.hypot(F.lit(limit), fit["chance"]), F.lit(False)
        )

    counts = found["counts"]
    chars = found["chars"]
    words = found["words"]
    repetitive = (
        100 * counts["n_repeat_words"] > limits.max_repeat_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < limits.min_words) | repetitive
    diverges = too_far(chars, limits.max_char_distance) | too_far(
        words, limits.max_word_distance
    )
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return F.struct(
        *(counts[name].alias(name) for name in names),
        base_failed.alias("base_failed"),
        (~base_failed & ~diverges).alias("kept"),
        chars["distance"].alias("char_distance"),
        words["distance"].alias("word_distance"),
    )
