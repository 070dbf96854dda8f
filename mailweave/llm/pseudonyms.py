"""Replace PII in text with format-preserving pseudonyms.

Pseudonyms come from a keyed permutation, so the mapping is one-to-one and consistent across
documents and runs without a lookup table or shuffle. The whole transformation is a single column
expression.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailweave.llm import personal_formats as formats
from mailweave.llm.columns import let, with_struct_fields
from mailweave.llm.feistel import permute
from mailweave.llm.personal_formats import ALPHANUMERIC, PiiFormat, replace_matches

# If several formats match at the same position, the first takes precedence. The prefilter relies
# on every value having a digit, @, = or : in or near it.
FORMATS = (
    formats.EmailAddress(),
    formats.HexSecret(),
    formats.BankAccount(),
    formats.CardNumber(),
    formats.IpAddress(),
    formats.SocialSecurityNumber(),
    formats.CalendarDate(),
    formats.PhoneNumber(),
)
PII_PREFILTER_PATTERN = r"[\d@=:]"


def pseudonymise(
    docs: DataFrame, secret: str, kinds: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Pseudonymise ``text`` and add ``n_replaced`` and ``replaced_kinds`` (in match order).

    Values that fail validation, such as 30 February, and all other text are left unchanged.
    Separators don't affect the result: a card number maps to the same digits with or without
    spaces. Null and empty texts pass through with no replacements.

    Anyone with the `secret`, or its hash from the query plan, can reverse the pseudonyms. Treat
    this job's query plans and event logs as confidential.
    """
    return with_struct_fields(
        docs, _rewritten(F.col("text"), secret, kinds, reverse=False)
    )


def pseudonymise_text(
    text: Column, secret: str, kinds: Sequence[PiiFormat] = FORMATS
) -> Column:
    """Return only the text that `pseudonymise` produces. Its length is unchanged."""
    return _rewritten(text, secret, kinds, reverse=False)["text"]


def restore_text(
    text: Column, secret: str, kinds: Sequence[PiiFormat] = FORMATS
) -> Column:
    """Restore the original text by reversing `pseudonymise_text`."""
    return _rewritten(text, secret, kinds, reverse=True)["text"]


def _rewritten(
    text: Column, secret: str, kinds: Sequence[PiiFormat], reverse: bool
) -> Column:
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = hashlib.sha256(secret.encode()).hexdigest()
    alternatives = (
        f"{kind.before}(?:{kind.pattern}){kind.after}{kind.word_end}" for kind in kinds
    )
    pattern = f"(?<!{ALPHANUMERIC})(?:{'|'.join(alternatives)})"

    def build_result(replacements: Column) -> Column:
        replaced_kinds = F.array_compact(replacements["kind"])
        new_text = F.when(
            F.size(replacements) > 0,
            replace_matches(text, pattern, replacements["value"]),
        ).otherwise(text)
        return F.struct(
            new_text.alias("text"),
            F.size(replaced_kinds).cast("bigint").alias("n_replaced"),
            replaced_kinds.alias("replaced_kinds"),
        )

    candidate_text = F.when(text.rlike(PII_PREFILTER_PATTERN), text).otherwise("")
    matches = F.regexp_extract_all(candidate_text, F.lit(pattern), 0)
    return let(
        F.transform(matches, lambda v: _pseudonymise_value(v, key, kinds, reverse)),
        build_result,
    )


def _pseudonymise_value(
    value: Column, key: str, kinds: Sequence[PiiFormat], reverse: bool
) -> Column:
    """Return a struct of the ``kind`` and new ``value``, or null and the input if it is invalid."""

    def build_replacement(kind_name: Column) -> Column:
        def dispatch(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return _build_case_when(
                [(kind_name == kind.name, build_expr(kind)) for kind in kinds]
            )

        permuted = permute(
            dispatch(lambda kind: kind.symbols(value)),
            dispatch(lambda kind: kind.radices(value)),
            F.concat(F.lit(key), kind_name),
            reverse,
        )
        formatted = let(
            permuted,
            lambda symbols: dispatch(lambda kind: kind.written(value, symbols)),
        )
        new_value = F.when(kind_name.isNull(), value).otherwise(formatted)
        return F.struct(kind_name.alias("kind"), new_value.alias("value"))

    kind_cases = [
        (value.rlike(f"^(?:{kind.pattern})$"), F.when(kind.is_valid(value), kind.name))
        for kind in kinds
    ]
    return let(_build_case_when(kind_cases), build_replacement)


def _build_case_when(cases: Sequence[tuple[Column, Column]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0]))
