"""PII formats: how each is detected, validated, encoded as symbols and formatted back to text.

A format's symbols and radices describe exactly its valid values, so any permutation of that
symbol space maps a valid value to a valid value.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailweave.llm.columns import let

ALPHANUMERIC = "[A-Za-z0-9]"
# Letters from Latin-1 and Latin Extended-A and -B, plus combining diacritical marks.
ACCENTED_CHARS = r"À-ÖØ-öø-ɏ\u0300-\u036f"

# Countries whose IBANs end in a full group of four, keyed by group count after the check digits.
FULL_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}


class PiiFormat(ABC):
    """Base class for one type of personally identifiable information (PII)."""

    name: str
    pattern: str
    """Regex matching a single value. Must not contain capturing groups."""
    before = r"(?<!\d\.)"
    after = r"(?!\.\d)"
    """Lookarounds a match must satisfy. By default, it can't be part of a longer number."""
    word_end = f"(?!{ALPHANUMERIC})"

    def is_valid(self, value: Column) -> Column:
        """Return whether a value that matches the pattern is valid for this format."""
        return F.lit(True)

    @abstractmethod
    def symbols(self, value: Column) -> Column:
        """Encode the part of the value to pseudonymise as an array of zero-based integers."""

    def radices(self, value: Column) -> Column:
        """Return the number of possible values for each symbol."""
        return F.array_repeat(F.lit(10), F.size(self.symbols(value)))

    @abstractmethod
    def written(self, value: Column, symbols: Column) -> Column:
        """Format `symbols` as a string with the same layout as `value`."""


class CardNumber(PiiFormat):
    """Payment card numbers. Preserves the first digit and the result of the Luhn check.

    If `mistyped` is set, 16-digit values are accepted even when they fail the check, since they
    may be one typo away from a real card number.
    """

    name = "card"
    pattern = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"

    def __init__(self, mistyped: bool = True):
        self.mistyped = mistyped

    def is_valid(self, value: Column) -> Column:
        digits = _extract_digits(value)
        return (_luhn_sum(digits) % 10 == 0) | (
            F.lit(self.mistyped) & (F.size(digits) == 16)
        )

    def symbols(self, value: Column) -> Column:
        return let(
            _extract_digits(value),
            lambda digits: F.slice(digits, 2, F.size(digits) - 2),
        )

    def written(self, value: Column, symbols: Column) -> Column:
        payload = F.concat(F.slice(_extract_digits(value), 1, 1), symbols)
        check_digit = F.pmod(
            _luhn_sum(_extract_digits(value)) - _luhn_sum(F.array_append(payload, 0)),
            10,
        )
        return replace_matches(value, r"\d", F.array_append(payload, check_digit))


class BankAccount(PiiFormat):
    """IBANs with valid check digits. Preserves letters and recomputes the check digits."""

    name = "iban"
    # After a full group, only the country determines whether the next token is part of the IBAN.
    _known_lengths = "".join(
        rf"(?<=(?:{countries})\d\d)(?: ?[A-Z0-9]{{4}}){{{groups}}}|"
        for groups, countries in FULL_IBAN_GROUPS.items()
    )
    _any_length = r"(?: ?[A-Z0-9]{4}){2,7}(?: ?\d[A-Z0-9]{0,2}|[A-Z]{1,3})?"
    pattern = rf"[A-Z]{{2}}(?!00|01|99)\d\d(?:{_known_lengths}{_any_length})"

    def is_valid(self, value: Column) -> Column:
        return _iban_remainder(value) == 1

    def symbols(self, value: Column) -> Column:
        return F.slice(_extract_digits(value), 3, F.length(value))

    def written(self, value: Column, symbols: Column) -> Column:
        def with_check_digits(checksum: Column) -> Column:
            check_digits = F.array((checksum / 10).cast("int"), checksum % 10)
            return replace_matches(value, r"\d", F.concat(check_digits, symbols))

        return let(98 - _iban_remainder(with_check_digits(F.lit(0))), with_check_digits)


class PhoneNumber(PiiFormat):
    """North American and ``+``-prefixed phone numbers. Preserves the country code."""

    name = "phone"
    pattern = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}"

    def symbols(self, value: Column) -> Column:
        return F.slice(
            _extract_digits(value), self._code_digits(value) + 1, F.length(value)
        )

    def written(self, value: Column, symbols: Column) -> Column:
        country_code = F.slice(_extract_digits(value), 1, self._code_digits(value))
        return replace_matches(value, r"\d", F.concat(country_code, symbols))

    @staticmethod
    def _code_digits(value: Column) -> Column:
        code_length = F.when(value.rlike(r"^\+[17]"), 1).when(value.startswith("+"), 2)
        return code_length.otherwise(F.size(_extract_digits(value)) - 10)


class SocialSecurityNumber(PiiFormat):
    """Issuable US SSNs: area 001 to 899 excluding 666, with no all-zero field."""

    name = "ssn"
    pattern = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"

    def symbols(self, value: Column) -> Column:
        area, group, serial = (_extract_numbers(value)[i] for i in range(3))
        return F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, value: Column) -> Column:
        return F.lit([898, 99, 9999])

    def written(self, value: Column, symbols: Column) -> Column:
        area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


class IpAddress(PiiFormat):
    """IPv4 addresses. Preserves the number of digits in each octet."""

    name = "ip"
    pattern = r"\.".join([r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"] * 4)

    def symbols(self, value: Column) -> Column:
        return F.transform(
            _extract_numbers(value),
            lambda octet: octet - self._by_width(octet, 0, 10, 100),
        )

    def radices(self, value: Column) -> Column:
        return F.transform(
            _extract_numbers(value), lambda octet: self._by_width(octet, 10, 90, 156)
        )

    def written(self, value: Column, symbols: Column) -> Column:
        octets = F.zip_with(
            _extract_numbers(value),
            symbols,
            lambda octet, symbol: self._by_width(octet, 0, 10, 100) + symbol,
        )
        return replace_matches(value, r"\d+", octets)

    @staticmethod
    def _by_width(
        octet: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return (
            F.when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits)
        )


class CalendarDate(PiiFormat):
    """Dates from 1900 to 2099 with a two-digit day and month.

    The year comes first or last. Year-last dates are parsed day-first, except that slash-separated
    dates use US month-first order if `slashes_month_first` is set. The time component of an ISO
    timestamp is preserved.
    """

    name = "date"
    pattern = r"(?:19|20)\d\d[-/.]\d\d[-/.]\d\d|\d\d[-/.]\d\d[-/.](?:19|20)\d\d"
    word_end = rf"(?:(?=T\d\d:\d\d)|{PiiFormat.word_end})"
    first_day = date(1900, 1, 1)
    # Factors of 73,049, the number of days from 1900 through 2099.
    factors = (17, 4297)

    def __init__(self, slashes_month_first: bool = True):
        self.slashes_month_first = slashes_month_first

    def is_valid(self, value: Column) -> Column:
        return self._day_no(value).isNotNull()

    def symbols(self, value: Column) -> Column:
        base = self.factors[1]
        return let(
            self._day_no(value),
            lambda days: F.array((days / base).cast("int"), days % base),
        )

    def radices(self, value: Column) -> Column:
        return F.lit(list(self.factors))

    def written(self, value: Column, symbols: Column) -> Column:
        new_date = F.date_add(
            F.lit(self.first_day), symbols[0] * self.factors[1] + symbols[1]
        )
        fields = F.split(new_date.cast("string"), "-")
        return replace_matches(
            value, r"\d+", F.transform(self._field_order(value), lambda i: fields[i])
        )

    def _field_order(self, value: Column) -> Column:
        """Return the order of the date's fields, where 0 is year, 1 is month and 2 is day."""
        year_first = F.when(value.rlike(r"^\d{4}"), F.lit([0, 1, 2]))
        is_month_first = value.contains("/") & F.lit(self.slashes_month_first)
        return year_first.when(is_month_first, F.lit([1, 2, 0])).otherwise(
            F.lit([2, 1, 0])
        )

    def _day_no(self, value: Column) -> Column:
        fields = F.map_from_arrays(
            self._field_order(value), _extract_matches(value, r"\d+")
        )
        iso_date = let(
            fields, lambda parts: F.concat_ws("-", parts[0], parts[1], parts[2])
        )
        return F.datediff(iso_date.try_cast("date"), F.lit(self.first_day))


class _CharacterRangeFormat(PiiFormat):
    """Base class for formats that substitute characters within their `ranges`, up to any ``@``."""

    ranges: tuple[str, ...]
    """Character ranges in regex syntax, in ascending order."""
    before = after = ""

    def symbols(self, value: Column) -> Column:
        return F.transform(
            self._characters(value), lambda char: F.ascii(char) - self._first(char)
        )

    def radices(self, value: Column) -> Column:
        def get_range_size(char: Column) -> Column:
            return self._of_range(char, lambda first, last: last - first + 1)

        return F.transform(self._characters(value), get_range_size)

    def written(self, value: Column, symbols: Column) -> Column:
        def replace_char(char: Column, symbol: Column) -> Column:
            return F.coalesce(F.char(self._first(char) + symbol), char)

        replacements = F.zip_with(
            _extract_matches(value, self._in_ranges), symbols, replace_char
        )
        return replace_matches(value, self._in_ranges, replacements)

    @property
    def _in_ranges(self) -> str:
        return f"[{''.join(self.ranges)}]"

    def _characters(self, value: Column) -> Column:
        return _extract_matches(F.substring_index(value, "@", 1), self._in_ranges)

    def _first(self, char: Column) -> Column:
        return self._of_range(char, lambda first, _: first)

    def _of_range(self, char: Column, func: Callable[[int, int], int]) -> Column:
        """Apply `func` to the first and last code points of the range containing `char`."""
        bounds = (char_range.split("-") for char_range in self.ranges)
        return F.coalesce(
            *(F.when(char <= hi, func(ord(lo), ord(hi))) for lo, hi in bounds)
        )


class EmailAddress(_CharacterRangeFormat):
    """Latin-script email addresses. Preserves the domain and any letters outside `ranges`."""

    name = "email"
    pattern = (
        rf"[A-Za-z0-9{ACCENTED_CHARS}][\w{ACCENTED_CHARS}.%+-]{{0,63}}+"
        rf"@(?:[A-Za-z0-9{ACCENTED_CHARS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}"
    )
    ranges = ("0-9", "A-Z", "a-z", "À-Ö", "Ø-Þ", "à-ö", "ø-þ")


class HexSecret(_CharacterRangeFormat):
    """Hex values of at least 128 bits assigned to a token, key, secret or password."""

    name = "secret"
    pattern = "[0-9A-Fa-f]{32,}+"
    before = (
        r"""(?=[0-9A-Fa-f]{32})(?<=(?i:token|key|secret|password)["']? ?[=:] ?["']?)"""
    )
    ranges = ("0-9", "A-F", "a-f")


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` in `text` with the corresponding item of `replacements`."""
    segments = F.split(text, pattern)
    strings = replacements.cast("array<string>")
    return F.array_join(
        F.zip_with(
            segments, strings, lambda segment, repl: F.concat_ws("", segment, repl)
        ),
        "",
    )


def _extract_matches(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _extract_matches(value, r"\d").cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return _extract_matches(value, r"\d+").cast("array<int>")


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, index_from_right: Column) -> Column:
        doubled = F.when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return F.when(index_from_right % 2 == 0, digit).otherwise(doubled)

    terms = F.transform(F.reverse(digits), apply_weight)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)


def _iban_remainder(value: Column) -> Column:
    """Compute the IBAN mod 97, with the first four characters moved last and A-Z read as 10-35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        multiplier = F.when(char <= "9", 10).otherwise(100)
        return (remainder * multiplier + F.conv(char, 36, 10).cast("int")) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return F.aggregate(
        _extract_matches(rotated, ALPHANUMERIC), F.lit(0), update_remainder
    )
