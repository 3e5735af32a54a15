"""PII formats: how to match, validate, encode and decode each kind of value.

Each valid value encodes to a mixed-radix number, and every such number decodes to a valid value.
"""

from __future__ import annotations

import string
from abc import ABC, abstractmethod

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoursift.functions.logic import evaluate_once

# A character is substituted within its own range. Matching uppercase and lowercase ranges have the
# same length, so pseudonyms are consistent across case. Scripts written without spaces are excluded
# because the start of an email address cannot be distinguished from the preceding text.
_ALPHABETS = {
    "digits": "0-9",
    "Latin": "A-Z a-z À-Ö à-ö Ø-Þ ø-þ",
    "Greek": "Α-Ρ α-ρ Σ-Ω σ-ω",
    "Cyrillic": "А-Я а-я",
    "Hebrew": "\u05d0-\u05ea",
    "Arabic": "\u0621-\u063a \u0641-\u064a",
    "Hangul": "가-힣",
}
_RANGES = sorted(" ".join(_ALPHABETS.values()).split())

_DIGIT = "[0-9]"
_ALPHANUMERIC = f"[{''.join(_RANGES)}]"
_LOCAL_PART_CHAR = r"[\p{L}\w.%+-]"


def matches(value: Column, pattern: str) -> Column:
    """Return all matches of ``pattern``, in order."""
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = F.zip_with(
        F.split(value, pattern),
        replacements,
        lambda prefix, new: F.concat_ws("", prefix, new),
    )
    return F.concat_ws("", segments)


def _mixed_radix_struct(digits: Column, bases: Column | list[int]) -> Column:
    return F.struct(
        digits.cast("array<long>").alias("digits"), F.lit(bases).alias("bases")
    )


def _decimal_digits(value: Column) -> Column:
    return matches(value, _DIGIT).cast("array<long>")


def _decimal_struct(digits: Column) -> Column:
    return _mixed_radix_struct(digits, F.array_repeat(F.lit(10), F.size(digits)))


def _range_start(character: Column) -> Column:
    starts = F.lit([ord(first) for first, _, _ in _RANGES])
    return F.array_max(F.filter(starts, lambda start: start <= F.ascii(character)))


def _range_length(character: Column) -> Column:
    ends = F.lit([ord(last) for _, _, last in _RANGES])
    end = F.array_min(F.filter(ends, lambda end: end >= F.ascii(character)))
    return end - _range_start(character) + 1


def _encode_characters(value: Column) -> Column:
    """Encode each letter and digit as its offset within its character range."""
    characters = matches(value, _ALPHANUMERIC)
    offsets = F.transform(characters, lambda char: F.ascii(char) - _range_start(char))
    return _mixed_radix_struct(offsets, F.transform(characters, _range_length))


def _decode_characters(value: Column, digits: Column) -> Column:
    def decode_char(original: Column, offset: Column) -> Column:
        # Spark's built-in char() only supports the first 256 code points.
        return F.decode(
            F.unhex(F.lpad(F.hex(_range_start(original) + offset), 4, "0")), "UTF-16BE"
        )

    return replace_matches(
        value,
        _ALPHANUMERIC,
        F.zip_with(matches(value, _ALPHANUMERIC), digits, decode_char),
    )


class PiiFormat(ABC):
    """Base class for a ``kind`` of PII matched by a regex ``pattern``."""

    kind: str
    pattern: str

    @abstractmethod
    def number(self, value: Column) -> Column:
        """Encode the value as a struct of ``digits`` and ``bases``, or null if it is invalid."""

    @abstractmethod
    def write(self, value: Column, digits: Column) -> Column:
        """Decode ``digits`` into a string with the same formatting as ``value``."""


class Email(PiiFormat):
    """Email address. Only the top-level domain is preserved, as a domain can identify a person too.

    Letters outside ``_ALPHABETS``, such as ß, ł or Han, are left unchanged, like punctuation.
    """

    kind, pattern = "email", _LOCAL_PART_CHAR + r"++@(?:[\p{L}\d-]++\.){1,8}\p{L}{2,}+"

    def number(self, value: Column) -> Column:
        return _encode_characters(self._personal(value))

    def write(self, value: Column, digits: Column) -> Column:
        tld = F.substring_index(value, ".", -1)
        return F.concat(_decode_characters(self._personal(value), digits), tld)

    def _personal(self, value: Column) -> Column:
        return F.regexp_extract(value, r".*\.", 0)


class Card(PiiFormat):
    """Payment card number. Preserves the first digit and recomputes the Luhn check digit."""

    # Fuel cards and national schemes start with 7 to 9, and have 16 digits.
    kind = "card"
    pattern = (
        r"[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5})"
        r"|[2-9]\d{3}(?:\d{12}|(?:[ -]\d{4}){3})"
    )

    def number(self, value: Column) -> Column:
        digits = _decimal_digits(value)
        return F.when(
            self._excess(digits) == 0,
            _decimal_struct(F.slice(digits, 2, F.size(digits) - 2)),
        )

    def write(self, value: Column, digits: Column) -> Column:
        payload = F.concat(F.slice(_decimal_digits(value), 1, 1), digits)
        check_digit = F.pmod(-self._excess(F.array_append(payload, 0)), 10)
        return replace_matches(value, _DIGIT, F.array_append(payload, check_digit))

    def _excess(self, digits: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            doubled = digit * 2 % 10 + (digit >= 5).cast("int")
            return F.when(index % 2 == 1, doubled).otherwise(digit)

        terms = F.transform(F.reverse(digits), luhn_term)
        return F.aggregate(
            terms, F.lit(0).cast("long"), lambda acc, term: (acc + term) % 10
        )


class Iban(PiiFormat):
    """IBAN. Preserves the country code and recomputes the check digits."""

    kind, pattern = (
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
    )

    def number(self, value: Column) -> Column:
        account = F.substr(value, F.lit(5))
        return F.when(
            value == self._completed(value, account), _encode_characters(account)
        )

    def write(self, value: Column, digits: Column) -> Column:
        account = _decode_characters(F.substr(value, F.lit(5)), digits)
        return evaluate_once(
            account, lambda new_account: self._completed(value, new_account)
        )

    def _completed(self, value: Column, account: Column) -> Column:
        def update_mod97(remainder: Column, character: Column) -> Column:
            char_value = (
                F.position(character, F.lit(string.digits + string.ascii_uppercase)) - 1
            )
            return (
                remainder * F.when(char_value > 9, 100).otherwise(10) + char_value
            ) % 97

        country_code = F.substring(value, 1, 2)
        characters = matches(
            F.concat(account, country_code, F.lit("00")), _ALPHANUMERIC
        )
        check_digits = 98 - F.aggregate(characters, F.lit(0), update_mod97)
        return F.format_string("%s%02d%s", country_code, check_digits, account)


class Ipv4(PiiFormat):
    """IPv4 address with four octets below 256. Preserves the number of digits in each octet."""

    kind, pattern = "ipv4", r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}"

    def number(self, value: Column) -> Column:
        def octet_base(octet: Column) -> Column:
            return F.when(octet >= 100, 156).when(octet >= 10, 90).otherwise(10)

        octets = self._octets(value)
        ranks = F.transform(octets, lambda octet: octet - self._least(octet))
        bases = F.transform(octets, octet_base)
        return F.when(F.array_max(octets) < 256, _mixed_radix_struct(ranks, bases))

    def write(self, value: Column, digits: Column) -> Column:
        octets = F.zip_with(
            self._octets(value), digits, lambda octet, rank: self._least(octet) + rank
        )
        return F.concat_ws(".", octets.cast("array<string>"))

    def _octets(self, value: Column) -> Column:
        return F.split(value, r"\.").cast("array<int>")

    def _least(self, octet: Column) -> Column:
        return F.when(octet >= 100, 100).when(octet >= 10, 10).otherwise(0)


class SocialSecurity(PiiFormat):
    """US Social Security number. Valid if no part is zero and the area is below 900 and not 666."""

    kind, pattern = "social_security", r"\d{3}-\d\d-\d{4}"

    def number(self, value: Column) -> Column:
        area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
        is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
        return F.when(is_valid, _mixed_radix_struct(ranks, [898, 99, 9999]))

    def write(self, value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class Date(PiiFormat):
    """Valid calendar date from 1900 to 2099, formatted as yyyy-MM-dd, dd.MM.yyyy or MM/dd/yyyy."""

    kind, pattern = "date", r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"

    # The supported date range contains exactly 17 * 4297 days.
    _FIRST, _BLOCKS, _BLOCK = "1900-01-01", 17, 4297

    def number(self, value: Column) -> Column:
        iso_date = F.regexp_replace(value, r"(..)\.(..)\.(....)", "$3-$2-$1")
        iso_date = F.regexp_replace(iso_date, "(..)/(..)/(....)", "$3-$1-$2")
        day_offset = F.date_diff(iso_date.try_cast("date"), F.lit(self._FIRST))
        ranks = F.array(F.floor(day_offset / self._BLOCK), day_offset % self._BLOCK)
        is_valid = day_offset.between(0, self._BLOCKS * self._BLOCK - 1)
        return F.when(is_valid, _mixed_radix_struct(ranks, [self._BLOCKS, self._BLOCK]))

    def write(self, value: Column, digits: Column) -> Column:
        date = F.date_add(
            F.lit(self._FIRST), (digits[0] * self._BLOCK + digits[1]).cast("int")
        )
        template = F.when(value.contains("."), "$3.$2.$1").when(
            value.contains("/"), "$2/$3/$1"
        )
        iso_pattern = F.lit("(....)-(..)-(..)")
        return F.regexp_replace(
            date.cast("string"), iso_pattern, template.otherwise("$0")
        )


class AmericanPhone(PiiFormat):
    """North American phone number: an optional country code, then ten digits starting with 2-9."""

    kind = "phone"
    pattern = r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}|\+1[2-9]\d{9}"

    def number(self, value: Column) -> Column:
        unformatted = F.regexp_replace(value, r"\D", "")
        area = F.substring(unformatted, -10, 3).cast("int")
        subscriber = F.substring(unformatted, -7, 7).cast("int")
        return _mixed_radix_struct(F.array(area - 200, subscriber), [800, 10**7])

    def write(self, value: Column, digits: Column) -> Column:
        country_code = F.regexp_extract(value, r"^\+?(1?)", 1)
        unformatted = F.format_string(
            "%s%d%07d", country_code, digits[0] + 200, digits[1]
        )
        return replace_matches(value, _DIGIT, matches(unformatted, _DIGIT))


class InternationalPhone(PiiFormat):
    """Any other phone number with a plus sign and 8 to 15 digits. Preserves the first two digits."""

    # End the match once no short digit group follows, to avoid consuming a card number or address.
    kind, pattern = (
        "phone",
        r"\+[1-9](?:[ .()-]{0,2}\d){7,14}?(?![ )]+\d{1,4}\b(?![.-]\d))",
    )

    def number(self, value: Column) -> Column:
        return _decimal_struct(F.slice(_decimal_digits(value), 3, 13))

    def write(self, value: Column, digits: Column) -> Column:
        return replace_matches(
            value, _DIGIT, F.concat(F.slice(_decimal_digits(value), 1, 2), digits)
        )


_NUMERIC_FORMATS = (
    Card(),
    Iban(),
    Ipv4(),
    SocialSecurity(),
    Date(),
    AmericanPhone(),
    InternationalPhone(),
)
FORMATS = (Email(), *_NUMERIC_FORMATS)

# Matches any supported format. Numeric values must not be part of a word or of a longer number with
# dots or dashes, except that the date part of a timestamp may end at the "T" separator.
CANDIDATE_PATTERN = (
    rf"(?<!\w)(?:(?<!{_LOCAL_PART_CHAR}){Email.pattern}"
    rf"|(?=[\dA-Z+(])(?<!\d[.-])(?:{'|'.join(fmt.pattern for fmt in _NUMERIC_FORMATS)})"
    r"(?:(?!\w)(?![.-]\d)|(?=T\d\d:)))"
)
