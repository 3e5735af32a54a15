"""Text analysis with built-in Spark expressions.

A token is a maximal run of letters, their combining marks, digits and underscores that contains a
letter or a digit. A single period, colon or apostrophe between letters is part of the token, as is
a single period, comma, semicolon or apostrophe between digits. Each Han character, Hiragana
character and emoji is a separate token. Lower-casing is the only normalisation: there is no stop
word removal, stemming or accent folding. Tokens never contain spaces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TOKEN_LENGTH = 255

# Code points with Unicode's Extended_Pictographic property, which Java 17 regexes do not support,
# plus the skin tone modifiers (1F3FB to 1F3FF).
PICTOGRAPHS = (
    r"\xA9\xAE\x{203C}\x{2049}\x{2122}\x{2139}\x{2194}-\x{2199}\x{21A9}\x{21AA}\x{231A}\x{231B}"
    r"\x{2328}\x{2388}\x{23CF}\x{23E9}-\x{23F3}\x{23F8}-\x{23FA}\x{24C2}\x{25AA}\x{25AB}\x{25B6}"
    r"\x{25C0}\x{25FB}-\x{25FE}\x{2600}-\x{2605}\x{2607}-\x{2612}\x{2614}-\x{2685}"
    r"\x{2690}-\x{2705}\x{2708}-\x{2712}\x{2714}\x{2716}\x{271D}\x{2721}\x{2728}\x{2733}\x{2734}"
    r"\x{2744}\x{2747}\x{274C}\x{274E}\x{2753}-\x{2755}\x{2757}\x{2763}-\x{2767}\x{2795}-\x{2797}"
    r"\x{27A1}\x{27B0}\x{27BF}\x{2934}\x{2935}\x{2B05}-\x{2B07}\x{2B1B}\x{2B1C}\x{2B50}\x{2B55}"
    r"\x{3030}\x{303D}\x{3297}\x{3299}\x{1F000}-\x{1F0FF}\x{1F10D}-\x{1F10F}\x{1F12F}"
    r"\x{1F16C}-\x{1F171}\x{1F17E}\x{1F17F}\x{1F18E}\x{1F191}-\x{1F19A}\x{1F1AD}-\x{1F1E5}"
    r"\x{1F201}-\x{1F20F}\x{1F21A}\x{1F22F}\x{1F232}-\x{1F23A}\x{1F23C}-\x{1F23F}"
    r"\x{1F249}-\x{1F53D}\x{1F546}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{1F774}-\x{1F77F}"
    r"\x{1F7D5}-\x{1F7FF}\x{1F80C}-\x{1F80F}\x{1F848}-\x{1F84F}\x{1F85A}-\x{1F85F}"
    r"\x{1F888}-\x{1F88F}\x{1F8AE}-\x{1F8FF}\x{1F90C}-\x{1F93A}\x{1F93C}-\x{1F945}"
    r"\x{1F947}-\x{1FAFF}\x{1FC00}-\x{1FFFD}"
)
# Modifiers that may follow a pictograph: presentation selectors, skin tones and tag characters.
EMOJI_MODIFIERS = r"\x{FE0E}\x{FE0F}\x{1F3FB}-\x{1F3FF}\x{E0020}-\x{E007F}"
FLAG_PATTERN = r"[\x{1F1E6}-\x{1F1FF}]{1,2}"
KEYCAP_PATTERN = r"[#*0-9]\x{FE0F}?\x{20E3}"
# Two pictographs behave like letters. The circled M has a lower-case form that is not an emoji,
# and the information sign is a letter unless followed by its variation selector.
FOLDED_PICTOGRAPH = "\N{CIRCLED LATIN SMALL LETTER M}"
LETTER_EMOJI = "\N{INFORMATION SOURCE}\N{VARIATION SELECTOR-16}"

# Use possessive quantifiers on groups: Java recurses on greedy and lazy ones, which overflows the
# stack on long words.
_UNIGRAM_SCRIPTS = r"\p{IsHan}\p{IsHiragana}"
_LETTER = rf"[a-z[\p{{L}}&&[^{_UNIGRAM_SCRIPTS}]]]"
_LETTERS = rf"{_LETTER}[{_LETTER}\p{{M}}]*+(?:[.:'’](?={_LETTER}))?+"
_DIGITS = r"\p{Nd}++(?:[.,;'’](?=\p{Nd}))?+"
_WORD = rf"(?:(?<!_)_++)?+(?:(?:{_LETTERS}|{_DIGITS})_*+)++"
_EMOJI = rf"[{PICTOGRAPHS}{FOLDED_PICTOGRAPH}][{EMOJI_MODIFIERS}]*+"
_SYMBOL = rf"(?=\P{{ASCII}})(?:[{_UNIGRAM_SCRIPTS}]\p{{M}}*+|{_EMOJI}(?:\x{{200D}}{_EMOJI})*+|{FLAG_PATTERN})"
# Fast path: matching plain words first and skipping common separators halves the cost on prose.
_PLAIN_WORD = r"(?>\p{Ll}+)(?=[ ,!?\n]|\. |\.?\z)"
_TOKEN = rf"({_PLAIN_WORD}|{KEYCAP_PATTERN}|{_WORD}|{_SYMBOL})[ ,.!?\n…。]*"

_TOKEN_CHUNK = f"[^ ]{{1,{MAX_TOKEN_LENGTH}}}"
_OVERLONG_RUN = rf"\A(?:[^ ]{{0,{MAX_TOKEN_LENGTH}}}+ )*+[^ ]{{{MAX_TOKEN_LENGTH + 1}}}"

_END_OF_CASED_SCRIPTS = 0x1F000


def fold_case(text: Column) -> Column:
    """Lower-case each character independently, so ``İ`` maps to ``i`` and ``Σ`` always to ``σ``."""
    normalised = F.replace(text, F.lit("İ"), F.lit("i"))
    return F.lower(F.replace(normalised, F.lit("Σ"), F.lit("σ")))


def tokenize(text: Column) -> Column:
    """Split text into an ordered array of tokens; an empty array for null.

    Tokens longer than ``MAX_TOKEN_LENGTH`` code points are split into chunks of that length.
    """
    separated = F.replace(text, F.lit(FOLDED_PICTOGRAPH), F.lit(" "))
    separated = F.replace(separated, F.lit(LETTER_EMOJI), F.lit(f" {LETTER_EMOJI} "))
    tokens = F.regexp_extract_all(fold_case(separated), F.lit(_TOKEN), 1)
    chunks = F.regexp_extract_all(F.array_join(tokens, " "), F.lit(_TOKEN_CHUNK), 0)
    has_overlong_run = (F.octet_length(text) > MAX_TOKEN_LENGTH) & text.rlike(
        _OVERLONG_RUN
    )
    return F.coalesce(F.when(has_overlong_run, chunks).otherwise(tokens), F.array())


def term_frequency(tokens: Column, term: Column | str) -> Column:
    """Count the occurrences of a term in a token array."""
    return F.size(tokens) - F.size(F.array_remove(tokens, term))


def term_set(terms: Column) -> Column:
    """Deduplicate a user-supplied term array and drop nulls. A null array becomes empty."""
    return F.coalesce(F.array_distinct(F.array_compact(terms)), F.array())


def escape_regex(literal: str) -> str:
    """Escape a string for literal matching in a Java regex."""
    return "".join(
        c if c.isascii() and c.isalnum() else rf"\x{{{ord(c):X}}}" for c in literal
    )


def sql_string(value: str) -> str:
    """Quote a string as a Spark SQL literal, escaping everything but ASCII letters and digits."""
    escaped = (c if c.isascii() and c.isalnum() else rf"\U{ord(c):08X}" for c in value)
    return "'" + "".join(escaped) + "'"


@cache
def _build_case_variants() -> dict[str, str]:
    """Map each lower-case character to the other characters that case-fold to it."""
    variants: dict[str, str] = defaultdict(str)
    for character in map(chr, range(_END_OF_CASED_SCRIPTS)):
        if character.lower() != character:
            variants[character.lower()[0]] += character
    return dict(variants)


def contains_any_fragment(text: Column, fragments: Iterable[str]) -> Column:
    """Check case-insensitively whether raw text contains any of the lower-case fragments.

    If it does not, none of its tokens contain a fragment either. This prefilter is much cheaper
    than tokenising the text.
    """
    patterns = (
        "".join(
            f"[{escape_regex(c + _build_case_variants().get(c, ''))}]" for c in fragment
        )
        for fragment in fragments
    )
    return text.rlike("|".join(patterns))
