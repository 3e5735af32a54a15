"""Pieces of DuckDB SQL that the ``*_sql`` modules share.

Those modules state each job's result in the plainest way, with no regard for scale, over views
named after the tables. They deliberately use other methods than the jobs do.
"""

from __future__ import annotations

from hoursift.functions.text import (
    EMOJI_MODIFIERS,
    FLAG_PATTERN,
    FOLDED_PICTOGRAPH,
    KEYCAP_PATTERN,
    LETTER_EMOJI,
    MAX_TOKEN_LENGTH,
    PICTOGRAPHS,
)

_LETTERS = r"\pL[\pL\pM]*(?:[.:''’]\pL[\pL\pM]*)*"
_DIGITS = r"\p{Nd}+(?:[.,;''’]\p{Nd}+)*"
_EMOJI = f"[{PICTOGRAPHS}{FOLDED_PICTOGRAPH}][{EMOJI_MODIFIERS}]*"
_TOKEN = rf"{KEYCAP_PATTERN}|_*(?:(?:{_LETTERS}|{_DIGITS})_*)+|{_EMOJI}(?:\x{{200D}}{_EMOJI})*|{FLAG_PATTERN}"


def tokens(text: str) -> str:
    """The list of tokens of a text expression."""
    lowered = f"lower(replace({text}, '{FOLDED_PICTOGRAPH}', ' '))"
    alone = rf"[\p{{Han}}\p{{Hiragana}}]\pM*|{LETTER_EMOJI}"
    apart = rf"regexp_replace({lowered}, '{alone}', ' \0 ', 'g')"
    pieces = f"regexp_extract_all(word, '.{{1,{MAX_TOKEN_LENGTH}}}')"
    return f"coalesce(flatten([{pieces} FOR word IN regexp_extract_all({apart}, '{_TOKEN}')]), [])"


def to_epoch_ms(moment: str) -> str:
    """A UTC time as epoch milliseconds."""
    return f"epoch_ms(TIMESTAMP '{moment}')"


def hour(ms: str) -> str:
    """The number of the hour that holds an instant."""
    return f"({ms} // 3600000 - ({ms} % 3600000 < 0)::INT)"


def label(ms: str) -> str:
    """The label of the hour that holds an instant."""
    in_range = f"{ms} BETWEEN {to_epoch_ms('0001-01-01')} AND {to_epoch_ms('9999-12-31 23:59:59.999')}"
    return f"CASE WHEN {in_range} THEN strftime(epoch_ms({ms}), '%Y-%m-%d-%H') END"


def positions(word: str, token_list: str = "tok") -> str:
    """The list of positions, from 0, at which a word stands."""
    return f"[p FOR p IN range(len({token_list})) IF {token_list}[p + 1] = '{word}']"


def phrase_starts(phrase: str, token_list: str = "tok") -> str:
    """The list of positions, from 0, at which the words of a phrase follow each other."""
    words = enumerate(phrase.split(), start=1)
    found = " AND ".join(
        f"{token_list}[p + {offset}] = '{word}'" for offset, word in words
    )
    return f"[p FOR p IN range(len({token_list})) IF {found}]"


def bm25(k1: str = "1.2", b: str = "0.75") -> str:
    """A term's score from the columns ``tf``, ``df``, ``dl``, ``n`` and ``avgdl``."""
    return f"ln(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + {k1} * (1 - {b} + {b} * dl / avgdl))"


def term_scores(docs: str, token_list: str = "tok", scope: str = "true") -> str:
    """A row per ``doc`` and distinct ``term``, scored by the statistics of the document's scope."""
    return f"""(
        WITH sized AS (
            SELECT doc, {scope} AS scope, {token_list} AS words, len({token_list}) AS dl,
                   count(*) OVER own AS n, avg(len({token_list})) OVER own AS avgdl
            FROM {docs} WHERE len({token_list}) > 0 WINDOW own AS (PARTITION BY {scope})
        ), counted AS (
            SELECT *, count(*) AS tf
            FROM (SELECT * EXCLUDE (words), unnest(words) AS term FROM sized) GROUP BY ALL
        )
        SELECT *, {bm25()} AS score
        FROM (SELECT *, count(*) OVER (PARTITION BY scope, term) AS df FROM counted)
    )"""


def edit_distances(pairs: str) -> str:
    """Those pairs of ``a`` and ``b`` that are at most two ``edits`` apart, by trying every way."""
    return f"""(
        WITH RECURSIVE walk(a, b, i, j, edits) AS (
            SELECT a, b, 0, 0, 0 FROM {pairs} WHERE abs(length(a) - length(b)) <= 2
            UNION
            SELECT a, b, i + di, j + dj, edits + cost
            FROM walk,
                 (VALUES (1, 1, 0), (1, 1, 1), (1, 0, 1), (0, 1, 1), (2, 2, 1)) m(di, dj, cost)
            WHERE i + di <= length(a) AND j + dj <= length(b) AND edits + cost <= 2
              AND (cost = 1 OR a[i + 1] = b[j + 1])
              AND (di < 2 OR (a[i + 1] = b[j + 2] AND a[i + 2] = b[j + 1]))
        )
        SELECT a, b, min(edits) AS edits FROM walk
        WHERE i = length(a) AND j = length(b) GROUP BY a, b
    )"""


_PARSED_DATE = "try_strptime(date, '%Y-%m-%d-%H')"

HAS_VALID_DATE = (
    f"coalesce(strftime({_PARSED_DATE}, '%Y-%m-%d-%H') = date"
    f" AND year({_PARSED_DATE}) BETWEEN 1 AND 9999, false)"
)
HOUR_START_MS = f"CASE WHEN {HAS_VALID_DATE} THEN epoch_ms({_PARSED_DATE}) END"

# Tables with their tokens, and with a number ``doc`` that tells copies apart.
POSTS = f"(SELECT *, row_number() OVER () AS doc, {tokens('text')} AS tok FROM posts)"
LOGS = f"(SELECT *, {tokens('message')} AS tok FROM log_records)"
ARTICLES = f"""(
    SELECT *, article_id AS doc, {tokens("body")} AS tok, {tokens("title")} AS title_tok,
           {tokens("array_to_string(captions, ' ')")} AS captions_tok
    FROM articles
)"""
DATED_POSTS = f"(SELECT *, {HOUR_START_MS} // 3600000 AS hour FROM {POSTS} WHERE {HAS_VALID_DATE})"
DATED_LOGS = f"(SELECT * FROM {LOGS} WHERE {HAS_VALID_DATE})"
