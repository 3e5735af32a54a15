"""DuckDB reference queries for the ``postings`` jobs."""

from hoursift.jobs.sql_parts import (
    ARTICLES,
    DATED_POSTS,
    HAS_VALID_DATE,
    to_epoch_ms,
    phrase_starts,
    positions,
)

INDEX_POSTINGS = f"""
WITH fields AS (
    SELECT article_id, date, unnest(['title', 'body', 'captions']) AS field,
           unnest([title_tok, tok, captions_tok]) AS words
    FROM {ARTICLES} WHERE {HAS_VALID_DATE}
), placed AS (
    SELECT article_id, date, field, unnest(words) AS term, unnest(range(len(words)))::INT AS pos
    FROM fields
)
SELECT article_id, field, term, date, count(*)::INT AS tf, list_sort(list(pos)) AS positions
FROM placed GROUP BY article_id, field, term, date
"""

POSTINGS_REFRESH = f"""
SELECT date, bool_or(received_ms >= {to_epoch_ms("2024-03-11 18:00")}) AS refreshed,
       sum(list_unique(tok))::BIGINT AS postings, list_unique(flatten(list(tok)))::BIGINT AS terms,
       sum(len(tok))::BIGINT AS occurrences
FROM {DATED_POSTS} GROUP BY date
"""

SEARCH_POSTINGS = f"""
WITH docs AS {DATED_POSTS}
SELECT 'any' AS query_name, post_id, text, date FROM docs
WHERE list_has_any(tok, ['gale', 'tempest', 'squall'])
UNION ALL
SELECT 'all', post_id, text, date FROM docs WHERE list_has_all(tok, ['ferry', 'storm', 'delayed'])
"""

SEARCH_POSTINGS_PHRASES = f"""
WITH docs AS (SELECT * FROM {ARTICLES} WHERE {HAS_VALID_DATE})
SELECT 'phrase' AS query_name, article_id, title, date FROM docs
WHERE len({phrase_starts("north harbor bridge")}) > 0
UNION
SELECT 'near', article_id, title, date FROM docs, unnest({positions("coast")}) coasts(pos)
WHERE len([t FOR t IN tok[greatest(pos - 2, 1):pos + 4] IF starts_with(t, 'flood')]) > 0
"""
