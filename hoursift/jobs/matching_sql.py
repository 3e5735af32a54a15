"""DuckDB reference queries for the ``matching`` jobs."""

from hoursift.jobs.sql_parts import ARTICLES, LOGS, POSTS, edit_distances, to_epoch_ms

QUERY_MATCH_ALL = "SELECT post_id, text, timestamp FROM posts"

QUERY_MATCH_NONE = f"""
WITH docs AS {POSTS}
SELECT unnest(['none', 'empty_boolean', 'only_must_not', 'must_none']) AS query_name, 0 AS hits
UNION ALL SELECT 'should_none', count(*) FROM docs WHERE list_contains(tok, 'storm')
UNION ALL SELECT 'all_but_none', count(*) FROM docs
UNION ALL SELECT 'all_but_storm', count(*) FROM docs WHERE NOT list_contains(tok, 'storm')
"""

QUERY_TERM = f"""
WITH docs AS {POSTS}
SELECT 'text' AS query_name, post_id FROM docs WHERE list_contains(tok, 'harbor')
UNION ALL SELECT 'text_capital', post_id FROM docs WHERE list_contains(tok, 'Harbor')
UNION ALL SELECT 'keyword', post_id FROM docs WHERE lang = 'EN'
UNION ALL SELECT 'multi_keyword', post_id FROM docs WHERE list_contains(tags, 'Storm Watch')
"""

QUERY_TERMS = f"""
SELECT post_id, list_sort(list(DISTINCT term)) AS matched_terms
FROM (SELECT doc, post_id, unnest(tok) AS term FROM {POSTS})
WHERE term IN (SELECT terms[1] FROM watch_phrases WHERE len(terms) = 1)
GROUP BY doc, post_id
"""

QUERY_BOOLEAN = f"""
SELECT post_id, lang, list_contains(tok, 'warning') AS should_matched FROM {POSTS}
WHERE (list_contains(tok, 'storm') OR list_has_all(tok, ['ferry', 'delayed']))
  AND timestamp >= {to_epoch_ms("2024-03-09 12:00")}
  AND NOT list_contains(tok, 'drill')
  AND lang IS DISTINCT FROM 'de'
  AND list_contains(tags, 'Storm Watch') IS NOT TRUE
"""

QUERY_MIN_SHOULD_MATCH = f"""
SELECT post_id, (words + (lang IS NOT DISTINCT FROM 'en')::INT)::INT AS clauses_matched
FROM (
    SELECT *, len(list_intersect(tok, ['storm', 'flood', 'ferry', 'bridge'])) AS words FROM {POSTS}
)
WHERE clauses_matched >= 3
"""

QUERY_PREFIX = f"""
SELECT post_id, list_sort(list(DISTINCT term)) AS matched_terms
FROM (SELECT doc, post_id, unnest(tok) AS term FROM {POSTS})
WHERE starts_with(term, 'flood') GROUP BY doc, post_id
"""

QUERY_WILDCARD = f"""
SELECT pattern, log_id FROM {LOGS}, (
    VALUES ('cache_*', 'cache!_%'), ('*error', '%error'), ('re?used', 're_used'),
           ('192.0.2.??', '192.0.2.__')
) patterns(pattern, alike)
WHERE len([t FOR t IN tok IF t LIKE alike ESCAPE '!']) > 0
"""

QUERY_REGEXP = f"""
WITH docs AS {LOGS}, found AS (
    SELECT 'error_code' AS query_name, log_id,
           [t FOR t IN tok IF regexp_full_match(t, 'e[0-9]{{4}}')] AS terms
    FROM docs
    UNION ALL
    SELECT 'address', log_id, [t FOR t IN tok IF regexp_full_match(t, '(192|198)([.][0-9]+){{3}}')]
    FROM docs
)
SELECT query_name, log_id, list_sort(list_distinct(terms)) AS matched_terms
FROM found WHERE len(terms) > 0
"""

QUERY_FUZZY = f"""
WITH words AS MATERIALIZED (SELECT doc, post_id, unnest(tok) AS b FROM {POSTS}),
near AS (
    SELECT * FROM words
    JOIN {edit_distances("(SELECT DISTINCT 'harbor' AS a, b FROM words)")} USING (b)
)
SELECT 'two_edits' AS query_name, post_id, min(edits) AS edits FROM near GROUP BY doc, post_id
UNION ALL
SELECT 'one_edit_prefix', post_id, min(edits) FROM near
WHERE edits <= 1 AND starts_with(b, 'ha') GROUP BY doc, post_id
"""

QUERY_TERM_RANGE = f"""
WITH docs AS (SELECT *, ltrim(timestamp::VARCHAR, '-') AS digits FROM {POSTS})
SELECT 'words' AS query_name, post_id FROM docs
WHERE len([t FOR t IN tok IF t >= 'harbor' AND t < 'harbr']) > 0
UNION ALL SELECT 'open_end', post_id FROM docs WHERE list_max(tok) > 'ｚ'
UNION ALL SELECT 'timestamp_text', post_id FROM docs WHERE digits > '171005' AND digits <= '17101'
"""

QUERY_NUMERIC_RANGE = """
SELECT 'status' AS query_name, log_id FROM log_records WHERE status BETWEEN 500 AND 503
UNION ALL SELECT 'bytes', log_id FROM log_records WHERE bytes_out >= 9007199254740993
UNION ALL
SELECT 'latency', log_id FROM log_records WHERE latency_ms >= 1000.5 AND NOT isnan(latency_ms)
"""

QUERY_NUMERIC_SET = """
SELECT 'status' AS query_name, log_id FROM log_records WHERE status IN (404, 429, 503)
UNION ALL SELECT 'bytes', log_id FROM log_records WHERE bytes_out IN (0, 9007199254740993)
UNION ALL SELECT 'latency', log_id FROM log_records WHERE latency_ms = 30000
"""

QUERY_FIELD_EXISTS = """
SELECT 'text' AS field, post_id FROM posts WHERE text IS NOT NULL
UNION ALL SELECT 'lang', post_id FROM posts WHERE lang IS NOT NULL
UNION ALL SELECT 'tags', post_id FROM posts WHERE list_count(tags) > 0
UNION ALL SELECT 'reply_to', post_id FROM posts WHERE reply_to IS NOT NULL
"""

UNION_RESULTS = f"""
SELECT 'posts' AS collection, post_id AS record_id, timestamp, date
FROM {POSTS}, (VALUES ('warning'), ('storm')) words(word) WHERE list_contains(tok, word)
UNION ALL
SELECT 'articles', article_id, timestamp, date FROM {ARTICLES} WHERE list_contains(tok, 'warning')
UNION ALL
SELECT 'log_records', log_id, timestamp, date FROM {LOGS} WHERE list_contains(tok, 'warning')
"""
