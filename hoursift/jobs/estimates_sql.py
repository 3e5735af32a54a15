"""DuckDB reference queries for the exact values that the ``estimates`` jobs approximate."""

from hoursift.jobs.bulk_search_sql import SAVED_SEARCH_HITS
from hoursift.jobs.sql_parts import DATED_POSTS, LOGS, POSTS

EXACT_VOCABULARY = f"""
SELECT period, count(*) AS tokens, count(DISTINCT term) AS distinct_terms
FROM (SELECT date, unnest(tok) AS term FROM {DATED_POSTS}),
     unnest([date, date[:10], 'all']) periods(period)
GROUP BY period
"""

EXACT_TERM_COUNTS = f"""
SELECT term, count(*) AS occurrences FROM (SELECT unnest(tok) AS term FROM {POSTS}) GROUP BY term
"""

EXACT_HIT_COUNTS = f"""
SELECT search_id, count(post_id) AS hits
FROM saved_searches LEFT JOIN ({SAVED_SEARCH_HITS}) USING (search_id) GROUP BY search_id
"""

WATCHED_TERM_HOURS = f"""
WITH docs AS {DATED_POSTS}, held AS (SELECT DISTINCT date, unnest(tok) AS term FROM docs)
SELECT term, date, (date, term) IN (SELECT (date, term) FROM held) AS is_held
FROM (SELECT DISTINCT terms[1] AS term FROM watch_phrases WHERE len(terms) = 1),
     (SELECT DISTINCT date FROM docs)
WHERE term IS NOT NULL
"""

HIT_LATENCIES = f"""
SELECT service, list_sort(list(latency_ms)) AS latencies FROM {LOGS}
WHERE list_has_any(tok, ['api', 'timeout']) AND isfinite(latency_ms) GROUP BY service
"""
