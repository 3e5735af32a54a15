"""DuckDB reference queries for the ``exploration`` jobs. Learned synonyms have no fixed result."""

from hoursift.jobs.sql_parts import (
    ARTICLES,
    DATED_POSTS,
    LOGS,
    POSTS,
    to_epoch_ms,
    label,
    phrase_starts,
    term_scores,
)

TERM_STATS = f"""
WITH docs AS {ARTICLES}, postings AS (
    SELECT 'title' AS field, * FROM {term_scores("docs", "title_tok")}
    UNION ALL SELECT 'body', * FROM {term_scores("docs")}
)
SELECT field, term, count(*) AS doc_freq, sum(tf)::BIGINT AS total_freq,
       max(n) AS field_docs, max(avgdl) AS avg_length
FROM postings GROUP BY field, term
"""

HIT_RELATED_TERMS = f"""
WITH docs AS (SELECT tok, list_contains(tok, 'ferry') AS hit FROM {POSTS} WHERE len(tok) > 0)
SELECT term, count(*) FILTER (hit) AS hit_freq, count(*) AS doc_freq,
       count(*) FILTER (hit) / count(*) / (SELECT avg(hit::INT) FROM docs) AS lift
FROM (SELECT hit, unnest(list_distinct(tok)) AS term FROM docs)
WHERE term <> 'ferry' GROUP BY term HAVING hit_freq >= 3
"""

TRENDING_TERMS = f"""
WITH hourly AS (
    SELECT *, count(*) AS doc_freq
    FROM (SELECT date, hour, unnest(list_distinct(tok)) AS term FROM {DATED_POSTS}) GROUP BY ALL
), compared AS (
    SELECT a.date, a.term, a.doc_freq, coalesce(b.doc_freq, 0) AS previous_freq,
           (a.doc_freq + 1) / (previous_freq + 1) AS rise
    FROM hourly a LEFT JOIN hourly b ON b.term = a.term AND b.hour = a.hour - 1
)
SELECT date,
       row_number() OVER (PARTITION BY date ORDER BY rise DESC, doc_freq DESC, term)::INT
           AS term_rank,
       term, doc_freq, previous_freq, rise
FROM compared WHERE doc_freq > previous_freq QUALIFY term_rank <= 10
"""

HITS_PER_HOUR = f"""
WITH hours AS (
    SELECT {label("ms")} AS date
    FROM range({to_epoch_ms("2024-03-09")}, {to_epoch_ms("2024-03-12")}, 3600000) starts(ms)
), marked AS (SELECT *, len({phrase_starts("storm warning")}) > 0 AS hit FROM {POSTS})
SELECT date, count(post_id) AS docs, count(*) FILTER (hit) AS hits,
       count(DISTINCT author_id) FILTER (hit) AS authors, hits / nullif(docs, 0) AS share
FROM hours LEFT JOIN marked USING (date) GROUP BY date
"""

SEARCH_FOLLOW_TRACES = f"""
WITH marked AS (SELECT *, len({phrase_starts("connection refused")}) > 0 AS is_hit FROM {LOGS})
SELECT log_id, trace_id, timestamp, service, is_hit FROM marked
WHERE is_hit OR trace_id IN (SELECT trace_id FROM marked WHERE is_hit)
"""

SEARCH_REPLY_THREADS = f"""
WITH RECURSIVE paths(post_id, hit_id, visited) AS (
    SELECT post_id, post_id, [post_id] FROM {POSTS} WHERE len({phrase_starts("power cut")}) > 0
    UNION
    SELECT reply.post_id, hit_id, list_append(visited, reply.post_id)
    FROM paths JOIN posts reply ON reply.reply_to = paths.post_id
    WHERE NOT list_contains(visited, reply.post_id)
)
SELECT DISTINCT ON (post_id) post_id, hit_id, (len(visited) - 1)::INT AS depth
FROM paths ORDER BY depth, hit_id
"""

SEARCH_HIT_CONTEXT = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY timestamp, log_id) AS place
    FROM (SELECT DISTINCT log_id, origin.host AS host, timestamp, message, tok FROM {LOGS})
)
SELECT hit.log_id AS hit_id, (near.place - hit.place)::INT AS distance,
       near.log_id, near.host, near.timestamp, near.message
FROM placed hit JOIN placed near
  ON hit.log_id = near.log_id OR (hit.host = near.host AND abs(near.place - hit.place) <= 3)
WHERE list_contains(hit.tok, 'unhandled')
"""
