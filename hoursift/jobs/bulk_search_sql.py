"""DuckDB reference queries for the ``bulk_search`` jobs.

Query trees and spelling suggestions have no straightforward SQL equivalent.
"""

from hoursift.jobs.sql_parts import DATED_POSTS, POSTS, bm25, hour

_IN_SEARCH_WINDOW = (
    f"(calc_start IS NULL OR hour >= {hour('calc_start')})"
    f" AND (calc_end IS NULL OR hour <= {hour('calc_end')})"
)

# Every hit contains at least one search term, so the (search, doc) pairs in ``held`` cover all hits.
_SAVED_HITS = f"""
docs AS MATERIALIZED {DATED_POSTS}, clauses AS (
    SELECT *, 'must' AS occur, unnest(list_distinct(must_terms)) AS term FROM saved_searches
    UNION ALL SELECT *, 'should', unnest(list_distinct(should_terms)) FROM saved_searches
    UNION ALL SELECT *, 'must_not', unnest(list_distinct(must_not_terms)) FROM saved_searches
), postings AS (
    SELECT *, count(*) AS tf
    FROM (SELECT doc, hour, len(tok) AS dl, unnest(tok) AS term FROM docs) GROUP BY ALL
), held AS (
    SELECT search_id, occur, doc, tf, dl, count(*) OVER (PARTITION BY search_id, occur, term) AS df,
           coalesce(list_unique(must_terms), 0) AS musts, min_should_match
    FROM clauses JOIN postings USING (term) WHERE {_IN_SEARCH_WINDOW}
), matches AS (
    SELECT search_id, doc FROM held GROUP BY search_id, doc, musts, min_should_match
    HAVING count(*) FILTER (occur = 'must') = musts AND NOT bool_or(occur = 'must_not')
       AND count(*) FILTER (occur = 'should') >= greatest(min_should_match, (musts = 0)::INT)
)"""

SAVED_SEARCH_HITS = f"""
WITH {_SAVED_HITS} SELECT search_id, post_id, date FROM matches JOIN docs USING (doc)
"""

SAVED_SEARCH_TOP_K = f"""
WITH {_SAVED_HITS}, sizes AS (
    SELECT search_id, count(*) AS n, avg(words) AS avgdl
    FROM saved_searches JOIN (SELECT hour, len(tok) AS words FROM docs) ON {_IN_SEARCH_WINDOW}
    WHERE words > 0 GROUP BY search_id
), hits AS (
    SELECT search_id, post_id, sum({bm25()}) AS score
    FROM matches JOIN held USING (search_id, doc) JOIN sizes USING (search_id) JOIN docs USING (doc)
    GROUP BY search_id, doc, post_id
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, post_id)::INT
           AS hit_rank,
       post_id, score
FROM hits QUALIFY hit_rank <= 10
"""

REQUEST_HIT_COUNTS = f"""
WITH hourly AS (
    SELECT *, count(*) AS docs
    FROM (SELECT date, hour, unnest(list_distinct(tok)) AS word FROM {DATED_POSTS}) GROUP BY ALL
)
SELECT request_id, coalesce(sum(docs), 0)::BIGINT AS hits,
       min(date) AS first_date, max(date) AS last_date
FROM search_requests
LEFT JOIN hourly ON word = term AND hour BETWEEN {hour("calc_start")} AND {hour("calc_end")}
GROUP BY request_id
"""

WATCH_PHRASE_HITS = f"""
WITH docs AS MATERIALIZED {POSTS},
placed AS (SELECT doc, unnest(tok) AS word, unnest(range(len(tok))) AS pos FROM docs),
wanted AS (
    SELECT watch_id, len(terms) AS words, unnest(terms) AS word, unnest(range(len(terms))) AS place
    FROM watch_phrases
), found AS (
    SELECT watch_id, doc FROM wanted JOIN placed USING (word)
    GROUP BY watch_id, words, doc, pos - place HAVING count(*) = words
)
SELECT watch_id, count(DISTINCT doc) AS hits, count(doc) AS occurrences,
       count(DISTINCT author_id) AS authors
FROM watch_phrases LEFT JOIN found USING (watch_id) LEFT JOIN docs USING (doc) GROUP BY watch_id
"""

SYNONYM_GROUP_HITS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([term, equivalent]) AS term, unnest([equivalent, term]) AS other
    FROM synonym_pairs p WHERE p.term IS NOT NULL AND p.equivalent IS NOT NULL
), reach(term, other) AS (
    SELECT term, term FROM links
    UNION SELECT reach.term, links.other FROM reach JOIN links ON links.term = reach.other
), held AS (SELECT doc, unnest(list_distinct(tok)) AS other FROM {POSTS})
SELECT term, min(other) AS group_term, count(DISTINCT other) AS group_size,
       count(doc) FILTER (other = term) AS own_hits, count(DISTINCT doc) AS group_hits
FROM reach LEFT JOIN held USING (other) GROUP BY term
"""
