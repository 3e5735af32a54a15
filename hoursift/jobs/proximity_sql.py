"""DuckDB reference queries for the ``proximity`` jobs, enumerating all position combinations."""

from hoursift.jobs.sql_parts import ARTICLES, POSTS, phrase_starts, positions

_TOKEN_POSITIONS = f"""MATERIALIZED (
    SELECT doc, post_id, unnest(tok) AS term, unnest(range(len(tok)))::INT AS pos FROM {POSTS}
)"""

QUERY_PHRASE = f"""
WITH docs AS {ARTICLES}, found AS (
    SELECT 'body' AS query_name, article_id, {phrase_starts("storm warning")} AS starts FROM docs
    UNION ALL SELECT 'repeated', article_id, {phrase_starts("storm after storm")} FROM docs
    UNION ALL
    SELECT 'captions', article_id, {phrase_starts("storm warning", "captions_tok")} FROM docs
)
SELECT query_name, article_id, len(starts)::INT AS occurrences, starts[1]::INT AS first_pos
FROM found WHERE len(starts) > 0
"""

QUERY_PHRASE_SLOP = f"""
WITH placed AS {_TOKEN_POSITIONS}, choices AS (
    SELECT 'storm warning' AS phrase, doc, post_id, abs(b.pos - 1 - a.pos) AS cost
    FROM placed a JOIN placed b USING (doc, post_id) WHERE a.term = 'storm' AND b.term = 'warning'
    UNION ALL
    SELECT 'very very', doc, post_id, abs(b.pos - 1 - a.pos)
    FROM placed a JOIN placed b USING (doc, post_id)
    WHERE a.term = 'very' AND b.term = 'very' AND a.pos <> b.pos
    UNION ALL
    SELECT 'north harbor bridge', doc, post_id,
           greatest(a.pos, b.pos - 1, c.pos - 2) - least(a.pos, b.pos - 1, c.pos - 2)
    FROM placed a JOIN placed b USING (doc, post_id) JOIN placed c USING (doc, post_id)
    WHERE a.term = 'north' AND b.term = 'harbor' AND c.term = 'bridge'
)
SELECT phrase, post_id, min(cost) AS slop FROM choices WHERE cost <= 3 GROUP BY phrase, doc, post_id
"""

QUERY_MULTI_PHRASE = f"""
WITH placed AS {_TOKEN_POSITIONS}
SELECT 'alternatives' AS query_name, post_id, count(*)::INT AS occurrences
FROM placed a JOIN placed b USING (doc, post_id)
WHERE a.term IN ('storm', 'flood') AND b.term IN ('warning', 'alert') AND b.pos = a.pos + 1
GROUP BY doc, post_id
UNION ALL
SELECT 'gap', post_id, count(*)::INT FROM placed a JOIN placed b USING (doc, post_id)
WHERE a.term = 'north' AND b.term = 'bridge' AND b.pos = a.pos + 2 GROUP BY doc, post_id
"""

QUERY_SPAN_NEAR = f"""
WITH placed AS {_TOKEN_POSITIONS}, choices AS (
    SELECT 'ordered' AS query_name, doc, post_id, c.pos - a.pos - 2 AS gap, 2 AS slop
    FROM placed a JOIN placed b USING (doc, post_id) JOIN placed c USING (doc, post_id)
    WHERE a.term = 'north' AND b.term = 'harbor' AND c.term = 'bridge'
      AND a.pos < b.pos AND b.pos < c.pos
    UNION ALL
    SELECT 'unordered', doc, post_id, abs(a.pos - b.pos) - 1, 1
    FROM placed a JOIN placed b USING (doc, post_id) WHERE a.term = 'ferry' AND b.term = 'delayed'
    UNION ALL
    SELECT 'nested', doc, post_id, greatest(b.pos, c.pos) - least(a.pos, c.pos) - 2, 4
    FROM placed a JOIN placed b USING (doc, post_id) JOIN placed c USING (doc, post_id)
    WHERE a.term = 'storm' AND b.term = 'warning' AND c.term = 'coast' AND b.pos = a.pos + 1
)
SELECT query_name, post_id, min(gap) AS gap FROM choices
WHERE gap <= slop GROUP BY query_name, doc, post_id
"""

QUERY_SPAN_POSITION = f"""
WITH docs AS {POSTS}, found AS (
    SELECT 'first' AS query_name, post_id, [s FOR s IN {positions("storm")} IF s <= 2] AS starts
    FROM docs
    UNION ALL
    SELECT 'range', post_id, [s FOR s IN {phrase_starts("storm warning")} IF s >= 2 AND s + 1 <= 9]
    FROM docs
)
SELECT query_name, post_id, starts[1]::INT AS first_pos FROM found WHERE len(starts) > 0
"""

QUERY_SPAN_COMBINE = f"""
WITH placed AS {_TOKEN_POSITIONS}, stretches AS (
    SELECT doc, post_id, a.pos AS head, min(b.pos) AS tail
    FROM placed a JOIN placed b USING (doc, post_id)
    WHERE a.term = 'storm' AND b.term = 'warning' AND b.pos - a.pos BETWEEN 1 AND 4
    GROUP BY doc, post_id, a.pos
), inside AS (
    SELECT * FROM placed JOIN stretches USING (doc, post_id) WHERE pos BETWEEN head AND tail
), spans AS (
    SELECT 'or' AS query_name, doc, post_id, head FROM stretches
    UNION SELECT 'or', doc, post_id, pos FROM placed WHERE term = 'gale'
    UNION
    SELECT 'not', doc, post_id, pos FROM placed ANTI JOIN inside USING (doc, pos)
    WHERE term = 'storm'
    UNION SELECT 'containing', doc, post_id, head FROM inside WHERE term = 'surge'
    UNION SELECT 'within', doc, post_id, pos FROM inside WHERE term = 'flood'
)
SELECT query_name, post_id, count(*)::INT AS spans FROM spans GROUP BY query_name, doc, post_id
"""
