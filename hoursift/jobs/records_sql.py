"""DuckDB reference queries for the ``records`` jobs."""

from hoursift.jobs.sql_parts import (
    ARTICLES,
    HOUR_START_MS,
    DATED_LOGS,
    POSTS,
    to_epoch_ms,
    label,
    tokens,
)

SOURCE_WINDOW = f"""
SELECT log_id, message, timestamp, date FROM log_records
WHERE timestamp >= {to_epoch_ms("2024-03-10 02:00")} AND timestamp < {to_epoch_ms("2024-03-10 14:00")}
"""

LOAD_PARTITIONS = f"""
SELECT log_id, message, timestamp, date FROM {DATED_LOGS}
WHERE date > '2024-03-10-06' AND date <= '2024-03-10-17'
"""

HOUR_BUCKET = f"""
SELECT post_id, timestamp, date, {label("timestamp")} AS hour_label,
       coalesce(date = hour_label, false) AS agrees
FROM posts
"""

PARSE_HOUR_BUCKET = f"""
SELECT date, {HOUR_START_MS} AS start_ms, count(*) AS row_count
FROM posts WHERE date IS NOT NULL GROUP BY date
"""

ANALYZE_TEXT = f"""
SELECT post_id, unnest(range(len(tok)))::INT AS pos, unnest(tok) AS token FROM {POSTS}
"""

TO_DOCUMENT = f"""
WITH docs AS {ARTICLES}
SELECT article_id, 'title' AS field, title AS stored_value, title_tok AS tokens
FROM docs WHERE title IS NOT NULL
UNION ALL SELECT article_id, 'body', NULL, tok FROM docs WHERE body IS NOT NULL
UNION ALL SELECT article_id, 'captions', NULL, captions_tok FROM docs WHERE list_count(captions) > 0
UNION ALL SELECT article_id, 'section', section, [section] FROM docs WHERE section IS NOT NULL
UNION ALL
SELECT article_id, 'timestamp', timestamp::VARCHAR, {tokens("timestamp::VARCHAR")} FROM docs
"""

FROM_DOCUMENT = f"""
WITH named AS (
    SELECT document_id,
           [f.value FOR f IN fields IF f.name = 'text' AND f.value IS NOT NULL][1] AS text,
           [f.value FOR f IN fields IF f.name = 'timestamp' AND f.value IS NOT NULL][1] AS written,
           [f.value FOR f IN fields IF f.name = 'tag' AND f.value IS NOT NULL] AS tags
    FROM stored_documents
), parsed AS (
    SELECT *, if(regexp_full_match(written, '[+-]?[0-9]+'), try_cast(written AS BIGINT), NULL) AS ms
    FROM named
)
SELECT document_id, text, ms AS timestamp, {label("ms")} AS date, coalesce(tags, []) AS tags
FROM parsed
"""
