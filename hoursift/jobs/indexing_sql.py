"""DuckDB reference queries for the ``indexing`` jobs."""

from hoursift.jobs.sql_parts import (
    HOUR_START_MS,
    DATED_LOGS,
    DATED_POSTS,
    HAS_VALID_DATE,
    to_epoch_ms,
    label,
)

INDEX_BUILD = f"""
SELECT post_id, text, timestamp, date, len(tok)::INT AS token_count FROM {DATED_POSTS}
"""

INDEX_APPEND = f"""
SELECT post_id, text, timestamp, date,
       if(received_ms < {to_epoch_ms("2024-03-10 14:30")}, 1, 2) AS delivery
FROM {DATED_POSTS}
"""

INDEX_WINDOW_JOB = f"""
SELECT post_id, text, timestamp, date FROM {DATED_POSTS}
WHERE timestamp >= {to_epoch_ms("2024-03-10 13:00")} AND timestamp < {to_epoch_ms("2024-03-10 15:00")}
"""

_HOURLY_WINDOWS = f"""(
    SELECT calc_start, calc_start + 3600000 AS calc_end, count(post_id) AS docs
    FROM range({to_epoch_ms("2024-03-09")}, {to_epoch_ms("2024-03-12")}, 3600000) hours(calc_start)
    LEFT JOIN {DATED_POSTS} ON timestamp >= calc_start AND timestamp < calc_start + 3600000
    GROUP BY calc_start
)"""

INDEX_HOURLY_SCHEDULE = f"""
SELECT calc_start, calc_end, if(calc_end <= {to_epoch_ms("2024-03-10 14:30")}, 1, 2) AS invocation, docs
FROM {_HOURLY_WINDOWS}
"""

INDEX_BACKFILL = f"""
SELECT {label("calc_start")} AS hour_label, calc_start, docs FROM {_HOURLY_WINDOWS} w
WHERE NOT EXISTS (
    SELECT 1 FROM index_runs r
    WHERE r.status = 'succeeded' AND r.calc_start <= w.calc_start AND r.calc_end >= w.calc_end
)
"""

INDEX_LATE_RECORDS = f"""
SELECT post_id, timestamp, date, received_ms, max(started_ms) AS last_run_ms
FROM {DATED_POSTS} JOIN index_runs ON calc_start <= timestamp AND timestamp < calc_end
WHERE status = 'succeeded'
GROUP BY doc, post_id, timestamp, date, received_ms
HAVING NOT bool_or(received_ms <= started_ms)
"""

_CSV_FIELD = r'(?:"((?:[^"]|"")*)"|([^",\r\n]*))'
_CSV_RECORD = f"^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}$"

INDEX_CSV_FILES = f"""
WITH split AS (
    SELECT line_id, line, regexp_extract(line, '{_CSV_RECORD}', ['a', 'b', 'c', 'd', 'e', 'f']) AS m
    FROM landing_lines WHERE ends_with(file_name, '.csv')
), fields AS (
    SELECT line_id, line, replace(m.a, '""', '"') || m.b AS text,
           m.c || m.d AS ms, m.e || m.f AS date
    FROM split
), judged AS (
    SELECT *, CASE
        WHEN line = 'text,timestamp,date' THEN 'header'
        WHEN line IS NULL OR NOT regexp_matches(line, '{_CSV_RECORD}') THEN 'malformed'
        WHEN NOT regexp_full_match(ms, '-?[0-9]{{1,18}}') THEN 'bad_timestamp'
        WHEN NOT {HAS_VALID_DATE} THEN 'bad_date'
        ELSE 'indexed'
    END AS status
    FROM fields
)
SELECT line_id, status, text, try_cast(ms AS BIGINT) AS timestamp, date
FROM judged WHERE status = 'indexed'
UNION ALL SELECT line_id, status, NULL, NULL, NULL FROM judged WHERE status <> 'indexed'
"""

INDEX_ANY_RECORD = f"""
SELECT log_id, date, service, message, bytes_out, origin.host AS host,
       [a.value FOR a IN attrs] AS attr_values, hex(payload) AS payload_hex
FROM {DATED_LOGS}
WHERE level IN ('ERROR', 'WARN') AND status >= 400 AND NOT list_contains(tok, 'route')
"""

LIST_PARTITIONS = f"""
SELECT DISTINCT date, 'date=' || date AS folder, {HOUR_START_MS} AS start_ms
FROM posts WHERE {HAS_VALID_DATE} AND date BETWEEN '2024-03-09-18' AND '2024-03-10-18'
"""

SEARCH_PARTITION = f"""
SELECT post_id, text, timestamp, {label("timestamp")} AS hour_label FROM {DATED_POSTS}
WHERE date = '2024-03-10-14' AND list_contains(tok, 'storm')
"""

SEARCH_TIMELINE = f"""
SELECT post_id, text, timestamp, date, {label("timestamp")} AS hour_label FROM {DATED_POSTS}
WHERE date BETWEEN '2024-03-10-06' AND '2024-03-11-17' AND list_contains(tok, 'ferry')
"""

SEARCH_RARE_TERMS = f"""
SELECT log_id, date, message,
       list_sort(list_intersect(tok, ['e1037', 'e1148', 'e2480'])) AS matched_terms
FROM {DATED_LOGS} WHERE len(matched_terms) > 0
"""

INDEX_ADD_FIELDS = f"""
WITH stored AS (
    SELECT post_id, date, CASE WHEN later THEN lang END AS lang,
           CASE WHEN later THEN tags END AS tags
    FROM (SELECT *, received_ms >= {to_epoch_ms("2024-03-10 14:30")} AS later FROM {DATED_POSTS})
    WHERE list_contains(tok, 'storm')
)
SELECT 'required' AS query_name, * FROM stored WHERE lang = 'en'
UNION ALL
SELECT 'forbidden', * FROM stored WHERE NOT coalesce(list_contains(tags, 'Storm Watch'), false)
"""
