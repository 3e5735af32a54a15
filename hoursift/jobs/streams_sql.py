"""DuckDB reference queries for the ``streams`` jobs' output after all input is processed."""

from hoursift.jobs.bulk_search_sql import SAVED_SEARCH_HITS
from hoursift.jobs.sql_parts import LOGS, POSTS, HAS_VALID_DATE, hour

INDEX_JSON_STREAM = f"""
WITH parsed AS (
    SELECT line_id, if(json_valid(line), line, NULL)::JSON AS record
    FROM landing_lines WHERE ends_with(file_name, '.jsonl')
), fields AS (
    SELECT *, record ->> 'text' AS text, try_cast(record ->> 'timestamp' AS BIGINT) AS timestamp,
           record ->> 'date' AS date
    FROM parsed
), judged AS (
    SELECT *, (
        json_type(record) = 'OBJECT' AND len(json_keys(record)) = list_unique(json_keys(record))
        AND json_type(record, 'timestamp') IN ('BIGINT', 'UBIGINT') AND timestamp IS NOT NULL
        AND coalesce(json_type(record, 'text'), 'NULL') IN ('VARCHAR', 'NULL') AND {HAS_VALID_DATE}
    ) IS TRUE AS accepted
    FROM fields
)
SELECT line_id, accepted, text, timestamp, date FROM judged WHERE accepted
UNION ALL SELECT line_id, accepted, NULL, NULL, NULL FROM judged WHERE NOT accepted
"""

STREAM_SEARCH_ALERTS = f"SELECT DISTINCT search_id, post_id FROM ({SAVED_SEARCH_HITS})"

STREAM_HIT_COUNTS = f"""
SELECT {hour("timestamp")} * 3600000 AS window_start, service, count(*) AS hits,
       max(timestamp) AS last_timestamp
FROM {LOGS} WHERE list_has_any(tok, ['timeout', 'refused']) GROUP BY window_start, service
"""

STREAM_TERM_STATS = f"""
SELECT term, count(DISTINCT doc) AS doc_freq, count(*) AS total_freq,
       min(received_ms) AS first_received_ms
FROM (SELECT doc, received_ms, unnest(tok) AS term FROM {POSTS}) GROUP BY term
"""
