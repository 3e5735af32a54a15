"""DuckDB reference queries for the ``upkeep`` jobs."""

from hoursift.jobs.sql_parts import (
    DATED_LOGS,
    DATED_POSTS,
    to_epoch_ms,
    label,
    phrase_starts,
)

# Shard assignment is unspecified, so shard reports are validated against these hourly aggregates.
HOUR_CONTENTS = f"""
SELECT date, count(*) AS docs, count(DISTINCT post_id) AS distinct_posts,
       count(*) FILTER (len(tok) = 0) AS empty_docs, sum(len(tok))::BIGINT AS tokens,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp
FROM {DATED_POSTS} GROUP BY date
"""

INDEX_WINDOW_REPLACE = f"""
SELECT post_id, timestamp, date, received_ms FROM {DATED_POSTS}
WHERE received_ms < {to_epoch_ms("2024-03-10 14:30")}
   OR date BETWEEN '2024-03-10-12' AND '2024-03-10-14'
"""

INDEX_UPSERT_EDITS = f"""
SELECT DISTINCT ON (post_id) post_id, text, timestamp, date, received_ms FROM {DATED_POSTS}
ORDER BY received_ms DESC, timestamp DESC, date DESC, text DESC NULLS LAST
"""

INDEX_ERASE_MATCHES = f"""
SELECT date, count(*) FILTER (hit) AS erased, count(*) FILTER (NOT hit) AS kept
FROM (SELECT date, len({phrase_starts("payload rejected")}) > 0 AS hit FROM {DATED_LOGS})
GROUP BY date
"""

INDEX_REBUILD = f"""
SELECT true_hour AS date, count(*) AS docs, count(*) FILTER (supplied <> true_hour) AS moved_in
FROM (SELECT date AS supplied, {label("timestamp")} AS true_hour FROM {DATED_POSTS})
WHERE true_hour IS NOT NULL GROUP BY true_hour
"""

INDEX_EXPIRE_HOURS = f"""
SELECT date, count(*) AS docs,
       CASE WHEN date <= '2024-03-09-13' THEN 1
            WHEN date <= '2024-03-10-14' THEN 2 END AS expired_by,
       count(*) FILTER (date > '2024-03-10-14') AS docs_left
FROM {DATED_POSTS} GROUP BY date
"""
