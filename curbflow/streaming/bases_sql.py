"""DuckDB reference queries for :mod:`curbflow.streaming.bases`, with exact counts in place of estimates."""

from curbflow.sql_terms import FEED_MESSAGES, base

BASE_RIDES = f"""(
    SELECT *, {base("fields[1]")} AS base FROM {FEED_MESSAGES}
    WHERE topic = 'fhv_tripdata' AND base IS NOT NULL AND pickup_time IS NOT NULL
)"""

STREAM_BASE_STATUS_UPSERT = f"""
SELECT base, count(*) OVER (PARTITION BY base) AS rides, pickup_time AS last_pickup,
       pulocationid AS last_pulocationid
FROM {BASE_RIDES}
QUALIFY row_number() OVER (
    PARTITION BY base ORDER BY pickup_time DESC, partition_id DESC, msg_offset DESC
) = 1
"""

EXACT_ACTIVE_BASES = f"""
SELECT pickup_time::DATE AS pickup_date, count(*) AS rides, count(DISTINCT base) AS active_bases
FROM {BASE_RIDES} GROUP BY 1
"""

STREAM_BASE_SESSIONS = f"""
WITH marked AS (
    SELECT base, pickup_time,
           pickup_time > lag(pickup_time) OVER in_order + INTERVAL 30 MINUTE AS opens_session
    FROM {BASE_RIDES} WINDOW in_order AS (PARTITION BY base ORDER BY pickup_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens_session) OVER (PARTITION BY base ORDER BY pickup_time) AS session
    FROM marked
)
SELECT base, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup, count(*) AS rides
FROM numbered GROUP BY base, session
"""
