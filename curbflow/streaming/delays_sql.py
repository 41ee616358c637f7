"""DuckDB reference SQL for :mod:`curbflow.streaming.delays`."""

from curbflow.sql_terms import FEED_MESSAGES, diff_seconds

FEED_DELAYS = f"""
SELECT topic, arrived_at::DATE AS arrival_date, count(*) AS rides,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(99 * count(*) + 99) // 100] AS p99_seconds,
       max(seconds) AS longest_seconds
FROM (SELECT *, {diff_seconds("dropoff_time", "arrived_at")} AS seconds FROM {FEED_MESSAGES})
WHERE seconds IS NOT NULL GROUP BY 1, 2
"""
