"""DuckDB reference queries for :mod:`curbflow.streaming.windows`."""

from curbflow.sql_terms import FEED_MESSAGES, try_cast_timestamp, number, total

STREAM_HOURLY_PICKUPS = f"""
SELECT date_trunc('hour', pickup_time) AS hour_start, pulocationid, count(*) AS rides,
       count(*) FILTER (arrived_at > date_trunc('hour', pickup_time) + INTERVAL 2 HOUR) AS late_rides
FROM {FEED_MESSAGES} WHERE pickup_time IS NOT NULL GROUP BY 1, 2
"""

STREAM_SLIDING_REVENUE = f"""
WITH rides AS (
    SELECT fields[1] AS vendorid, {try_cast_timestamp("fields[3]")} AS dropoff,
           {number("fields[17]", "FLOAT")} AS paid, unnest([0, 1, 2, 3]) AS quarters_back
    FROM {FEED_MESSAGES} WHERE topic = 'green_tripdata'
)
SELECT date_trunc('hour', dropoff) + to_minutes(15 * (minute(dropoff) // 15 - quarters_back))
           AS window_start,
       vendorid, count(*) AS rides, {total("paid")} AS revenue
FROM rides WHERE dropoff IS NOT NULL GROUP BY 1, 2
"""
