"""DuckDB reference queries for :mod:`curbflow.streaming.rides`."""

from curbflow.sql_terms import FEED_MESSAGES, try_cast_integer
from curbflow.streaming.publishing_sql import TOPIC_PUBLISH

UNION_RIDES = f"""
SELECT 'rides' AS topic, concat(pulocationid, ', ', dolocationid) AS value_text FROM {FEED_MESSAGES}
"""

PICKUP_POPULARITY = f"""
SELECT coalesce(pulocationid, '') AS pulocationid, count(*) AS count FROM {FEED_MESSAGES} GROUP BY 1
"""

FILES_TO_PICKUP_POPULARITY = f"""
SELECT coalesce(string_split(value_text, ', ')[if(topic = 'green_tripdata', 6, 4)], '')
           AS pulocationid,
       count(*) AS count
FROM ({TOPIC_PUBLISH}) GROUP BY 1
"""

STREAM_FAN_OUT = f"""
SELECT 'display' AS sink, pulocationid, dolocationid, count(*) AS deliveries
FROM {FEED_MESSAGES} GROUP BY 2, 3
UNION ALL
SELECT 'rides', coalesce(pulocationid, ''), coalesce(dolocationid, ''), count(*)
FROM {FEED_MESSAGES} GROUP BY 2, 3
"""

STREAM_TOP_PICKUP_ZONES = f"""
SELECT zone, count(*) AS rides, count(*) FILTER (topic = 'green_tripdata') AS green_rides,
       count(*) FILTER (topic = 'fhv_tripdata') AS fhv_rides
FROM {FEED_MESSAGES} JOIN taxi_zone ON location_id = {try_cast_integer("pulocationid", lenient=True)}
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 5
"""
