"""DuckDB reference SQL for :mod:`curbflow.streaming.contested`."""

from curbflow.sql_terms import FEED_MESSAGES, try_cast_integer

STREAM_CONTESTED_RIDES = f"""
WITH pickups AS (
    SELECT topic, partition_id, msg_offset,
           {try_cast_integer("pulocationid", lenient=True)} AS pu_location_id, pickup_time AS pickup_datetime
    FROM {FEED_MESSAGES}
)
SELECT * EXCLUDE (topic) FROM pickups green
WHERE topic = 'green_tripdata' AND EXISTS (
    FROM pickups rival
    WHERE rival.topic = 'fhv_tripdata' AND rival.pu_location_id = green.pu_location_id
      AND abs(epoch(rival.pickup_datetime) - epoch(green.pickup_datetime)) <= 300
)
"""
