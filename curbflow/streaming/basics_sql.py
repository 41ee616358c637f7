"""DuckDB reference queries for :mod:`curbflow.streaming.basics`."""

from curbflow.sql_terms import FEED_MESSAGES, MESSAGES, format_timestamp, utf8_text
from curbflow.streaming.feeds_sql import GREEN_FIELDS
from curbflow.streaming.publishing_sql import TOPIC_PUBLISH

ENCODE_RECORD = f"""
SELECT dispatching_base_num AS key_text,
       concat(dispatching_base_num, ', ', {format_timestamp("pickup_datetime")}, ', ',
              {format_timestamp("dropoff_datetime")}, ', ', pulocationid, ', ', dolocationid, ', ',
              sr_flag, ', ', affiliated_base_number) AS value_text
FROM fhv_trip
"""

DECODE_UTF8 = f"""
SELECT topic, partition_id, msg_offset, value_text, encode(value_text) = msg_value AS is_utf8
FROM {MESSAGES}
"""

SPLIT_FIELDS = f"SELECT topic, partition_id, msg_offset, fields FROM {MESSAGES}"

CAST_FIELDS = f"""
SELECT topic, partition_id, msg_offset, passenger_count, trip_distance, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type, trip_type
FROM (SELECT *, {GREEN_FIELDS} FROM {MESSAGES} WHERE topic = 'green_tripdata')
"""

TOPIC_ROUTE = (
    f"SELECT topic, key_text, count(*) AS messages FROM ({TOPIC_PUBLISH}) GROUP BY 1, 2"
)

TOPIC_READ = f"""
SELECT topic, partition_id, msg_offset, arrived_at, {utf8_text("msg_key")} AS key_text, value_text
FROM {MESSAGES} WHERE topic = 'green_tripdata'
"""

STREAM_PARSE = f"""
SELECT topic, partition_id, msg_offset, arrived_at, pickup_time, dropoff_time, pulocationid, dolocationid
FROM {FEED_MESSAGES}
"""

STREAM_SINK_CONSOLE = (
    f"SELECT topic, count(*) AS messages FROM {FEED_MESSAGES} GROUP BY 1"
)

STREAM_SINK_TOPIC = f"""
SELECT 'fhv_tripdata_regular' AS topic, fields[1] AS key_text,
       array_to_string(list_transform(range(1, 8), lambda n: coalesce(fields[n], '')), ', ')
           AS value_text
FROM {MESSAGES} WHERE topic = 'fhv_tripdata'
"""

STREAM_RUNNING_COUNT = (
    f"SELECT pulocationid, count(*) AS count FROM {FEED_MESSAGES} GROUP BY 1"
)
