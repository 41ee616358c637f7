"""DuckDB reference query for :mod:`curbflow.streaming.archiving`."""

ARCHIVED_AND_RETAINED_BY_DAY = """
SELECT topic, arrived_at::DATE AS arrival_date, count(*) AS archived_messages,
       count(*) FILTER (is_kept) AS kept_messages,
       sum(if(is_kept, coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0), 0))::BIGINT
           AS kept_bytes,
       min(arrived_at) FILTER (is_kept) AS first_arrival, max(arrived_at) FILTER (is_kept) AS last_arrival
FROM (SELECT *, arrived_at >= TIMESTAMP '2019-01-16' AS is_kept FROM topic_message) GROUP BY 1, 2
"""
