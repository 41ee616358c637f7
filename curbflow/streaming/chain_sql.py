"""DuckDB reference SQL for :mod:`curbflow.streaming.chain`."""

from curbflow.sql_terms import FEED_MESSAGES

DISTINCT_RIDES_BY_PICKUP = f"""
SELECT coalesce(pulocationid, '') AS pulocationid, count(*) AS rides, count(*) AS message_ids
FROM (SELECT DISTINCT topic, value_text, pulocationid FROM {FEED_MESSAGES} WHERE msg_value IS NOT NULL)
GROUP BY 1
"""
