"""DuckDB reference SQL for :mod:`curbflow.streaming.cleaning`."""

from curbflow.sql_terms import (
    FEED_MESSAGES,
    try_cast_timestamp,
    try_cast_integer,
    number,
)


def _any_invalid(positions: list[int], parse_expr: str) -> str:
    is_invalid = f"lambda text: text <> '' AND {parse_expr} IS NULL"
    return f"len(list_filter(list_select(fields, {positions}), {is_invalid})) > 0"


STREAM_DEDUP_MESSAGES = f"""
SELECT DISTINCT topic, value_text FROM {FEED_MESSAGES} WHERE msg_value IS NOT NULL
"""

STREAM_DEAD_LETTERS = f"""
SELECT * FROM (
    SELECT topic, partition_id, msg_offset,
           CASE WHEN msg_value IS NULL THEN 'null_value'
                WHEN try(decode(msg_value)) IS NULL THEN 'bad_utf8'
                WHEN len(fields) < if(topic = 'green_tripdata', 20, 7) THEN 'too_few_fields'
                WHEN len(fields) > if(topic = 'green_tripdata', 20, 7) THEN 'too_many_fields'
                WHEN {_any_invalid([2, 3], try_cast_timestamp("text"))} THEN 'bad_time'
                WHEN topic = 'fhv_tripdata' THEN NULL
                WHEN {_any_invalid([8, 18, 19], try_cast_integer("text", "INTEGER"))}
                  OR {_any_invalid([9, 10, 11, 12, 13, 14, 16, 17], number("text", "FLOAT"))}
                THEN 'bad_number' END AS reason
    FROM {FEED_MESSAGES}
) WHERE reason IS NOT NULL
"""
