"""DuckDB reference SQL for :mod:`curbflow.streaming.feeds`."""

from pyspark.sql.types import StructField

from curbflow.schemas import FHV_MESSAGE_SCHEMA, GREEN_MESSAGE_SCHEMA
from curbflow.sql_terms import FEED_MESSAGES, MESSAGES, build_select_list, try_cast


def _field(position: int, field: StructField) -> str:
    return try_cast(f"fields[{position}]", field.dataType, lenient=True)


GREEN_FIELDS = build_select_list(GREEN_MESSAGE_SCHEMA, _field)
FHV_FIELDS = build_select_list(FHV_MESSAGE_SCHEMA, _field)

TOPIC_TAIL = f"""
SELECT topic, partition_id, msg_offset, try(decode(msg_value)) AS value_text,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN try(decode(msg_value)) IS NULL THEN 'bad_utf8' ELSE 'ok' END AS status
FROM {FEED_MESSAGES}
"""

STREAM_PARSE_GREEN = (
    f"SELECT {GREEN_FIELDS} FROM {MESSAGES} WHERE topic = 'green_tripdata'"
)

STREAM_PARSE_FHV = f"SELECT {FHV_FIELDS} FROM {MESSAGES} WHERE topic = 'fhv_tripdata'"
