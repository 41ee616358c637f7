"""DuckDB reference SQL for :mod:`curbflow.streaming.publishing`."""

from pyspark.sql.types import StructField

from curbflow.schemas import FHV_TRIP_SCHEMA, TIMESTAMP_NTZ
from curbflow.sql_terms import format_timestamp, join_sql, records


def _written(field: StructField) -> str:
    if field.dataType == TIMESTAMP_NTZ:
        return f"coalesce({format_timestamp(field.name)}, '')"
    return rf"""
        CASE WHEN {field.name} IS NULL THEN ''
             WHEN regexp_full_match({field.name}, '[^,"\r\n]+') THEN {field.name}
             ELSE '"' || replace({field.name}, '"', '""') || '"' END
    """


TOPIC_RECORDS = f"""(
    SELECT *, fields[1] AS key_text, array_to_string(fields, ', ') AS value_text
    FROM (
        SELECT 'green_tripdata' AS topic, * FROM {records("green_csv")}
        UNION ALL
        SELECT 'fhv_tripdata', * FROM {records("fhv_csv")}
    )
)"""

TOPIC_PUBLISH = (
    f"SELECT topic, key_text, value_text FROM {TOPIC_RECORDS} WHERE fields IS NOT NULL"
)

HEAD_PER_SOURCE = f"""
SELECT topic, file_path, byte_pos, key_text, value_text FROM {TOPIC_RECORDS}
QUALIFY row_number() OVER (PARTITION BY topic, file_path ORDER BY byte_pos) <= 5 AND fields IS NOT NULL
"""

QUOTED_MESSAGE_ROUND_TRIP = f"""
SELECT concat_ws(', ', {join_sql(map(_written, FHV_TRIP_SCHEMA))}) AS value_text,
       * REPLACE (date_trunc('second', pickup_datetime) AS pickup_datetime,
                  date_trunc('second', dropoff_datetime) AS dropoff_datetime)
FROM fhv_trip
"""
