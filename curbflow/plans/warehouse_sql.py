"""DuckDB SQL equivalents of the jobs in :mod:`curbflow.plans.warehouse`."""

from pyspark.sql.types import StructType

from curbflow.plans import questions_sql
from curbflow.schemas import GREEN_TRIP_SCHEMA, ZONE_SCHEMA
from curbflow.sql_terms import (
    format_timestamp,
    build_select_list,
    decimal_amount,
    join_sql,
    records,
    try_cast,
)


def _validated_records(table: str, schema: StructType) -> str:
    cast_failures = (
        f"(strict[{n}] IS NOT NULL AND {try_cast(f'strict[{n}]', field.dataType)} IS NULL)"
        for n, field in enumerate(schema, start=1)
    )
    return f"""(
        SELECT file_path, byte_pos,
               {build_select_list(schema, lambda n, field: try_cast(f"strict[{n}]", field.dataType))},
               CASE WHEN strict IS NULL THEN 'malformed'
                    WHEN len(strict) <> {len(schema)} THEN 'field_count'
                    WHEN {join_sql(cast_failures, " OR ")} THEN 'invalid_value' END AS fault
        FROM {records(table)}
    )"""


ZONE_RECORDS = _validated_records("zone_csv", ZONE_SCHEMA)
TRIP_RECORDS = _validated_records("green_csv", GREEN_TRIP_SCHEMA)
TRIP_COLUMNS = join_sql(GREEN_TRIP_SCHEMA.names)

HAS_UNKNOWN_ZONE = """(
    pu_location_id IS NOT NULL AND pu_location_id NOT IN (SELECT location_id FROM taxi_zone)
    OR do_location_id IS NOT NULL AND do_location_id NOT IN (SELECT location_id FROM taxi_zone)
)"""

# The recursive CTE processes files in path order, accumulating the IDs and paths loaded so far.
ZONE_LOAD = f"""
WITH RECURSIVE zone_records AS {ZONE_RECORDS},
sound_files AS (
    SELECT file_path, list(location_id) AS ids, row_number() OVER (ORDER BY file_path) AS turn
    FROM zone_records GROUP BY file_path
    HAVING count(fault) = 0 AND count(DISTINCT location_id) = count(*)
),
progress (turn, ids, paths) AS (
    SELECT 0::BIGINT, []::INTEGER[], []::VARCHAR[]
    UNION ALL
    SELECT next.turn,
           if(list_has_any(done.ids, next.ids), done.ids, done.ids || next.ids),
           if(list_has_any(done.ids, next.ids), done.paths, done.paths || [next.file_path])
    FROM progress done JOIN sound_files next ON next.turn = done.turn + 1
)
SELECT {join_sql(ZONE_SCHEMA.names)} FROM zone_records
WHERE file_path IN (SELECT unnest(paths) FROM progress)
"""

ZONE_UPSERT = f"""
WITH incoming AS (
    SELECT * FROM {ZONE_RECORDS} WHERE fault IS NULL AND location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY file_path DESC, byte_pos DESC) = 1
)
SELECT location_id, borough, zone, service_zone, 'unchanged' AS outcome
FROM taxi_zone ANTI JOIN incoming USING (location_id)
UNION ALL
SELECT location_id, incoming.borough, incoming.zone, incoming.service_zone,
       CASE WHEN kept.location_id IS NULL THEN 'inserted'
            WHEN incoming.borough IS DISTINCT FROM kept.borough
              OR incoming.zone IS DISTINCT FROM kept.zone
              OR incoming.service_zone IS DISTINCT FROM kept.service_zone THEN 'updated'
            ELSE 'unchanged' END
FROM incoming LEFT JOIN taxi_zone kept USING (location_id)
"""

WAREHOUSE_LOAD = f"""
WITH taxi_zone AS ({ZONE_LOAD}), trip_records AS {TRIP_RECORDS}
SELECT {TRIP_COLUMNS} FROM trip_records
WHERE file_path NOT IN (
    SELECT file_path FROM trip_records WHERE fault IS NOT NULL OR {HAS_UNKNOWN_ZONE}
)
"""

WAREHOUSE_FILES_TO_ANSWERS = f"""
WITH trip AS ({WAREHOUSE_LOAD}), taxi_zone AS ({ZONE_LOAD})
SELECT 'trips_on_day' AS question, NULL::VARCHAR AS label, trips::DOUBLE AS amount
FROM ({questions_sql.TRIPS_ON_DAY})
UNION ALL
SELECT 'top_pickup_times_by_distance', {format_timestamp("pickup_datetime")}, total_trip_distance
FROM ({questions_sql.TOP_PICKUP_TIMES_BY_DISTANCE})
UNION ALL
SELECT 'trips_by_passenger_count', passenger_count::VARCHAR, trips
FROM ({questions_sql.TRIPS_BY_PASSENGER_COUNT})
UNION ALL
SELECT 'top_dropoff_zones_by_tip', zone, total_tip FROM ({questions_sql.TOP_DROPOFF_ZONES_BY_TIP})
"""

CSV_LOAD_TYPED = f"""
SELECT {TRIP_COLUMNS} FROM {TRIP_RECORDS} QUALIFY count(fault) OVER (PARTITION BY file_path) = 0
"""

LOAD_WITH_QUARANTINE = f"""
WITH outcomes AS (
    SELECT *, coalesce(fault, if({HAS_UNKNOWN_ZONE}, 'unknown_zone', 'loaded')) AS outcome
    FROM {TRIP_RECORDS}
)
SELECT file_path,
       count(*) FILTER (outcome = 'loaded') AS loaded_rows,
       count(*) FILTER (outcome = 'malformed') AS malformed_rows,
       count(*) FILTER (outcome = 'field_count') AS field_count_rows,
       count(*) FILTER (outcome = 'invalid_value') AS invalid_value_rows,
       count(*) FILTER (outcome = 'unknown_zone') AS unknown_zone_rows,
       (sum({decimal_amount("total_amount")}) FILTER (outcome = 'loaded'))::DOUBLE AS loaded_amount
FROM (SELECT DISTINCT file_path FROM green_csv) LEFT JOIN outcomes USING (file_path)
GROUP BY file_path
"""
