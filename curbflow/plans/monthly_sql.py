"""DuckDB reference queries for :mod:`curbflow.plans.monthly`."""

from pyspark.sql.types import StructField

from curbflow.schemas import YELLOW_TRIP_SCHEMA
from curbflow.sql_terms import (
    try_cast_timestamp,
    build_select_list,
    headers,
    try_cast_integer,
    month,
    narrowest_type,
    number,
    well_formed_records,
    total,
    try_cast,
)

FILE_MONTH = r"regexp_extract(file_path, '(^|/)yellow_tripdata_(\d{4}-(0[1-9]|1[0-2]))\.csv\.gz$', 2)"


def _parse_field_by_name(_position: int, field: StructField) -> str:
    raw_value = f"nullif(fields[list_position(lowered, '{field.name}')], '')"
    return try_cast(raw_value, field.dataType, lenient=True)


FILE_ROWS = f"""(
    SELECT file_path, {FILE_MONTH} AS source_month, {build_select_list(YELLOW_TRIP_SCHEMA, _parse_field_by_name)}
    FROM {well_formed_records("yellow_csv")} JOIN {headers("yellow_csv")} USING (file_path)
)"""


def trips_after_load(months: str) -> str:
    """Build a query for the yellow trips after overwriting the given months from their source files."""
    return f"""
        SELECT * FROM yellow_trip
        WHERE source_month NOT IN (SELECT {FILE_MONTH} FROM yellow_csv WHERE {FILE_MONTH} IN {months})
        UNION ALL
        SELECT * EXCLUDE (file_path) FROM {FILE_ROWS} WHERE source_month IN {months}
    """


MONTHLY_LOAD = trips_after_load("('2019-01', '2019-04')")

MONTHLY_BACKFILL = f"""
SELECT * FROM yellow_trip
UNION ALL
SELECT * EXCLUDE (file_path) FROM {FILE_ROWS}
WHERE source_month BETWEEN '2019-01' AND '2019-08'
  AND source_month NOT IN (SELECT source_month FROM yellow_trip)
"""

MONTH_LOAD_PLAN = f"""
WITH due AS (
    SELECT {month("first_day")} AS source_month,
           first_day + INTERVAL '1 month 1 day 6 hours' AS due_at,
           strftime(first_day, 'yellow_tripdata_%Y-%m.csv.gz') AS file_name,
           strftime(first_day, 'yellow_taxi_%Y_%m') AS table_name
    FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2019-09-01', INTERVAL 1 MONTH) months (first_day)
),
counted AS (
    SELECT *,
           (SELECT count(DISTINCT file_path) FROM yellow_csv
            WHERE string_split(file_path, '/')[-1] = due.file_name) AS file_count,
           (SELECT count(*) FROM yellow_trip
            WHERE yellow_trip.source_month = due.source_month) AS stored_rows
    FROM due
)
SELECT *, if(stored_rows > 0, 'loaded', if(file_count > 0, 'ready', 'no_file')) AS status FROM counted
"""

MONTH_RELOAD_PREVIEW = f"""
WITH filed AS (SELECT * EXCLUDE (file_path) FROM {FILE_ROWS}),
changes AS (
    SELECT source_month, 'kept' AS change FROM (FROM yellow_trip INTERSECT ALL FROM filed)
    UNION ALL
    SELECT source_month, 'removed' FROM (FROM yellow_trip EXCEPT ALL FROM filed)
    UNION ALL
    SELECT source_month, 'added' FROM (FROM filed EXCEPT ALL FROM yellow_trip)
)
SELECT source_month, count(*) FILTER (change = 'kept') AS kept_rows,
       count(*) FILTER (change = 'removed') AS removed_rows,
       count(*) FILTER (change = 'added') AS added_rows
FROM (SELECT DISTINCT {FILE_MONTH} AS source_month FROM yellow_csv)
LEFT JOIN changes USING (source_month)
WHERE source_month <> '' GROUP BY 1
"""

TABLE_APPEND = f"""
SELECT source_month, pulocationid, count(*) AS trips,
       {total("fare_amount")} AS total_fare, {total("tip_amount")} AS total_tip
FROM (
    SELECT * FROM yellow_trip
    UNION ALL
    SELECT * EXCLUDE (file_path) FROM {FILE_ROWS} WHERE source_month IN ('2019-01', '2019-09')
)
GROUP BY 1, 2
"""

YELLOW_TABLE_REBUILD = f"""
WITH files AS (SELECT * FROM {headers("yellow_csv")} WHERE {FILE_MONTH} = '2019-01'),
loaded AS (SELECT * FROM {well_formed_records("yellow_csv")} JOIN files USING (file_path)),
cells AS (
    SELECT column_name, byte_pos, nullif(fields[list_position(lowered, column_name)], '') AS text
    FROM (SELECT DISTINCT unnest(lowered) AS column_name FROM files) LEFT JOIN loaded ON true
)
SELECT column_name, {narrowest_type("text")} AS column_type,
       count(byte_pos) AS stored_rows, count(text) AS filled_rows,
       CASE column_type WHEN 'bigint' THEN count(DISTINCT {try_cast_integer("text")})
                        WHEN 'double' THEN count(DISTINCT {number("text")})
                        WHEN 'timestamp' THEN count(DISTINCT {try_cast_timestamp("text")})
                        ELSE count(DISTINCT text) END AS distinct_values
FROM cells GROUP BY column_name
"""

JDBC_LOAD = f"""
SELECT * EXCLUDE (file_path, source_month) FROM {FILE_ROWS} WHERE source_month = '2019-01'
"""
