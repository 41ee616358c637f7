"""DuckDB reference queries for :mod:`curbflow.plans.basics`."""

from curbflow.plans.monthly_sql import FILE_ROWS
from curbflow.sql_terms import month, total

ALL_FHV_TRIPS = "SELECT * FROM fhv_trip"

ALL_YELLOW_TRIPS = "SELECT * FROM yellow_trip"

PROJECT_COLUMNS = """
SELECT lpep_pickup_datetime AS pickup_datetime, pu_location_id, do_location_id FROM trip
"""

FILTER_DAY_OF_YEAR = """
SELECT * FROM trip
WHERE strftime(lpep_pickup_datetime, '%m-%d') = '01-15'
  AND strftime(lpep_dropoff_datetime, '%m-%d') = '01-15'
"""

FILTER_TIME_RANGE = (
    "SELECT * FROM trip WHERE lpep_pickup_datetime::DATE = DATE '2019-01-01'"
)

FILTER_ZONE_NAME = """
SELECT * FROM trip WHERE pu_location_id IN (SELECT location_id FROM taxi_zone WHERE zone = 'Astoria')
"""

DERIVED_TABLE = (
    f"SELECT vendor_id, count(*) AS trips FROM ({FILTER_TIME_RANGE}) GROUP BY 1"
)

JOIN_PICKUP_ZONE = """
SELECT lpep_pickup_datetime, pu_location_id, borough AS pu_borough, zone AS pu_zone
FROM trip JOIN taxi_zone ON location_id = pu_location_id
"""

COUNT_ROWS = "SELECT count(*) AS trips FROM trip"

COUNT_BY_KEY = "SELECT passenger_count, count(*) AS trips FROM trip GROUP BY 1"

SUM_BY_KEY = f"""
SELECT do_location_id, {total("trip_distance")} AS total_distance, {total("tip_amount")} AS total_tip
FROM trip GROUP BY 1
"""

TOP_K = f"{SUM_BY_KEY} ORDER BY total_tip DESC NULLS FIRST, do_location_id NULLS LAST LIMIT 5"

DAY_OF_YEAR = """
SELECT dayofyear(lpep_pickup_datetime)::INTEGER AS day_of_year, count(*) AS trips FROM trip GROUP BY 1
"""

MONTH_LABEL = f"""
SELECT {month("tpep_pickup_datetime")} AS pickup_month,
       strftime(tpep_pickup_datetime, 'yellow_tripdata_%Y-%m.csv.gz') AS file_name,
       strftime(tpep_pickup_datetime, 'yellow_taxi_%Y_%m') AS table_name, count(*) AS trips
FROM yellow_trip WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""

PARSE_TIMESTAMPS = (
    f"SELECT tpep_pickup_datetime, tpep_dropoff_datetime FROM {FILE_ROWS}"
)
