"""DuckDB reference queries for :mod:`curbflow.plans.fleets`."""

from curbflow.sql_terms import decimal_amount, try_cast_integer, month

FLEET_TRIPS_UNIFIED = f"""
SELECT 'green' AS fleet, {month("lpep_pickup_datetime")} AS pickup_month,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       pu_location_id, do_location_id,
       {decimal_amount("trip_distance")}::DOUBLE AS trip_distance, {decimal_amount("total_amount")}::DOUBLE AS total_amount
FROM trip
UNION ALL
SELECT 'yellow', {month("tpep_pickup_datetime")}, tpep_pickup_datetime, tpep_dropoff_datetime,
       pulocationid, dolocationid, {decimal_amount("trip_distance")}, {decimal_amount("total_amount")}
FROM yellow_trip
UNION ALL
SELECT 'fhv', {month("pickup_datetime")}, pickup_datetime, dropoff_datetime,
       {try_cast_integer("pulocationid", lenient=True)}, {try_cast_integer("dolocationid", lenient=True)}, NULL, NULL
FROM fhv_trip
"""

FLEET_SHARE_BY_ZONE = f"""
SELECT location_id, zone,
       count(*) FILTER (fleet = 'green') AS green_trips,
       count(*) FILTER (fleet = 'yellow') AS yellow_trips,
       count(*) FILTER (fleet = 'fhv') AS fhv_trips,
       fhv_trips / nullif(count(fleet), 0) AS fhv_share
FROM taxi_zone LEFT JOIN ({FLEET_TRIPS_UNIFIED}) ON pu_location_id = location_id GROUP BY 1, 2
"""

PEAK_CONCURRENT_TRIPS = f"""
WITH events AS (
    SELECT fleet, unnest([pickup_datetime, dropoff_datetime]) AS instant, unnest([1, -1]) AS change
    FROM ({FLEET_TRIPS_UNIFIED}) WHERE dropoff_datetime > pickup_datetime
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY fleet ORDER BY instant) AS under_way FROM events
)
SELECT fleet, instant::DATE AS pickup_date, under_way::BIGINT AS peak_trips, instant AS peak_at
FROM levels WHERE change = 1
QUALIFY row_number() OVER (PARTITION BY fleet, instant::DATE ORDER BY under_way DESC, instant) = 1
"""
