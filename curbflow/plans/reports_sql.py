"""DuckDB SQL equivalents of the queries in :mod:`curbflow.plans.reports`."""

from curbflow.plans.questions_sql import TRIPS_WITH_ZONES
from curbflow.sql_terms import total, diff_seconds

RIDE_SECONDS = diff_seconds("lpep_pickup_datetime", "lpep_dropoff_datetime")

JOIN_BOTH_ZONES = f"""
SELECT lpep_pickup_datetime, lpep_dropoff_datetime,
       pu_location_id, pickup.borough AS pu_borough, pickup.zone AS pu_zone,
       do_location_id, dropoff.borough AS do_borough, dropoff.zone AS do_zone,
       trip_distance, tip_amount
FROM {TRIPS_WITH_ZONES}
"""

DAILY_TRIP_SUMMARY = f"""
SELECT lpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips,
       count(*) FILTER (lpep_dropoff_datetime::DATE = lpep_pickup_datetime::DATE) AS same_day_trips,
       count(*) FILTER (passenger_count = 2) AS two_passenger_trips,
       count(*) FILTER (passenger_count = 3) AS three_passenger_trips,
       {total("trip_distance")} AS total_distance, {total("tip_amount")} AS total_tip
FROM trip GROUP BY 1
"""

BOROUGH_FLOW_ROLLUP = f"""
SELECT ['pair', 'pickup', NULL, 'all'][1 + grouping(pickup.borough, dropoff.borough)] AS grain,
       pickup.borough AS pu_borough, dropoff.borough AS do_borough,
       count(*) AS trips, {total("total_amount")} AS revenue
FROM {TRIPS_WITH_ZONES} GROUP BY ROLLUP (pickup.borough, dropoff.borough) HAVING count(*) > 0
"""

ZONE_DEMAND_TREND = """
WITH daily AS (
    SELECT pu_location_id, lpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips
    FROM trip GROUP BY 1, 2
)
SELECT pu_location_id, today.pickup_date, today.trips,
       sum(if(today.pickup_date - past.pickup_date < 7, past.trips, 0)) / 7 AS avg_7_days,
       today.trips - max(if(today.pickup_date - past.pickup_date = 7, past.trips, 0)) AS week_change,
       sum(past.trips)::BIGINT AS running_trips
FROM daily today JOIN daily past USING (pu_location_id)
WHERE past.pickup_date <= today.pickup_date GROUP BY 1, 2, 3
"""

ROUTE_DURATION_PERCENTILES = f"""
SELECT pu_location_id, do_location_id, count(*) AS trips,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM (SELECT *, {RIDE_SECONDS} AS seconds FROM trip)
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND seconds >= 1 GROUP BY 1, 2
"""
