"""DuckDB SQL equivalents of the queries in :mod:`curbflow.plans.questions`."""

from curbflow.sql_terms import decimal_amount, total

TRIPS_WITH_ZONES = """trip
JOIN taxi_zone pickup ON pickup.location_id = pu_location_id
JOIN taxi_zone dropoff ON dropoff.location_id = do_location_id"""

TRIPS_ON_DAY = """
SELECT count(*) AS trips FROM trip
WHERE dayofyear(lpep_pickup_datetime) = 15 AND dayofyear(lpep_dropoff_datetime) = 15
"""

TOP_PICKUP_TIMES_BY_DISTANCE = f"""
SELECT lpep_pickup_datetime AS pickup_datetime, {total("trip_distance")} AS total_trip_distance
FROM trip GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST LIMIT 5
"""

TOP_DAYS_BY_LONGEST_TRIP = f"""
SELECT lpep_pickup_datetime::DATE AS pickup_date,
       max({decimal_amount("trip_distance")})::DOUBLE AS max_trip_distance
FROM trip GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST LIMIT 5
"""

TRIPS_BY_PASSENGER_COUNT = """
SELECT passenger_count, count(*) AS trips FROM trip
WHERE lpep_pickup_datetime::DATE = DATE '2019-01-01' GROUP BY 1
"""

TOP_DROPOFF_ZONES_BY_TIP = f"""
SELECT dropoff.zone, {total("tip_amount")} AS total_tip
FROM {TRIPS_WITH_ZONES} WHERE pickup.zone = 'Astoria'
GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST LIMIT 5
"""

TOP_DROPOFF_ZONES_BY_LARGEST_TIP = f"""
SELECT dropoff.zone, max({decimal_amount("tip_amount")})::DOUBLE AS max_tip
FROM {TRIPS_WITH_ZONES} WHERE pickup.zone = 'Astoria'
GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST LIMIT 5
"""

TOP_TIP_ZONES_PER_PICKUP_ZONE = f"""
WITH totals AS (
    SELECT pickup.zone AS pu_zone, dropoff.zone AS do_zone, {total("tip_amount")} AS total_tip
    FROM {TRIPS_WITH_ZONES} GROUP BY 1, 2
)
SELECT pu_zone, (row_number() OVER by_tip)::INTEGER AS tip_rank, do_zone, total_tip
FROM totals
WINDOW by_tip AS (PARTITION BY pu_zone ORDER BY total_tip DESC NULLS FIRST, do_zone NULLS LAST)
QUALIFY tip_rank <= 5
"""
