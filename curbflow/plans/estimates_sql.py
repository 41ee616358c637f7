"""DuckDB reference queries for the exact values that :mod:`curbflow.plans.estimates` approximates."""

from curbflow.plans.fleets_sql import FLEET_TRIPS_UNIFIED
from curbflow.sql_terms import decimal_amount, month

EXACT_DISTINCT_ROUTES = f"""
SELECT grain, period_label, count(*) AS trips, count(DISTINCT route) AS routes
FROM (
    SELECT unnest(['day', 'month', 'all']) AS grain,
           unnest([lpep_pickup_datetime::DATE::VARCHAR, {month("lpep_pickup_datetime")}, 'all'])
               AS period_label,
           [pu_location_id, do_location_id] AS route
    FROM trip
    WHERE lpep_pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
)
GROUP BY 1, 2
"""

SORTED_FARES_BY_BOROUGH = f"""
SELECT borough, list(amount ORDER BY amount) AS amounts
FROM (SELECT *, {decimal_amount("total_amount")}::DOUBLE AS amount FROM trip)
JOIN taxi_zone ON location_id = pu_location_id
WHERE amount IS NOT NULL GROUP BY 1
"""

HEAVY_ROUTES = f"""
SELECT pu_location_id, do_location_id, count(*) AS trips FROM ({FLEET_TRIPS_UNIFIED})
WHERE fleet <> 'yellow' AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY 1, 2 QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
"""
