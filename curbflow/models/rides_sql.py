"""DuckDB queries for the trips that :mod:`curbflow.models.rides` trains on and scores."""

from curbflow.plans.reports_sql import RIDE_SECONDS
from curbflow.sql_terms import decimal_amount

OUTPUT_COLUMNS = "lpep_pickup_datetime, pu_location_id, do_location_id, trip_distance"

PLAUSIBLE_RIDES = f"""
SELECT {OUTPUT_COLUMNS}, {RIDE_SECONDS} AS actual_seconds FROM trip
WHERE actual_seconds BETWEEN 1 AND 10800 AND trip_distance > 0 AND trip_distance <= 100
"""

CARD_PAYMENTS = f"""
SELECT {OUTPUT_COLUMNS}, {decimal_amount("tip_amount")} > 0 AS tipped FROM trip
WHERE payment_type = 1 AND lpep_pickup_datetime IS NOT NULL AND {decimal_amount("tip_amount")} >= 0
"""
