"""Training data query for :mod:`curbflow.models.tariff`, in DuckDB SQL."""

from curbflow.plans.reports_sql import RIDE_SECONDS
from curbflow.sql_terms import decimal_amount

METERED_RIDES = f"""
SELECT {decimal_amount("trip_distance")}::DOUBLE AS miles, {RIDE_SECONDS} / 60 AS ride_minutes,
       {decimal_amount("fare_amount")}::DOUBLE AS fare
FROM trip
WHERE ratecode_id = 1 AND fare > 0 AND miles > 0 AND miles <= 100
  AND ride_minutes > 0 AND ride_minutes <= 180
"""
