"""DuckDB reference queries for :mod:`curbflow.plans.daily_totals`."""

from curbflow.plans.monthly_sql import trips_after_load
from curbflow.sql_terms import total

FINAL_TRIPS = trips_after_load("('2019-01', '2019-03')")

DAILY_TOTALS_REFRESH = f"""
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips,
       {total("total_amount")} AS revenue
FROM ({FINAL_TRIPS}) WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
"""
