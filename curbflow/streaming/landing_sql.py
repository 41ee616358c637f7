"""DuckDB reference SQL for :mod:`curbflow.streaming.landing`."""

from curbflow.plans.monthly_sql import FILE_ROWS
from curbflow.sql_terms import total

STREAM_MONTHLY_FILE_INGEST = f"""
SELECT source_month, count(DISTINCT file_path) AS file_count, count(*) AS trips,
       count(tpep_pickup_datetime < tpep_dropoff_datetime) AS timed_trips,
       {total("fare_amount")} AS total_fare, {total("tip_amount")} AS total_tip
FROM {FILE_ROWS} WHERE source_month >= '2019-01' GROUP BY 1
"""
