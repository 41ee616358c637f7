"""DuckDB SQL equivalents of the queries in :mod:`curbflow.plans.quality`."""

from pyspark.sql.types import NumericType, StructField

from curbflow.schemas import FLOAT, GREEN_TRIP_SCHEMA, TIMESTAMP_NTZ
from curbflow.sql_terms import build_select_list, decimal_amount, join_sql, month


def _float_to_decimal(_position: int, field: StructField) -> str:
    return decimal_amount(field.name) if field.dataType == FLOAT else field.name


def _profile_column(field: StructField) -> str:
    numeric_expr = field.name if isinstance(field.dataType, NumericType) else "NULL"
    timestamp_expr = field.name if field.dataType == TIMESTAMP_NTZ else "NULL"
    return f"""
        SELECT '{field.name}' AS column_name, count(*) - count({field.name}) AS null_rows,
               count(DISTINCT {field.name}) AS distinct_values,
               min({numeric_expr}::DOUBLE) AS min_number, max({numeric_expr}::DOUBLE) AS max_number,
               min({timestamp_expr}::TIMESTAMP) AS min_time, max({timestamp_expr}::TIMESTAMP) AS max_time
        FROM faced
    """


DECIMAL_TRIPS = (
    f"(SELECT {build_select_list(GREEN_TRIP_SCHEMA, _float_to_decimal)} FROM trip)"
)
RIDE_KEY = "vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, pu_location_id, do_location_id"

CHECK_FOREIGN_KEYS = """
SELECT * FROM (
    SELECT unnest(['fk_pu_location_id', 'fk_do_location_id']) AS constraint_name,
           unnest([pu_location_id, do_location_id]) AS location_id,
           vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime
    FROM trip
) ANTI JOIN taxi_zone USING (location_id)
WHERE location_id IS NOT NULL
"""

TRIP_COLUMN_PROFILE = f"WITH faced AS {DECIMAL_TRIPS} {join_sql(map(_profile_column, GREEN_TRIP_SCHEMA), 'UNION ALL')}"

DUPLICATE_TRIPS = f"""
SELECT {RIDE_KEY}, count(*) AS copies, count(DISTINCT faced) AS versions
FROM {DECIMAL_TRIPS} faced GROUP BY {RIDE_KEY} HAVING count(*) > 1
"""

FARE_RECONCILIATION = f"""
SELECT vendor_id, {month("lpep_pickup_datetime")} AS pickup_month, count(*) AS trips,
       count(*) - count(total_amount) AS no_total,
       count(*) FILTER (total_amount > charges) AS overstated,
       count(*) FILTER (total_amount < charges) AS understated,
       coalesce(sum(total_amount - charges), 0)::DOUBLE AS net_difference
FROM (
    SELECT *, list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
                        improvement_surcharge, congestion_surcharge]) AS charges
    FROM {DECIMAL_TRIPS}
)
GROUP BY 1, 2
"""

# The n-th reversal of a ride is matched if that ride has an n-th charge of the same absolute amount.
REVERSAL_MATCHING = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {RIDE_KEY}, total_amount) AS nth,
           count(*) FILTER (total_amount > 0) OVER (PARTITION BY {RIDE_KEY}, abs(total_amount)) AS charges
    FROM {DECIMAL_TRIPS}
)
SELECT lpep_pickup_datetime::DATE AS pickup_date, count(*) AS reversals,
       count(*) FILTER (nth <= charges) AS matched_reversals,
       sum(if(nth > charges, total_amount, 0))::DOUBLE AS unmatched_amount
FROM numbered WHERE total_amount < 0 GROUP BY 1
"""

STRAY_MONTH_ROWS = f"""
SELECT source_month, {month("tpep_pickup_datetime")} AS pickup_month, count(*) AS trips,
       count(*) / any_value(month_rows) AS month_share,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM (SELECT *, count(*) OVER (PARTITION BY source_month) AS month_rows FROM yellow_trip)
WHERE pickup_month IS DISTINCT FROM source_month GROUP BY 1, 2
"""

TOPIC_PARTITION_AUDIT = """
SELECT topic, partition_id, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(gap), 0)::BIGINT AS missing_offsets, coalesce(max(gap), 0) AS longest_gap,
       count(DISTINCT msg_key) AS distinct_keys,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) / any_value(topic_messages) AS topic_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY topic) AS topic_messages,
           msg_offset - 1 - lag(msg_offset) OVER in_order AS gap
    FROM topic_message WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
)
GROUP BY 1, 2
"""
