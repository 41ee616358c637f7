"""DuckDB reference queries for :mod:`curbflow.plans.for_hire`."""

from curbflow.schemas import FHV_TRIP_SCHEMA
from curbflow.sql_terms import (
    base,
    build_select_list,
    try_cast_integer,
    month,
    well_formed_records,
    try_cast,
)

TYPED_FIELDS = build_select_list(
    FHV_TRIP_SCHEMA,
    lambda n, field: try_cast(f"nullif(fields[{n}], '')", field.dataType),
)

CONFORM_SCHEMA = f"SELECT {TYPED_FIELDS} FROM {well_formed_records('fhv_csv')}"

BASE_MONTHLY_RANKING = f"""
WITH counts AS (
    SELECT date_trunc('month', pickup_datetime) AS first_day,
           {base("dispatching_base_num")} AS base, count(*) AS trips
    FROM fhv_trip WHERE base IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT {month("this.first_day")} AS pickup_month, this.base, this.trips,
       rank() OVER (PARTITION BY this.first_day ORDER BY this.trips DESC) AS trip_rank,
       this.trips / sum(this.trips) OVER (PARTITION BY this.first_day) AS month_share,
       coalesce(earlier.trips, 0) AS previous_trips
FROM counts this LEFT JOIN counts earlier
  ON earlier.base = this.base AND earlier.first_day + INTERVAL 1 MONTH = this.first_day
"""

SHARED_RIDE_OVERLAPS = f"""
WITH shared AS MATERIALIZED (
    SELECT row_number() OVER () AS ride, {base("dispatching_base_num")} AS base,
           {try_cast_integer("pulocationid", lenient=True)} AS zone_id, pickup_datetime, dropoff_datetime
    FROM fhv_trip
    WHERE sr_flag = '1' AND dropoff_datetime > pickup_datetime
      AND base IS NOT NULL AND zone_id IS NOT NULL
),
partnered AS (
    SELECT one.base, count(other.ride) AS partners
    FROM shared one LEFT JOIN shared other
      ON other.base = one.base AND other.zone_id = one.zone_id AND other.ride <> one.ride
     AND other.pickup_datetime < one.dropoff_datetime AND one.pickup_datetime < other.dropoff_datetime
    GROUP BY one.base, one.ride
)
SELECT base, count(*) AS shared_trips, count(*) FILTER (partners > 0) AS overlapped_trips,
       (sum(partners) // 2)::BIGINT AS overlapping_pairs
FROM partnered GROUP BY base
"""

BASE_NETWORKS = f"""
WITH RECURSIVE pairs AS (
    SELECT {base("dispatching_base_num")} AS one, {base("affiliated_base_number")} AS other
    FROM fhv_trip
),
links AS (SELECT one, other FROM pairs UNION SELECT other, one FROM pairs),
reached (base, origin) AS (
    SELECT one, one FROM links WHERE one IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links ON one = base WHERE other > origin
)
SELECT base, min(origin) AS network_id, count(*) OVER (PARTITION BY min(origin)) AS network_size
FROM reached GROUP BY base
"""
