"""Building blocks of the batch jobs, each runnable on its own against a dataset directory.

Use them to trace a job's results or as templates for a new job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.amounts import exact_sum
from curbflow.functions.months import month_names
from curbflow.functions.times import format_month
from curbflow.operators.joins import join_zones
from curbflow.operators.ranking import get_top_rows
from curbflow.operators.records import parse_by_name
from curbflow.plans.questions import (
    DAY_OF_YEAR,
    PICKUP_DATE,
    PICKUP_ZONE,
    TOP_COUNT,
    filter_by_pickup_zone,
    filter_by_pickup_date,
    filter_by_day_of_year,
)
from curbflow.schemas import FHV_TRIP_SCHEMA, TIMESTAMP_NTZ, columns
from curbflow.sources.dataset import resolve_raw_source, read_table, read_tables
from curbflow.sources.lines import read_lines
from curbflow.sources.scratch import create_temp_database
from curbflow.sources.tables import (
    append_by_name,
    ensure_table,
    replace_table,
    replace_with_empty_table,
)


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load for-hire trips into a typed table, then repeat the idempotent table creation."""
    table = f"{create_temp_database(spark)}.fhv_trip"
    ensure_table(spark, table, FHV_TRIP_SCHEMA)
    append_by_name(read_table(spark, data_dir, "fhv_trip"), table)
    ensure_table(spark, table, FHV_TRIP_SCHEMA)
    return spark.table(table)


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an existing table's data and schema with the yellow trips."""
    table = f"{create_temp_database(spark)}.latest"
    for source_table in ("taxi_zone", "yellow_trip"):
        replace_table(read_table(spark, data_dir, source_table), table)
    return spark.table(table)


def table_create_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty table with the yellow trip schema, then append the trips."""
    table = f"{create_temp_database(spark)}.yellow_trip"
    trips = read_table(spark, data_dir, "yellow_trip")
    replace_with_empty_table(spark, table, trips.schema)
    append_by_name(trips, table)
    return spark.table(table)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each green trip's pickup time and both location IDs. Only these columns are read."""
    pickup_time = F.col("lpep_pickup_datetime").alias("pickup_datetime")
    return read_table(spark, data_dir, "trip").select(
        pickup_time, "pu_location_id", "do_location_id"
    )


def filter_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green trips that both start and end on 15 January of any year."""
    return filter_by_day_of_year(read_table(spark, data_dir, "trip"), DAY_OF_YEAR)


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green trips picked up on 1 January 2019."""
    return filter_by_pickup_date(read_table(spark, data_dir, "trip"), PICKUP_DATE)


def filter_zone_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green trips whose pickup zone name is exactly Astoria."""
    return filter_by_pickup_zone(
        *read_tables(spark, data_dir, "trip", "taxi_zone"), PICKUP_ZONE
    )


def derived_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green pickups per vendor on 1 January 2019, using a filtered subquery in Spark SQL."""
    return spark.sql(
        """
        SELECT new_year.vendor_id, count(*) AS trips
        FROM (SELECT vendor_id FROM {pickups}) AS new_year
        GROUP BY new_year.vendor_id
        """,
        pickups=filter_time_range(spark, data_dir),
    )


def join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green pickups in known zones, with their borough and zone names."""
    trips_with_zones = join_zones(
        *read_tables(spark, data_dir, "trip", "taxi_zone"), "pu"
    )
    return trips_with_zones.select(
        "lpep_pickup_datetime", "pu_location_id", "pu_borough", "pu_zone"
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all green trips."""
    return read_table(spark, data_dir, "trip").agg(F.count("*").alias("trips"))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green trips by passenger count, including null."""
    trips = read_table(spark, data_dir, "trip")
    return trips.groupBy("passenger_count").agg(F.count("*").alias("trips"))


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distance and tip totals for green trips by drop-off location ID."""
    by_dropoff = read_table(spark, data_dir, "trip").groupBy("do_location_id")
    return by_dropoff.agg(
        exact_sum("trip_distance").alias("total_distance"),
        exact_sum("tip_amount").alias("total_tip"),
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five drop-off location IDs by total tips."""
    return get_top_rows(
        sum_by_key(spark, data_dir), "total_tip", "do_location_id", TOP_COUNT
    )


def day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green pickups by day of year (1 to 366) across all years."""
    day = F.dayofyear("lpep_pickup_datetime").alias("day_of_year")
    return (
        read_table(spark, data_dir, "trip")
        .groupBy(day)
        .agg(F.count("*").alias("trips"))
    )


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow pickups by month and add each month's file and table names."""
    trips = read_table(spark, data_dir, "yellow_trip")
    by_month = trips.groupBy(
        format_month(F.col("tpep_pickup_datetime")).alias("pickup_month")
    )
    monthly_counts = by_month.agg(F.count("*").alias("trips")).dropna()
    return monthly_counts.select(
        "pickup_month", *month_names(F.col("pickup_month")), "trips"
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both timestamps of each well-formed yellow record by column name. Invalid values become null."""
    schema = columns(
        tpep_pickup_datetime=TIMESTAMP_NTZ, tpep_dropoff_datetime=TIMESTAMP_NTZ
    )
    return parse_by_name(
        read_lines(spark, resolve_raw_source(spark, data_dir, "yellow_csv")), schema
    )
