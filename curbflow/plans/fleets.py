"""Unify and compare green, yellow and for-hire trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.amounts import round_amount
from curbflow.functions.times import format_month
from curbflow.functions.values import location_id
from curbflow.operators.intervals import sweep_intervals
from curbflow.sources.dataset import read_table, read_tables
from curbflow.sources.scratch import create_temp_database
from curbflow.sources.tables import replace_table

FLEETS = ("green", "yellow", "fhv")

COMMON_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "total_amount",
)


def unify_fleets(green: DataFrame, yellow: DataFrame, fhv: DataFrame) -> DataFrame:
    """Union all three fleets under a common schema. Distance and amount are null for for-hire trips."""
    meter_columns = round_amount("trip_distance"), round_amount("total_amount")
    green = green.select(
        F.lit("green"),
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "pu_location_id",
        "do_location_id",
        *meter_columns,
    )
    yellow = yellow.select(
        F.lit("yellow"),
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "pulocationid",
        "dolocationid",
        *meter_columns,
    )
    fhv = fhv.select(
        F.lit("fhv"),
        "pickup_datetime",
        "dropoff_datetime",
        location_id(F.col("pulocationid")),
        location_id(F.col("dolocationid")),
        F.lit(None),
        F.lit(None),
    )
    trips = green.union(yellow).union(fhv).toDF("fleet", *COMMON_COLUMNS)
    pickup_month = format_month(F.col("pickup_datetime")).alias("pickup_month")
    return trips.select("fleet", pickup_month, *COMMON_COLUMNS)


def store_fleet_trips(fleet_trips: DataFrame, table: str) -> None:
    """Overwrite the unified trips table without a shuffle.

    The table is partitioned by fleet only, because trips with invalid years would create many tiny
    month partitions. Sorting the files by month still enables data skipping on read.
    """
    replace_table(
        fleet_trips.sortWithinPartitions("fleet", "pickup_month"), table, "fleet"
    )


def compute_pickup_shares(fleet_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's pickup count per fleet and its share of for-hire pickups."""
    count_columns = {fleet: f"{fleet}_trips" for fleet in FLEETS}
    pickups = fleet_trips.groupBy(F.col("pu_location_id").alias("location_id")).agg(
        *(
            F.count_if(F.col("fleet") == fleet).alias(name)
            for fleet, name in count_columns.items()
        ),
        F.avg((F.col("fleet") == "fhv").cast("int")).alias("fhv_share"),
    )
    zone_pickups = zones.select("location_id", "zone").join(
        pickups, "location_id", "left"
    )
    return zone_pickups.fillna(0, list(count_columns.values()))


def compute_daily_peak_concurrency(fleet_trips: DataFrame) -> DataFrame:
    """Return peak concurrent trips at any pickup, and when that peak first occurred, per fleet and date."""
    pickups = sweep_intervals(
        fleet_trips, ["fleet"], "pickup_datetime", "dropoff_datetime"
    ).filter("starts > 0")
    concurrent_trips = F.col("open_before") + F.col("starts") - F.col("ends")
    return pickups.groupBy("fleet", F.to_date("instant").alias("pickup_date")).agg(
        F.max(concurrent_trips).alias("peak_trips"),
        F.min_by("instant", F.struct(-concurrent_trips, "instant")).alias("peak_at"),
    )


def _read_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and unify the trips of all three fleets without materializing the result."""
    return unify_fleets(
        *read_tables(spark, data_dir, "trip", "yellow_trip", "fhv_trip")
    )


def fleet_trips_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips of all three fleets to a single table and return its contents."""
    table = f"{create_temp_database(spark)}.fleet_trip"
    fleet_trips = _read_fleets(spark, data_dir)
    store_fleet_trips(fleet_trips, table)
    return spark.table(table).select(*fleet_trips.columns)


def fleet_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green, yellow and for-hire pickup counts and the for-hire share for each zone."""
    return compute_pickup_shares(
        _read_fleets(spark, data_dir), read_table(spark, data_dir, "taxi_zone")
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak number of concurrent trips for each fleet."""
    return compute_daily_peak_concurrency(_read_fleets(spark, data_dir))
