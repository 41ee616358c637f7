"""Recurring reports on green trips by day, borough, pickup location and route."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.functions.amounts import exact_sum, from_hundredths, hundredths, wide_sum
from curbflow.functions.times import seconds_between
from curbflow.operators.joins import join_zones
from curbflow.operators.ranking import exact_percentiles
from curbflow.sources.dataset import read_table, read_tables

ROUTE = ("pu_location_id", "do_location_id")


def ride_seconds() -> Column:
    return seconds_between(
        F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime")
    )


def pickup_date() -> Column:
    return F.to_date("lpep_pickup_datetime").alias("pickup_date")


def summarise_days(trips: DataFrame) -> DataFrame:
    """Aggregate trip, passenger, distance and tip metrics by pickup date."""
    is_same_day = F.to_date("lpep_pickup_datetime") == F.to_date(
        "lpep_dropoff_datetime"
    )
    return trips.groupBy(pickup_date()).agg(
        F.count("*").alias("trips"),
        F.count_if(is_same_day).alias("same_day_trips"),
        F.count_if(F.col("passenger_count") == 2).alias("two_passenger_trips"),
        F.count_if(F.col("passenger_count") == 3).alias("three_passenger_trips"),
        exact_sum("trip_distance").alias("total_distance"),
        exact_sum("tip_amount").alias("total_tip"),
    )


def roll_up_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips and revenue by borough pair, pickup borough and grand total, labelled by ``grain``.

    A rollup duplicates each input row once per grain, so trips are pre-aggregated by route.
    """
    route_totals = trips.groupBy(*ROUTE).agg(
        F.count("*").alias("trips"), wide_sum(hundredths("total_amount")).alias("paid")
    )
    flows = (
        join_zones(route_totals, zones, "pu", "do")
        .rollup("pu_borough", "do_borough")
        .agg(
            F.when(F.grouping("pu_borough") == 1, "all")
            .when(F.grouping("do_borough") == 1, "pickup")
            .otherwise("pair")
            .alias("grain"),
            F.sum("trips").alias("trips"),
            from_hundredths(F.sum("paid")).alias("revenue"),
        )
    )
    return flows.select("grain", "pu_borough", "do_borough", "trips", "revenue")


def count_daily_pickups(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per pickup location and date. Combinations with no trips are omitted."""
    valid_trips = trips.dropna(subset=["pu_location_id", "lpep_pickup_datetime"])
    return valid_trips.groupBy("pu_location_id", pickup_date()).agg(
        F.count("*").alias("trips")
    )


def compute_demand_trend(trips: DataFrame) -> DataFrame:
    """Return daily trips per location with a 7-day moving average, week-over-week change and running total.

    The windows run over daily counts, so even the busiest location has at most one row per day.
    """
    date_window = Window.partitionBy("pu_location_id").orderBy(
        F.unix_date("pickup_date")
    )
    trips_7_days_ago = F.coalesce(
        F.sum("trips").over(date_window.rangeBetween(-7, -7)), F.lit(0)
    )
    return count_daily_pickups(trips).withColumns(
        {
            "avg_7_days": F.sum("trips").over(date_window.rangeBetween(-6, 0)) / 7,
            "week_change": F.col("trips") - trips_7_days_ago,
            "running_trips": F.sum("trips").over(date_window),
        }
    )


def compute_route_durations(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile duration per route, excluding rides under one second."""
    durations = (
        trips.select(*ROUTE, ride_seconds().alias("seconds"))
        .dropna()
        .filter("seconds >= 1")
    )
    percentiles = exact_percentiles(
        durations, ROUTE, "seconds", {"median_seconds": 50, "p90_seconds": 90}
    )
    return percentiles.withColumnRenamed("rows", "trips")


def join_both_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich green trips with pickup and drop-off borough and zone names, dropping unmatched trips."""
    return join_zones(
        *read_tables(spark, data_dir, "trip", "taxi_zone"), "pu", "do"
    ).select(
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "pu_location_id",
        "pu_borough",
        "pu_zone",
        "do_location_id",
        "do_borough",
        "do_zone",
        "trip_distance",
        "tip_amount",
    )


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green trip count, passenger, distance and tip metrics for each pickup date."""
    return summarise_days(read_table(spark, data_dir, "trip"))


def borough_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green trip counts and revenue between boroughs, with subtotals and a grand total."""
    return roll_up_borough_flows(*read_tables(spark, data_dir, "trip", "taxi_zone"))


def zone_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trend in green trip pickups for each location."""
    return compute_demand_trend(read_table(spark, data_dir, "trip"))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile green trip duration for each route."""
    return compute_route_durations(read_table(spark, data_dir, "trip"))
