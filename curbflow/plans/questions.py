"""Standard warehouse queries on green trips: counts, distances, passengers and tips.

Each is a single scan with partial aggregation before its only shuffle, so hot keys cause no skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.functions.amounts import (
    exact_max,
    exact_sum,
    from_hundredths,
    hundredths,
    wide_sum,
)
from curbflow.functions.times import in_time_range, format_timestamp
from curbflow.operators.joins import join_zones, filter_by_zones
from curbflow.operators.ranking import descending_order, get_top_rows
from curbflow.sources.dataset import read_table, read_tables

# Default query parameters.
DAY_OF_YEAR = 15
PICKUP_DATE = date(2019, 1, 1)
PICKUP_ZONE = "Astoria"
TOP_COUNT = 5


@dataclass(frozen=True)
class Questions:
    day_of_year: int = DAY_OF_YEAR
    pickup_date: date = PICKUP_DATE
    pickup_zone: str = PICKUP_ZONE
    top_count: int = TOP_COUNT


def filter_by_day_of_year(
    trips: DataFrame, day: int, year: int | None = None
) -> DataFrame:
    """Return trips that both start and end on the given day of year, optionally limited to ``year``.

    The scan can only skip files by timestamp range when ``year`` is set.
    """
    for timestamp_col in map(F.col, ("lpep_pickup_datetime", "lpep_dropoff_datetime")):
        trips = trips.filter(F.dayofyear(timestamp_col) == day)
        if year is not None:
            start = date(year, 1, 1) + timedelta(days=day - 1)
            trips = trips.filter(
                in_time_range(timestamp_col, start, start + timedelta(days=1))
            )
    return trips


def filter_by_pickup_date(trips: DataFrame, day: date) -> DataFrame:
    return trips.filter(
        in_time_range(F.col("lpep_pickup_datetime"), day, day + timedelta(days=1))
    )


def filter_by_pickup_zone(
    trips: DataFrame, zones: DataFrame, zone_name: str
) -> DataFrame:
    """Return trips picked up in any zone whose name exactly matches ``zone_name``."""
    return filter_by_zones(trips, zones.filter(F.col("zone") == zone_name), "pu")


def count_trips_on_day(
    trips: DataFrame, day: int = DAY_OF_YEAR, year: int | None = None
) -> DataFrame:
    return filter_by_day_of_year(trips, day, year).agg(F.count("*").alias("trips"))


def count_by_passengers(
    trips: DataFrame, day: date = PICKUP_DATE, only: Sequence[int] | None = None
) -> DataFrame:
    """Count a day's pickups by passenger count, including null, or just for the values in ``only``."""
    day_trips = filter_by_pickup_date(trips, day)
    if only is not None:
        day_trips = day_trips.filter(F.col("passenger_count").isin(*only))
    return day_trips.groupBy("passenger_count").agg(F.count("*").alias("trips"))


def rank_pickup_times(
    trips: DataFrame, count: int = TOP_COUNT, by_day: bool = False
) -> DataFrame:
    """Return the top pickup timestamps (or dates, with ``by_day``) by total trip distance."""
    pickup_time = F.col("lpep_pickup_datetime")
    key_name, key_expr = (
        ("pickup_date", F.to_date(pickup_time))
        if by_day
        else ("pickup_datetime", pickup_time)
    )
    totals = trips.groupBy(key_expr.alias(key_name)).agg(
        exact_sum("trip_distance").alias("total_trip_distance")
    )
    return get_top_rows(totals, "total_trip_distance", key_name, count)


def rank_days_by_longest_trip(trips: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    max_distances = trips.groupBy(
        F.to_date("lpep_pickup_datetime").alias("pickup_date")
    ).agg(exact_max("trip_distance").alias("max_trip_distance"))
    return get_top_rows(max_distances, "max_trip_distance", "pickup_date", count)


def rank_dropoffs_by_total_tip(
    trips: DataFrame,
    zones: DataFrame,
    pickup_zone: str = PICKUP_ZONE,
    count: int = TOP_COUNT,
) -> DataFrame:
    """Return the top drop-off zones by total tips. Zones that share a name are grouped together."""
    return _rank_dropoffs(
        trips, zones, pickup_zone, count, "total_tip", exact_sum("tip_amount")
    )


def rank_dropoffs_by_largest_tip(
    trips: DataFrame,
    zones: DataFrame,
    pickup_zone: str = PICKUP_ZONE,
    count: int = TOP_COUNT,
) -> DataFrame:
    return _rank_dropoffs(
        trips, zones, pickup_zone, count, "max_tip", exact_max("tip_amount")
    )


def _rank_dropoffs(
    trips: DataFrame,
    zones: DataFrame,
    pickup_zone: str,
    count: int,
    metric_name: str,
    agg_expr: Column,
) -> DataFrame:
    trips_with_zones = join_zones(
        filter_by_pickup_zone(trips, zones, pickup_zone), zones, "do"
    )
    zone_metrics = trips_with_zones.groupBy(F.col("do_zone").alias("zone")).agg(
        agg_expr.alias(metric_name)
    )
    return get_top_rows(zone_metrics, metric_name, "zone", count)


def rank_dropoffs_per_pickup_zone(
    trips: DataFrame, zones: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Compute the :func:`rank_dropoffs_by_total_tip` ranking for every pickup zone name at once.

    Trips are pre-aggregated by location id pair, so the zone join and ranking run on routes, not trips.
    """
    route_tips = trips.groupBy("pu_location_id", "do_location_id").agg(
        wide_sum(hundredths("tip_amount")).alias("tips")
    )
    totals = (
        join_zones(route_tips, zones, "pu", "do")
        .groupBy("pu_zone", "do_zone")
        .agg(from_hundredths(F.sum("tips")).alias("total_tip"))
    )
    rank_window = Window.partitionBy("pu_zone").orderBy(
        *descending_order("total_tip", "do_zone")
    )
    ranked = totals.select(
        "pu_zone",
        F.row_number().over(rank_window).alias("tip_rank"),
        "do_zone",
        "total_tip",
    )
    return ranked.filter(F.col("tip_rank") <= count)


def answer_questions(
    trips: DataFrame, zones: DataFrame, params: Questions = Questions()
) -> DataFrame:
    """Union the four standard query results into one DataFrame of ``question``, ``label`` and ``amount``."""
    results = {
        "trips_on_day": count_trips_on_day(trips, params.day_of_year).select(
            F.lit(None), "trips"
        ),
        "top_pickup_times_by_distance": rank_pickup_times(
            trips, params.top_count
        ).withColumn("pickup_datetime", format_timestamp(F.col("pickup_datetime"))),
        "trips_by_passenger_count": count_by_passengers(trips, params.pickup_date),
        "top_dropoff_zones_by_tip": rank_dropoffs_by_total_tip(
            trips, zones, params.pickup_zone, params.top_count
        ),
    }
    labelled_results = (
        result.toDF("label", "amount").select(
            F.lit(question).alias("question"),
            F.col("label").cast("string"),
            F.col("amount").cast("double"),
        )
        for question, result in results.items()
    )
    return reduce(DataFrame.unionByName, labelled_results)


def trips_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that both start and end on 15 January of any year."""
    return count_trips_on_day(read_table(spark, data_dir, "trip"))


def top_pickup_times_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pickup timestamps by total trip distance."""
    return rank_pickup_times(read_table(spark, data_dir, "trip"))


def top_days_by_longest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pickup dates by maximum trip distance."""
    return rank_days_by_longest_trip(read_table(spark, data_dir, "trip"))


def trips_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups on 1 January 2019 by passenger count."""
    return count_by_passengers(read_table(spark, data_dir, "trip"))


def top_dropoff_zones_by_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five drop-off zones by total tips for pickups in Astoria."""
    return rank_dropoffs_by_total_tip(
        *read_tables(spark, data_dir, "trip", "taxi_zone")
    )


def top_dropoff_zones_by_largest_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five drop-off zones by largest single tip for pickups in Astoria."""
    return rank_dropoffs_by_largest_tip(
        *read_tables(spark, data_dir, "trip", "taxi_zone")
    )


def top_tip_zones_per_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five drop-off zones by total tips for each pickup zone."""
    return rank_dropoffs_per_pickup_zone(
        *read_tables(spark, data_dir, "trip", "taxi_zone")
    )
