"""Exploratory queries over large trip tables: sketches, heavy hitters and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.amounts import round_amount
from curbflow.functions.sketches import distinct_sketch
from curbflow.functions.times import format_month
from curbflow.functions.values import location_id
from curbflow.operators.joins import join_zones
from curbflow.operators.sampling import stratified_sample
from curbflow.plans.reports import ROUTE, pickup_date
from curbflow.sources.dataset import read_table, read_tables
from curbflow.sources.scratch import materialize

PERCENTILES = (50, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A route is a heavy hitter if it accounts for at least 1 / HEAVY_HITTER_ONE_IN of all trips.
HEAVY_HITTER_ONE_IN = 500


def estimate_distinct_routes(trips: DataFrame) -> DataFrame:
    """Count trips and estimate distinct routes per day, per month and overall.

    Only the daily HLL sketches are built from trips. Monthly and overall estimates merge those sketches.
    """
    daily_sketches = (
        trips.dropna(subset=[*ROUTE, "lpep_pickup_datetime"])
        .groupBy(pickup_date())
        .agg(F.count("*").alias("trips"), distinct_sketch(*ROUTE).alias("sketch"))
        .withColumns(
            {
                "month": format_month(F.col("pickup_date")),
                "day": F.col("pickup_date").cast("string"),
            }
        )
    )
    period_estimates = daily_sketches.rollup("month", "day").agg(
        F.sum("trips").alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
    )
    grain = (
        F.when(F.isnull("month"), "all").when(F.isnull("day"), "month").otherwise("day")
    )
    label = F.coalesce("day", "month", F.lit("all"))
    return period_estimates.select(
        grain.alias("grain"), label.alias("period_label"), "trips", "routes"
    )


def estimate_fare_quantiles(
    trips: DataFrame, zones: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the total amount per pickup borough using bounded-size sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    borough_stats = (
        join_zones(trips, zones, "pu")
        .select(
            F.col("pu_borough").alias("borough"),
            round_amount("total_amount").alias("amount"),
        )
        .groupBy("borough")
        .agg(
            F.count("amount").alias("trips"),
            F.percentile_approx("amount", probabilities, QUANTILE_ACCURACY).alias(
                "amount"
            ),
        )
        .filter(F.col("trips") > 0)
        .withColumn("percent_point", F.lit(list(percentiles)))
    )
    exploded = borough_stats.select(
        "borough", "trips", F.inline(F.arrays_zip("percent_point", "amount"))
    )
    return exploded.select("borough", "percent_point", "trips", "amount")


def find_heavy_routes(
    green: DataFrame, fhv: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return routes that account for at least ``1 / one_in`` of the combined green and for-hire trips.

    Route cardinality is so low relative to trips that exact partial counts cost no more than a sketch.
    """
    fhv_routes = fhv.groupBy("pulocationid", "dolocationid").count()
    fhv_routes = fhv_routes.select(
        location_id(F.col("pulocationid")), location_id(F.col("dolocationid")), "count"
    )
    partial_counts = green.groupBy(*ROUTE).count().union(fhv_routes)
    route_counts = materialize(
        partial_counts.groupBy(*ROUTE).agg(F.sum("count").alias("trips"))
    ).dropna()
    total_trips = route_counts.agg(F.sum("trips")).scalar()
    return route_counts.filter(F.col("trips") * one_in >= total_trips)


def sample_trips(trips: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Return a reproducible random sample of ``fraction`` of each pickup location's trips, rounded up."""
    detail_columns = [
        "do_location_id",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "trip_distance",
        "total_amount",
    ]
    projected = trips.select("pu_location_id", *detail_columns)
    sample = stratified_sample(projected, "pu_location_id", fraction, seed)
    return sample.select(
        "pu_location_id", F.col("stratum_rows").alias("stratum_trips"), *detail_columns
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct green trip routes per day, per month and overall."""
    return estimate_distinct_routes(read_table(spark, data_dir, "trip"))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of green trip total amounts per pickup borough."""
    return estimate_fare_quantiles(*read_tables(spark, data_dir, "trip", "taxi_zone"))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 1 in 500 of all green and for-hire trips."""
    return find_heavy_routes(*read_tables(spark, data_dir, "trip", "fhv_trip"))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 1% sample of green trips, stratified by pickup location."""
    return sample_trips(read_table(spark, data_dir, "trip"))
