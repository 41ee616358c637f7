"""Zone demand models: a week-ahead pickup forecast and clustering by hourly pickup profile."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.joins import filter_by_zones
from curbflow.plans.reports import count_daily_pickups
from curbflow.sources.dataset import read_tables
from curbflow.sources.scratch import materialize

FORECAST_START = date(2019, 6, 24)
# Exponential decay factor: the weight of each week of history relative to the following week.
WEEKLY_DECAY = 0.9
# Prior strength: at this many trips, a zone's weekday pattern and the citywide pattern have equal weight.
PATTERN_PRIOR_TRIPS = 50

HOURS = range(24)
CLUSTERING_ATTEMPTS = 20


def forecast_week(
    trips: DataFrame, zones: DataFrame, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual pickups per zone for seven days from ``start``, fitted only on earlier trips.

    The forecast is the citywide weekly level, times the zone's share of it, times the weekday's share in
    that zone. Recent weeks get more weight, and low-volume zones shrink toward the citywide weekday pattern.
    """
    daily = materialize(filter_by_zones(count_daily_pickups(trips), zones, "pu"))
    daily = daily.withColumnRenamed("pu_location_id", "location_id")
    weeks_ago = F.floor((F.datediff(F.lit(start), "pickup_date") - 1) / 7)
    history = daily.filter(F.col("pickup_date") < start).select(
        "location_id",
        "trips",
        weeks_ago.alias("weeks_ago"),
        F.weekday("pickup_date").alias("weekday"),
        (F.col("trips") * F.pow(WEEKLY_DECAY, weeks_ago)).alias("weight"),
    )

    def sum_weights(name: str, *keys: str) -> DataFrame:
        return history.groupBy(*keys).agg(F.sum("weight").alias(name))

    # Weight weeks by trip count so that weeks before the data starts don't bias the level downward.
    weekly = history.groupBy("weeks_ago").agg(
        *(F.sum(n).alias(n) for n in ("trips", "weight"))
    )
    weekly_level = weekly.agg(
        F.try_divide(F.sum(F.col("trips") * F.col("weight")), F.sum("weight"))
    ).scalar()
    city_total = sum_weights("city").scalar()
    weekday_share = (
        F.col("zone_weekday")
        + PATTERN_PRIOR_TRIPS * F.try_divide("city_weekday", city_total)
    ) / (F.col("zone_total") + PATTERN_PRIOR_TRIPS)
    forecast = weekly_level * F.try_divide("zone_total", city_total) * weekday_share

    forecast_dates = F.sequence(F.lit(start), F.lit(start + timedelta(days=6)))
    return (
        zones.select("location_id", F.explode(forecast_dates).alias("pickup_date"))
        .withColumn("weekday", F.weekday("pickup_date"))
        .join(sum_weights("zone_total", "location_id"), "location_id", "left")
        .join(
            sum_weights("zone_weekday", "location_id", "weekday"),
            ["location_id", "weekday"],
            "left",
        )
        .join(sum_weights("city_weekday", "weekday"), "weekday", "left")
        .join(
            daily.filter(F.col("pickup_date") >= start),
            ["location_id", "pickup_date"],
            "left",
        )
        .fillna(0)
        .select(
            "location_id",
            "pickup_date",
            F.col("trips").alias("actual_trips"),
            F.coalesce(forecast, F.lit(0.0)).alias("forecast_trips"),
        )
    )


def cluster_zones(
    trips: DataFrame, zones: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster zones with k-means on their *profiles*: the share of a zone's pickups in each hour of the day."""
    hourly = (
        trips.filter(F.col("lpep_pickup_datetime").isNotNull())
        .groupBy("pu_location_id", F.hour("lpep_pickup_datetime").alias("hour"))
        .count()
    )
    pickups_by_hour = (
        F.sum(F.when(F.col("hour") == hour, F.col("count")).otherwise(0))
        for hour in HOURS
    )
    profiles = materialize(
        filter_by_zones(hourly, zones, "pu")
        .groupBy(F.col("pu_location_id").alias("location_id"))
        .agg(
            F.sum("count").alias("trips"),
            F.array(*(pickups / F.sum("count") for pickups in pickups_by_hour)).alias(
                "profile"
            ),
        )
        .orderBy("location_id")
    )
    assignments = _assign_clusters(profiles, num_clusters)
    centroids = assignments.groupBy("cluster").agg(
        F.min("location_id").alias("cluster_id"),
        F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS)).alias("centre"),
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster").select(
        "location_id", "trips", "cluster_id", distance.alias("centre_distance")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    if profiles.select("profile").distinct().count() <= num_clusters:
        return profiles.withColumn("cluster", F.col("profile"))
    points = profiles.withColumn("features", array_to_vector("profile"))
    # K-means occasionally produces an empty cluster, so retry with a different seed.
    for seed in range(CLUSTERING_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=1000, tol=1e-9, predictionCol="cluster"
        )
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points).drop("features")
    raise RuntimeError(f"found no split into {num_clusters} non-empty clusters")


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual green taxi pickups per zone from 24 to 30 June 2019."""
    return forecast_week(*read_tables(spark, data_dir, "trip", "taxi_zone"))


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly green taxi pickup profiles."""
    return cluster_zones(*read_tables(spark, data_dir, "trip", "taxi_zone"))
