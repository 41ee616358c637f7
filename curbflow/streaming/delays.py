"""Measure the delay from drop-off to broker arrival, which determines how long streaming counts keep changing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.times import seconds_between
from curbflow.operators.ranking import exact_percentiles
from curbflow.streaming.feeds import FEED_TOPICS, parse_rides, recorded_topics

DELAY_PERCENTILES = {"median_seconds": 50, "p99_seconds": 99, "longest_seconds": 100}


def delays_by_day(messages: DataFrame) -> DataFrame:
    """Compute exact delay percentiles per feed and arrival date for stored messages with a drop-off time."""
    delays = parse_rides(messages).select(
        "topic",
        F.to_date("arrived_at").alias("arrival_date"),
        seconds_between(F.col("dropoff_time"), F.col("arrived_at")).alias("seconds"),
    )
    percentiles = exact_percentiles(
        delays.dropna(), ["topic", "arrival_date"], "seconds", DELAY_PERCENTILES
    )
    return percentiles.withColumnRenamed("rows", "rides")


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily arrival delay percentiles for each recorded feed."""
    return delays_by_day(recorded_topics(spark, data_dir).read(*FEED_TOPICS))
