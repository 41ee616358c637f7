"""Streaming aggregations over event-time windows.

No watermark is set: some rides are reported days late, and a single meter set to the wrong year
would advance the watermark past every valid ride. Late messages update their windows instead. State
holds one row per window and group, so it grows with the time range rather than with message volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.amounts import exact_sum
from curbflow.functions.evaluation import with_column_evaluated_once
from curbflow.functions.times import start_of_hour
from curbflow.functions.values import parse_strictly
from curbflow.schemas import TIMESTAMP_NTZ
from curbflow.sources.topics import Topics
from curbflow.streaming.feeds import (
    FEED_TOPICS,
    GREEN,
    parse_messages,
    parse_rides,
    recorded_topics,
)
from curbflow.streaming.job import StreamJob

LATE_AFTER_HOURS = 2


def hourly_pickups(
    messages: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Count total and late rides per pickup hour and ID, measuring lateness from the start of the hour."""
    rides = parse_rides(messages).filter(F.col("pickup_time").isNotNull())
    is_late = F.col("arrived_at") - F.col("hour_start") > F.make_dt_interval(
        hours=F.lit(late_after_hours)
    )
    return (
        rides.withColumn("hour_start", start_of_hour(F.col("pickup_time")))
        .groupBy("hour_start", "pulocationid")
        .agg(F.count("*").alias("rides"), F.count_if(is_late).alias("late_rides"))
    )


def sliding_revenue(
    green_messages: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Aggregate ride count and revenue per vendor over sliding windows of drop-off time."""
    rides = parse_messages(green_messages, GREEN.schema)
    rides_with_dropoff = with_column_evaluated_once(
        rides, "dropoff", parse_strictly(F.col(GREEN.dropoff_time), TIMESTAMP_NTZ)
    )
    window_totals = rides_with_dropoff.groupBy(
        F.window("dropoff", window_duration, slide_duration), "vendorid"
    ).agg(F.count("*").alias("rides"), exact_sum("total_amount").alias("revenue"))
    return window_totals.select(
        F.col("window.start").alias("window_start"), "vendorid", "rides", "revenue"
    )


def run_hourly_pickups(job: StreamJob, source: Topics) -> DataFrame:
    """Upsert hourly pickup counts for both feeds into a table, so late messages update earlier counts."""
    counts = hourly_pickups(source.subscribe(*FEED_TOPICS))
    return job.result(
        job.upsert("hourly_pickups", counts, ["hour_start", "pulocationid"])
    )


def run_sliding_revenue(job: StreamJob, source: Topics) -> DataFrame:
    """Upsert green taxi revenue into a table, using one-hour windows that slide by 15 minutes."""
    revenue = sliding_revenue(source.subscribe(GREEN.topic))
    return job.result(
        job.upsert("sliding_revenue", revenue, ["window_start", "vendorid"])
    )


def stream_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-reported pickups per hour and location in the recorded feeds."""
    return run_hourly_pickups(StreamJob.replay(spark), recorded_topics(spark, data_dir))


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per vendor in the recorded green feed, over one-hour windows that slide by 15 minutes."""
    return run_sliding_revenue(
        StreamJob.replay(spark), recorded_topics(spark, data_dir)
    )
