"""Activity metrics for dispatching bases, computed from the live for-hire feed.

Each job uses partial aggregation before the shuffle, so a base with a large share of the rides does
not cause skew. Results are independent of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.functions.sketches import distinct_sketch
from curbflow.functions.times import seconds_between, seconds_since_year_one
from curbflow.functions.values import base_name, parse_strictly
from curbflow.schemas import TIMESTAMP_NTZ
from curbflow.sources.topics import Topics
from curbflow.streaming.feeds import FHV, parse_messages, recorded_topics
from curbflow.streaming.job import StreamJob

SESSION_GAP_SECONDS = 30 * 60


def parse_base_rides(fhv_messages: DataFrame) -> DataFrame:
    """Parse for-hire messages, dropping rows without a ``base`` or a valid ``pickup_time``."""
    rides = parse_messages(
        fhv_messages, FHV.schema, "partition_id", "msg_offset"
    ).withColumns(
        {
            "base": base_name(F.col("dispatching_base_num")),
            "pickup_time": parse_strictly(F.col(FHV.pickup_time), TIMESTAMP_NTZ),
        }
    )
    return rides.dropna(subset=["base", "pickup_time"])


def base_status(fhv_messages: DataFrame) -> DataFrame:
    """Return each base's ride count and latest ride, breaking ties by highest partition ID, then offset."""
    latest_ride = F.max(
        F.struct("pickup_time", "partition_id", "msg_offset", "pulocationid")
    )
    return (
        parse_base_rides(fhv_messages)
        .groupBy("base")
        .agg(
            F.count("*").alias("rides"),
            latest_ride["pickup_time"].alias("last_pickup"),
            latest_ride["pulocationid"].alias("last_pulocationid"),
        )
    )


def active_bases(fhv_messages: DataFrame) -> DataFrame:
    """Count rides and approximate distinct bases per pickup date. State is one small HLL sketch per day."""
    rides_by_date = parse_base_rides(fhv_messages).groupBy(
        F.to_date("pickup_time").alias("pickup_date")
    )
    approx_base_count = F.hll_sketch_estimate(distinct_sketch("base"))
    return rides_by_date.agg(
        F.count("*").alias("rides"), approx_base_count.alias("active_bases")
    )


def session_pieces(
    fhv_messages: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate each base's rides into partial sessions, one per tumbling window (``slot``).

    The window length equals the session gap, so all pickups in a window belong to one session. A late
    ride updates only one partial session, even when it bridges two sessions, so no retractions are needed.
    """
    slot = F.floor(seconds_since_year_one(F.col("pickup_time")) / gap_seconds)
    return (
        parse_base_rides(fhv_messages)
        .groupBy("base", slot.alias("slot"))
        .agg(
            F.min("pickup_time").alias("first_pickup"),
            F.max("pickup_time").alias("last_pickup"),
            F.count("*").alias("rides"),
        )
    )


def merge_sessions(
    partial_sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge stored partial sessions, starting a new session only when the gap exceeds ``gap_seconds``."""
    base_window = Window.partitionBy("base").orderBy("slot")
    idle_seconds = seconds_between(
        F.lag("last_pickup").over(base_window), F.col("first_pickup")
    )
    return (
        partial_sessions.withColumn("opens_session", idle_seconds > gap_seconds)
        .withColumn("session", F.count_if("opens_session").over(base_window))
        .groupBy("base", "session")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("rides").alias("rides"),
        )
        .drop("session")
    )


def run_base_status(job: StreamJob, source: Topics) -> DataFrame:
    """Upsert each batch into a table with one row per base."""
    return job.result(
        job.upsert("base_status", base_status(source.subscribe(FHV.topic)), ["base"])
    )


def run_active_bases(job: StreamJob, source: Topics) -> DataFrame:
    """Upsert the daily estimates of active bases after each batch."""
    daily_counts = active_bases(source.subscribe(FHV.topic))
    return job.result(job.upsert("active_bases", daily_counts, ["pickup_date"]))


def run_sessions(
    job: StreamJob, source: Topics, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Upsert partial sessions after each batch and return the merged sessions, including open ones."""
    partial_sessions = session_pieces(source.subscribe(FHV.topic), gap_seconds)
    stored_partials = job.result(
        job.upsert("session_pieces", partial_sessions, ["base", "slot"])
    )
    return merge_sessions(stored_partials, gap_seconds)


def stream_base_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded for-hire feed and return each base's ride count and latest ride."""
    return run_base_status(StreamJob.replay(spark), recorded_topics(spark, data_dir))


def stream_approx_active_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded for-hire feed and estimate the number of active bases per day."""
    return run_active_bases(StreamJob.replay(spark), recorded_topics(spark, data_dir))


def stream_base_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded for-hire feed and sessionize rides by base, splitting on gaps over 30 minutes."""
    return run_sessions(StreamJob.replay(spark), recorded_topics(spark, data_dir))
