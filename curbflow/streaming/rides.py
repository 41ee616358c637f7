"""Streaming jobs that merge the feeds into the ``rides`` topic and count rides by pickup location."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.values import location_id
from curbflow.operators.joins import join_zones
from curbflow.operators.ranking import get_top_rows
from curbflow.plans.questions import TOP_COUNT
from curbflow.schemas import RIDE_MESSAGE_SCHEMA
from curbflow.sources.dataset import read_table
from curbflow.sources.filesystem import Location
from curbflow.sources.lines import materialize_lines, read_lines_stream
from curbflow.sources.scratch import temporary_folder
from curbflow.sources.topics import (
    POSITION_COLUMNS,
    TopicFolder,
    Topics,
    derive_message_position,
)
from curbflow.streaming.feeds import (
    FEED_TOPICS,
    FEEDS,
    parse_messages,
    parse_rides,
    recorded_topics,
)
from curbflow.streaming.job import Output, StreamJob
from curbflow.streaming.publishing import (
    as_text,
    feed_sources,
    records_to_messages,
    rows_to_messages,
)

RIDES_TOPIC = "rides"


def build_ride_messages(messages: DataFrame) -> DataFrame:
    """Convert each message from either feed to a ride message with the raw pickup and drop-off IDs.

    Keys are null so that the broker distributes messages evenly even though rides are skewed by zone.
    """
    rides = (
        parse_rides(messages)
        .withColumns(derive_message_position())
        .select(*RIDE_MESSAGE_SCHEMA.names, *POSITION_COLUMNS)
    )
    return rows_to_messages(rides, RIDES_TOPIC, kept=POSITION_COLUMNS).withColumn(
        "msg_key", F.lit(None)
    )


def count_pickups(rides: DataFrame) -> DataFrame:
    """Return the all-time ``count`` per raw pickup ID, using partial aggregation within each task."""
    return rides.groupBy("pulocationid").count()


def top_pickup_zones(
    messages: DataFrame, zones: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Return the zone names with the most pickups across both feeds, with a count for each feed."""
    rides = parse_rides(messages).withColumn(
        "pu_location_id", location_id(F.col("pulocationid"))
    )
    feed_counts = (
        F.count_if(feed.carries_message()).alias(f"{feed.fleet}_rides")
        for feed in FEEDS
    )
    totals = (
        join_zones(rides, zones, "pu")
        .groupBy(F.col("pu_zone").alias("zone"))
        .agg(F.count("*").alias("rides"), *feed_counts)
    )
    return get_top_rows(totals, "rides", "zone", count)


def run_merge(
    job: StreamJob, source: Topics, target: Topics | None = None
) -> DataFrame:
    """Merge both feeds into the rides topic of ``target``, which defaults to a folder under the job's path."""
    merge_output, target = _merge_feeds(job, source, target)
    job.run([merge_output])
    return target.read(RIDES_TOPIC)


def run_popularity(
    job: StreamJob, source: Topics, target: Topics | None = None
) -> DataFrame:
    """Merge both feeds into the rides topic, then consume it and count rides per pickup ID."""
    merge_output, target = _merge_feeds(job, source, target)
    counts_output = _build_pickup_counts_output(job, target)
    job.run([merge_output], [counts_output])
    return counts_output.read()


def run_files_to_popularity(job: StreamJob, sources: Mapping[str, str]) -> DataFrame:
    """Publish each topic's source files as they arrive and count rides per pickup ID.

    Publishing is also a streaming query, so a restart publishes only new files.
    """
    feeds = TopicFolder(job.spark, job.path("feeds"))
    Location(job.spark, feeds.path).make_folder()
    publish_outputs = [
        _publish_arriving_files(job, source, topic, feeds)
        for topic, source in sources.items()
    ]
    merge_output, rides = _merge_feeds(job, feeds, None)
    counts_output = _build_pickup_counts_output(job, rides)
    job.run(publish_outputs, [merge_output], [counts_output])
    return counts_output.read()


def run_fan_out(
    job: StreamJob, source: Topics, target: Topics | None = None
) -> DataFrame:
    """Write concurrently to the rides topic and to one table of parsed rows per fleet.

    Returns delivery counts per ``sink`` and ID pair, to verify that both sinks received every ride.
    """
    merge_output, target = _merge_feeds(job, source, target)
    display_outputs = [
        job.append(
            f"{feed.fleet}_rows",
            parse_messages(source.subscribe(feed.topic), feed.schema),
        )
        for feed in FEEDS
    ]
    job.run([*display_outputs, merge_output])

    sink_results = [("display", output.read()) for output in display_outputs]
    sink_results.append(
        ("rides", parse_messages(target.read(RIDES_TOPIC), RIDE_MESSAGE_SCHEMA))
    )
    id_dfs = (
        df.select(F.lit(sink).alias("sink"), *RIDE_MESSAGE_SCHEMA.names)
        for sink, df in sink_results
    )
    by_sink = reduce(DataFrame.unionByName, id_dfs).groupBy(
        "sink", *RIDE_MESSAGE_SCHEMA.names
    )
    return by_sink.agg(F.count("*").alias("deliveries"))


def run_top_zones(
    job: StreamJob, source: Topics, zones: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Write a snapshot of the top pickup zones after each micro-batch."""
    top_zones = top_pickup_zones(source.subscribe(*FEED_TOPICS), zones, count)
    return job.result(job.snapshot("top_pickup_zones", top_zones))


def _publish_arriving_files(
    job: StreamJob, source: str, topic: str, feeds: TopicFolder
) -> Output:
    """Publish new files to ``topic``, with one topic partition per file.

    Each micro-batch is materialized first so that even a single gzipped file is parsed in parallel.
    """
    position_columns = {
        "partition_id": F.xxhash64("file_path"),
        "msg_offset": F.col("byte_pos"),
    }
    staging_dirs: list[Location] = []

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Once a batch starts, the previous one is never replayed, so its staging folder can be deleted.
        while staging_dirs:
            staging_dirs.pop().remove()
        staging_path = job.path(f"published/{topic}/{batch_id}")
        if not Location(job.spark, staging_path).exists():
            staging_dirs.append(Location(job.spark, staging_path))
        with temporary_folder(job.spark) as temp_dir:
            messages = records_to_messages(
                materialize_lines(batch_df, temp_dir).withColumn("topic", F.lit(topic))
            )
            feeds.publish_once(messages.withColumns(position_columns), staging_path)

    return job.for_each_batch(
        f"publish_{topic}", read_lines_stream(job.spark, source), publish_batch
    )


def _merge_feeds(
    job: StreamJob, source: Topics, target: Topics | None
) -> tuple[Output, Topics]:
    """Publish rides from both feeds in a single query so that neither feed can displace the other."""
    target = target or TopicFolder(job.spark, job.path(RIDES_TOPIC))
    return (
        job.publish(
            RIDES_TOPIC, build_ride_messages(source.subscribe(*FEED_TOPICS)), target
        ),
        target,
    )


def _build_pickup_counts_output(job: StreamJob, rides: Topics) -> Output:
    parsed_rides = parse_messages(rides.subscribe(RIDES_TOPIC), RIDE_MESSAGE_SCHEMA)
    return job.snapshot("pickup_counts", count_pickups(parsed_rides))


def union_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both recorded feeds into the rides topic and return its messages."""
    rides = run_merge(StreamJob.replay(spark), recorded_topics(spark, data_dir))
    return as_text(rides, "topic").drop("key_text")


def pickup_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per pickup ID across both recorded feeds, via the rides topic."""
    return run_popularity(StreamJob.replay(spark), recorded_topics(spark, data_dir))


def files_to_pickup_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the green and for-hire files through the topics and count rides per pickup ID."""
    return run_files_to_popularity(
        StreamJob.replay(spark), feed_sources(spark, data_dir)
    )


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries from the recorded feeds to the display tables and to the rides topic."""
    return run_fan_out(StreamJob.replay(spark), recorded_topics(spark, data_dir))


def stream_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five zones with the most pickups in the recorded feeds."""
    zones = read_table(spark, data_dir, "taxi_zone")
    return run_top_zones(
        StreamJob.replay(spark), recorded_topics(spark, data_dir), zones
    )
