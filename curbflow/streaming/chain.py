"""Three streaming queries chained through topics: deduplicate rides, merge the clean feeds, and count pickups."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.schemas import RIDE_MESSAGE_SCHEMA
from curbflow.sources.topics import POSITION_COLUMNS, RenamedTopics, TopicFolder, Topics
from curbflow.streaming.cleaning import deduplicate_messages
from curbflow.streaming.feeds import (
    FEED_TOPICS,
    FHV,
    GREEN,
    parse_messages,
    recorded_topics,
)
from curbflow.streaming.job import StreamJob
from curbflow.streaming.rides import RIDES_TOPIC, count_pickups, build_ride_messages


@dataclass(frozen=True)
class TopicNames:
    green: str = GREEN.topic
    fhv: str = FHV.topic
    green_clean: str = "green_clean"
    fhv_clean: str = "fhv_clean"
    rides_clean: str = "rides_clean"


def run_chain(
    job: StreamJob,
    source: Topics,
    target: Topics | None = None,
    names: TopicNames = TopicNames(),
) -> DataFrame:
    """Maintain the ``count`` of distinct rides per pickup id. Each stage consumes the previous stage's topics.

    Output topics are written to the ``target`` broker. A topic folder supports only one streaming writer, so
    without a broker they go to the job's separate ``clean`` and ``merged`` folders.
    """
    if isinstance(target, TopicFolder):
        raise ValueError(
            "two stages can't write one topic folder; leave the target out"
        )
    feed_topics = RenamedTopics(
        source, {GREEN.topic: names.green, FHV.topic: names.fhv}
    )
    clean_topics = RenamedTopics(
        target or create_job_topics(job, "clean"),
        {GREEN.topic: names.green_clean, FHV.topic: names.fhv_clean},
    )
    merged_topics = RenamedTopics(
        target or create_job_topics(job, "merged"), {RIDES_TOPIC: names.rides_clean}
    )

    clean_output = job.publish(
        "clean", deduplicate_messages(feed_topics.subscribe(*FEED_TOPICS)), clean_topics
    )
    merged_output = job.publish(
        "merged",
        build_ride_messages(clean_topics.subscribe(*FEED_TOPICS)),
        merged_topics,
    )
    rides = parse_messages(merged_topics.subscribe(RIDES_TOPIC), RIDE_MESSAGE_SCHEMA)
    counts_output = job.snapshot("pickup_counts", count_pickups(rides))
    job.run([clean_output], [merged_output], [counts_output])
    return counts_output.read()


def create_job_topics(job: StreamJob, name: str) -> TopicFolder:
    return TopicFolder(job.spark, job.path(name))


def reconcile_counts(counts: DataFrame, merged_messages: DataFrame) -> DataFrame:
    """Join each pickup id's ``rides`` count to its number of distinct message positions in the merged topic."""
    by_pickup = parse_messages(
        merged_messages, RIDE_MESSAGE_SCHEMA, *POSITION_COLUMNS
    ).groupBy("pulocationid")
    message_counts = by_pickup.agg(
        F.count_distinct(*POSITION_COLUMNS).alias("message_ids")
    )
    return (
        counts.withColumnRenamed("count", "rides")
        .join(message_counts, "pulocationid", "full")
        .fillna(0)
    )


def stream_topic_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct rides per pickup id via the clean topics and reconcile against the merged topic."""
    job = StreamJob.replay(spark)
    counts = run_chain(job, recorded_topics(spark, data_dir))
    return reconcile_counts(
        counts, create_job_topics(job, "merged").read(TopicNames.rides_clean)
    )
