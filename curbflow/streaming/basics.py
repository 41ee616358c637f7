"""Individual steps of the feed jobs, each runnable on its own against a dataset folder.

Use them to debug a job's output or as templates for new jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.wire import is_utf8, split_message, message_text
from curbflow.schemas import TEXT
from curbflow.sources.dataset import read_table
from curbflow.sources.scratch import create_temp_folder
from curbflow.sources.topics import POSITION_COLUMNS, TopicFolder
from curbflow.streaming.feeds import (
    FEED_TOPICS,
    FHV,
    GREEN,
    MESSAGE_ID,
    parse_messages,
    parse_rides,
    recorded_topics,
)
from curbflow.streaming.job import StreamJob
from curbflow.streaming.publishing import (
    as_text,
    feed_sources,
    publish_files,
    rows_to_messages,
)
from curbflow.streaming.rides import count_pickups


def encode_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored for-hire trip to a plain-text message key and value."""
    return as_text(rows_to_messages(read_table(spark, data_dir, "fhv_trip"), FHV.topic))


def decode_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each recorded message value and flag whether it is valid UTF-8."""
    value = F.col("msg_value")
    return read_table(spark, data_dir, "topic_message").select(
        *MESSAGE_ID,
        message_text(value).alias("value_text"),
        is_utf8(value).alias("is_utf8"),
    )


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each recorded message into an array of string fields."""
    fields = split_message(F.col("msg_value")).alias("fields")
    return read_table(spark, data_dir, "topic_message").select(*MESSAGE_ID, fields)


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric fields of each recorded green taxi message with the live feed's parser."""
    messages = recorded_topics(spark, data_dir).read(GREEN.topic)
    numeric_columns = (field.name for field in GREEN.schema if field.dataType != TEXT)
    return parse_messages(messages, GREEN.schema, *MESSAGE_ID).select(
        *MESSAGE_ID, *numeric_columns
    )


def topic_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both fleets' files and count the messages per topic and key."""
    topics = TopicFolder(spark, create_temp_folder(spark))
    publish_files(spark, feed_sources(spark, data_dir), topics)
    by_key = as_text(topics.read(*FEED_TOPICS), "topic").groupBy("topic", "key_text")
    return by_key.agg(F.count("*").alias("messages"))


def topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the green taxi feed from the earliest offset and return each message's key and value."""
    job = StreamJob.replay(spark)
    messages = recorded_topics(spark, data_dir).subscribe(GREEN.topic)
    return job.result(
        job.append("messages", as_text(messages, *MESSAGE_ID, "arrived_at"))
    )


def stream_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps and location IDs from both feeds, using each feed's schema."""
    job = StreamJob.replay(spark)
    messages = recorded_topics(spark, data_dir).subscribe(*FEED_TOPICS)
    return job.result(job.append("rides", parse_rides(messages)))


def stream_sink_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running message count per feed, printing and storing it after each batch."""
    job = StreamJob.replay(spark, display_rows=len(FEED_TOPICS))
    by_topic = recorded_topics(spark, data_dir).subscribe(*FEED_TOPICS).groupBy("topic")
    return job.result(
        job.snapshot("messages", by_topic.agg(F.count("*").alias("messages")))
    )


def stream_sink_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize for-hire messages to exactly seven fields, publish them to a new topic and read it back."""
    job = StreamJob.replay(spark)
    target = TopicFolder(spark, job.path("topics"))
    topic = f"{FHV.topic}_regular"
    rides = parse_messages(
        recorded_topics(spark, data_dir).subscribe(FHV.topic),
        FHV.schema,
        *POSITION_COLUMNS,
    )
    job.run(
        [
            job.publish(
                topic, rows_to_messages(rides, topic, kept=POSITION_COLUMNS), target
            )
        ]
    )
    return as_text(target.read(topic), "topic")


def stream_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per pickup location ID directly from the feeds. A missing ID is null, not an empty string."""
    job = StreamJob.replay(spark)
    messages = recorded_topics(spark, data_dir).subscribe(*FEED_TOPICS)
    return job.result(
        job.snapshot("pickup_counts", count_pickups(parse_rides(messages)))
    )
