"""Definitions and message parsing for the two streaming feeds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.functions.evaluation import with_column_evaluated_once
from curbflow.functions.values import parse_leniently, parse_strictly
from curbflow.functions.wire import is_utf8, split_message
from curbflow.schemas import FHV_MESSAGE_SCHEMA, GREEN_MESSAGE_SCHEMA, TIMESTAMP_NTZ
from curbflow.sources.dataset import table_path
from curbflow.sources.topics import TopicFolder, Topics
from curbflow.streaming.job import StreamJob


@dataclass(frozen=True)
class Feed:
    """A fleet's topic, message schema, and pickup and drop-off timestamp field names."""

    fleet: str
    topic: str
    schema: StructType
    pickup_time: str
    dropoff_time: str

    @property
    def ride_fields(self) -> tuple[str, ...]:
        return self.pickup_time, self.dropoff_time, "pulocationid", "dolocationid"

    def position(self, name: str) -> int:
        return self.schema.names.index(name)

    def carries_message(self) -> Column:
        return F.col("topic") == self.topic


GREEN = Feed(
    "green",
    "green_tripdata",
    GREEN_MESSAGE_SCHEMA,
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
)
FHV = Feed(
    "fhv", "fhv_tripdata", FHV_MESSAGE_SCHEMA, "pickup_datetime", "dropoff_datetime"
)
FEEDS = (GREEN, FHV)
FEED_TOPICS = tuple(feed.topic for feed in FEEDS)

MESSAGE_ID = ("topic", "partition_id", "msg_offset")

# Error codes for messages that can't be decoded.
NULL_VALUE = "null_value"
BAD_UTF8 = "bad_utf8"


def parse_messages(
    messages: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Parse streaming or batch messages into rows of any flat ``schema``, preceded by ``passthrough_cols``.

    Fields are mapped by position and strings are left unchanged. Missing fields and invalid numbers or
    timestamps become null.
    """
    parsed_cols = (
        parse_leniently(F.get("fields", position), field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    )
    return _with_fields(messages, len(schema)).select(*passthrough_cols, *parsed_cols)


def parse_rides(messages: DataFrame) -> DataFrame:
    """Extract timestamps and raw location ids from both feeds in one pass, using each feed's schema."""
    positions = [
        [feed.position(name) for name in feed.ride_fields] for feed in (GREEN, FHV)
    ]
    pickup, dropoff, pickup_id, dropoff_id = (
        F.get(
            "fields",
            F.when(GREEN.carries_message(), green_position).otherwise(fhv_position),
        )
        for green_position, fhv_position in zip(*positions, strict=True)
    )
    feed_messages = messages.filter(F.col("topic").isin(*FEED_TOPICS))
    return _with_fields(feed_messages, needed=max(map(max, positions)) + 1).select(
        *MESSAGE_ID,
        "arrived_at",
        parse_strictly(pickup, TIMESTAMP_NTZ).alias("pickup_time"),
        parse_strictly(dropoff, TIMESTAMP_NTZ).alias("dropoff_time"),
        pickup_id.alias("pulocationid"),
        dropoff_id.alias("dolocationid"),
    )


def _with_fields(messages: DataFrame, needed: int) -> DataFrame:
    return with_column_evaluated_once(
        messages, "fields", split_message(F.col("msg_value"), needed)
    )


def decoding_error() -> Column:
    value = F.col("msg_value")
    return F.when(value.isNull(), NULL_VALUE).when(~is_utf8(value), BAD_UTF8)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message value as UTF-8, reporting any decoding error in ``status``."""
    return messages.select(
        *MESSAGE_ID,
        F.try_validate_utf8(F.col("msg_value").cast("string")).alias("value_text"),
        decoding_error().otherwise("ok").alias("status"),
    )


def run_tail(
    job: StreamJob, source: Topics, topics: tuple[str, ...] = FEED_TOPICS
) -> DataFrame:
    """Tail topics as text. Messages that can't be decoded are flagged and don't fail the job."""
    return job.result(
        job.append("messages", decode_messages(source.subscribe(*topics)))
    )


def run_parser(job: StreamJob, source: Topics, feed: Feed) -> DataFrame:
    """Parse every message of a feed into typed columns and append it to a table."""
    parsed = parse_messages(source.subscribe(feed.topic), feed.schema)
    return job.result(job.append(f"{feed.fleet}_rows", parsed))


def recorded_topics(spark: SparkSession, data_dir: str) -> TopicFolder:
    return TopicFolder(spark, table_path(data_dir, "topic_message"))


def topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded text of every message in both feeds."""
    return run_tail(StreamJob.replay(spark), recorded_topics(spark, data_dir))


def stream_parse_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message in the green feed into a typed row."""
    return run_parser(StreamJob.replay(spark), recorded_topics(spark, data_dir), GREEN)


def stream_parse_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message in the for-hire feed into a row of string columns."""
    return run_parser(StreamJob.replay(spark), recorded_topics(spark, data_dir), FHV)
