"""Clean the streaming feeds: deduplicate resent rides and route invalid messages to a dead-letter table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from curbflow.functions.evaluation import let
from curbflow.functions.values import parse_strictly, get_fast_path_pattern
from curbflow.functions.wire import SEPARATOR, split_message, message_text
from curbflow.schemas import TEXT, TIMESTAMP_NTZ
from curbflow.sources.topics import TopicFolder, Topics, derive_message_position
from curbflow.streaming.feeds import (
    FEED_TOPICS,
    FEEDS,
    MESSAGE_ID,
    Feed,
    decoding_error,
    parse_messages,
    recorded_topics,
)
from curbflow.streaming.job import StreamJob

CLEAN_TOPICS = {topic: f"{topic}_clean" for topic in FEED_TOPICS}


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by topic and text, regardless of how far apart the duplicates arrive.

    The state store holds a 32-byte digest instead of each full value. A stuck producer may resend one
    message indefinitely, and streaming deduplication happens only after the shuffle, so each task
    first drops duplicates locally.
    """
    digest = F.unhex(F.sha2(F.concat_ws(" ", "topic", "msg_value"), 256))
    with_position = messages.where(F.col("msg_value").isNotNull()).withColumns(
        derive_message_position()
    )
    decoded = with_position.select(
        *MESSAGE_ID, "msg_key", message_text(F.col("msg_value")).alias("msg_value")
    )
    locally_deduped = decoded.withColumn("digest", digest).where(
        ~_is_duplicate_in_batch(F.col("digest"))
    )
    return locally_deduped.dropDuplicates(["digest"]).drop("digest")


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their raw bytes so they can be fixed and republished."""
    reason = F.coalesce(
        *(
            F.when(feed.carries_message(), _first_validation_error(feed))
            for feed in FEEDS
        )
    )
    with_reason = messages.select(
        *MESSAGE_ID, reason.alias("reason"), "arrived_at", "msg_key", "msg_value"
    )
    return with_reason.where(F.col("reason").isNotNull())


def parse_valid_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's messages that pass validation."""
    valid_messages = messages.where(
        feed.carries_message() & _first_validation_error(feed).isNull()
    )
    return parse_messages(valid_messages, feed.schema, *MESSAGE_ID)


def _is_duplicate_in_batch(digest: Column) -> Column:
    """Flag digests already seen in the same Arrow batch. Only the digests are serialized to Python."""
    return F.pandas_udf(
        lambda digests: digests.duplicated(), "boolean"
    ).asNondeterministic()(digest)


def _first_validation_error(feed: Feed) -> Column:
    """Return a feed message's first validation error, or null if it is valid. Any field may be empty."""
    field_types = {field.name: field.dataType for field in feed.schema}
    numeric_types = {
        name: data_type for name, data_type in field_types.items() if data_type != TEXT
    }
    time_types = {feed.pickup_time: TIMESTAMP_NTZ, feed.dropoff_time: TIMESTAMP_NTZ}

    def any_invalid(fields: Column, expected_types: dict[str, DataType]) -> Column:
        texts = (
            (fields[feed.position(name)], data_type)
            for name, data_type in expected_types.items()
        )
        return reduce(
            or_,
            (
                (text != "") & parse_strictly(text, type_).isNull()
                for text, type_ in texts
            ),
        )

    def validate_fields(fields: Column) -> Column:
        error = (
            F.when(F.size(fields) < len(field_types), "too_few_fields")
            .when(F.size(fields) > len(field_types), "too_many_fields")
            .when(any_invalid(fields, time_types), "bad_time")
        )
        return (
            error.when(any_invalid(fields, numeric_types), "bad_number")
            if numeric_types
            else error
        )

    value = F.col("msg_value")
    pattern = SEPARATOR.join(
        f"(?>{get_fast_path_pattern(type_)}|)"
        for type_ in (field_types | time_types).values()
    )
    matches_fast_path = value.cast("string").rlike(rf"\A{pattern}\z")
    return decoding_error().when(
        ~matches_fast_path, let(split_message(value), validate_fields)
    )


def run_deduplication(
    job: StreamJob, source: Topics, target: Topics | None = None
) -> DataFrame:
    """Deduplicate each feed into its ``_clean`` topic in ``target``, which defaults to a job subfolder."""
    target = target or TopicFolder(job.spark, job.path("clean"))
    deduped = deduplicate_messages(source.subscribe(*FEED_TOPICS)).replace(
        CLEAN_TOPICS, subset="topic"
    )
    job.run([job.publish("clean", deduped, target)])
    return target.read(*CLEAN_TOPICS.values())


def run_dead_letters(job: StreamJob, source: Topics) -> DataFrame:
    """Write each message once, as a parsed row for its fleet or as a dead letter. Return the dead letters."""
    valid_outputs = [
        job.append(
            f"sound_{feed.fleet}_rows",
            parse_valid_messages(source.subscribe(feed.topic), feed),
        )
        for feed in FEEDS
    ]
    dead_letter_output = job.append(
        "dead_letters", dead_letters(source.subscribe(*FEED_TOPICS))
    )
    job.run([*valid_outputs, dead_letter_output])
    return dead_letter_output.read()


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated values of the recorded feeds, each with its source topic name."""
    deduped = run_deduplication(
        StreamJob.replay(spark), recorded_topics(spark, data_dir)
    )
    source_topics = {clean_topic: topic for topic, clean_topic in CLEAN_TOPICS.items()}
    decoded = deduped.select(
        "topic", message_text(F.col("msg_value")).alias("value_text")
    )
    return decoded.replace(source_topics, subset="topic")


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and rejection reason of each invalid message in the recorded feeds."""
    invalid_messages = run_dead_letters(
        StreamJob.replay(spark), recorded_topics(spark, data_dir)
    )
    return invalid_messages.select(*MESSAGE_ID, "reason")
