"""Keyed message topics backed by Kafka or a Parquet folder.

Both backends return :data:`curbflow.schemas.MESSAGE_SCHEMA` rows and accept rows of ``topic``,
``msg_key`` and ``msg_value``, so any job can run on either. Streaming writes also include the
position columns from :func:`derive_message_position`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbflow.schemas import (
    BIGINT,
    BYTES,
    MESSAGE_SCHEMA,
    TEXT,
    TIMESTAMP_NTZ,
    extend_schema,
)
from curbflow.sources.filesystem import (
    Location,
    file_stream_reader,
    escape_glob,
    to_stream_path,
)

POSITION_COLUMNS = ("partition_id", "msg_offset")

# Lineage columns that TopicFolder stores for messages published from files.
ORIGIN_COLUMNS = {"file_path": TEXT, "byte_pos": BIGINT}


class Topics(Protocol):
    def read(self, *topics: str) -> DataFrame:
        """Read the messages currently in the topics as a batch."""

    def subscribe(self, *topics: str) -> DataFrame:
        """Stream the topics from their earliest offsets. Defaults to all topics if none are given."""

    def publish(self, messages: DataFrame) -> None:
        """Send each message to its topic, and fail unless every write is acknowledged."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that sends each message to its topic."""


def derive_message_position() -> dict[str, Column]:
    """Derive the partition and offset for a stage that emits one message per input message.

    The input offset is preserved and the partition ID is a hash of the input topic and partition, so
    the position is stable across batches and replays.
    """
    return {
        "partition_id": F.xxhash64("topic", "partition_id"),
        "msg_offset": F.col("msg_offset"),
    }


@dataclass(frozen=True)
class RenamedTopics:
    """Adapter that redirects a job to other topics. ``names`` maps logical topic names to physical ones."""

    topics: Topics
    names: Mapping[str, str]

    def __post_init__(self):
        if len(set(self.names.values())) < len(self.names):
            raise ValueError(f"two topics can't have one name: {dict(self.names)}")

    def read(self, *topics: str) -> DataFrame:
        return self._known_as(self.topics.read, topics)

    def subscribe(self, *topics: str) -> DataFrame:
        return self._known_as(self.topics.subscribe, topics)

    def publish(self, messages: DataFrame) -> None:
        self.topics.publish(messages.replace(dict(self.names), subset="topic"))

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return self.topics.writer(messages.replace(dict(self.names), subset="topic"))

    def _known_as(
        self, read_fn: Callable[..., DataFrame], topics: Sequence[str]
    ) -> DataFrame:
        physical_to_logical = {self.names.get(topic, topic): topic for topic in topics}
        return read_fn(*physical_to_logical).replace(
            physical_to_logical, subset="topic"
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka topics accessed through Spark's ``spark-sql-kafka-0-10`` connector.

    ``options`` are passed to the connector. Set ``minPartitions`` to spread a hot partition across
    tasks, and ``maxOffsetsPerTrigger`` to limit the micro-batch size. Kafka writes are at-least-once:
    a retried task resends its messages.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, *topics: str) -> dict[str, str]:
        subscription = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            "startingOffsets": "earliest",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            **self.options,
        }

    def read(self, *topics: str) -> DataFrame:
        return from_kafka(
            self.spark.read.load(format="kafka", **self.read_options(*topics))
        )

    def subscribe(self, *topics: str) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self.read_options(*topics))
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka(messages).write.save(
            format="kafka", mode="append", **self.write_options()
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema. ``arrived_at`` is local time in the session time zone."""
    return kafka_df.select(
        F.col("partition").cast(BIGINT).alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast(TIMESTAMP_NTZ).alias("arrived_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    return _as_bytes(messages).toDF("key", "value", "topic")


@dataclass(frozen=True)
class TopicFolder:
    """Parquet-backed topics, used to replay recorded messages or as a substitute for a broker.

    Populate a folder either with any number of batch publishes or with a single :meth:`writer`, which
    provides exactly-once delivery. ``files_per_batch`` limits a subscriber's micro-batch size.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self, *topics: str) -> DataFrame:
        return self.read_with_origin(*topics).select(*MESSAGE_SCHEMA.names)

    def read_with_origin(self, *topics: str) -> DataFrame:
        """Read messages with their source ``file_path`` and ``byte_pos``, where available."""
        messages = self.spark.read.schema(
            extend_schema(MESSAGE_SCHEMA, **ORIGIN_COLUMNS)
        ).parquet(self.path)
        return messages.filter(F.col("topic").isin(*topics))

    def subscribe(self, *topics: str) -> DataFrame:
        reader = file_stream_reader(self.spark).schema(MESSAGE_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        messages = reader.parquet(to_stream_path(self.spark, self.path))
        return messages.filter(F.col("topic").isin(*topics)) if topics else messages

    def publish(self, messages: DataFrame) -> None:
        if Location(self.spark, f"{self.path}/_spark_metadata").exists():
            raise ValueError(
                f"a stream writes {self.path}, so readers would not see these messages"
            )
        # Give each write task its own partition ID so that (partition, offset) is unique.
        output_df = _as_bytes(
            messages, *(name for name in ORIGIN_COLUMNS if name in messages.columns)
        ).withColumns(
            {
                "partition_id": F.xxhash64(F.lit(uuid4().hex), F.spark_partition_id()),
                "msg_offset": F.monotonically_increasing_id(),
                "arrived_at": F.localtimestamp(),
            }
        )
        output_df.write.partitionBy("topic").parquet(self.path, mode="append")

    def publish_once(self, messages: DataFrame, staging_dir: str) -> None:
        """Publish messages that already have a partition and offset, idempotently per ``staging_dir``.

        All messages are staged first, then moved into place file by file. A retry moves only the remaining files.
        """
        if not Location(self.spark, f"{staging_dir}/_SUCCESS").exists():
            writer = _stamped(messages).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.partitionBy("topic").parquet(staging_dir, mode="overwrite")
        for staged_path in Location(
            self.spark, f"{escape_glob(staging_dir)}/topic=*/*.parquet"
        ).matches():
            _, topic_dir, file_name = staged_path.rsplit("/", 2)
            Location(self.spark, staged_path).move_to(
                Location(self.spark, f"{self.path}/{topic_dir}/{file_name}")
            )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        # Create the folder up front so downstream stages can subscribe before the first message arrives.
        Location(self.spark, self.path).make_folder()
        return (
            _stamped(messages)
            .writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", self.path)
        )


def _stamped(messages: DataFrame) -> DataFrame:
    return _as_bytes(messages, *POSITION_COLUMNS).withColumn(
        "arrived_at", F.localtimestamp()
    )


def _as_bytes(messages: DataFrame, *extra_columns: str) -> DataFrame:
    return messages.select(
        F.col("msg_key").cast(BYTES),
        F.col("msg_value").cast(BYTES),
        "topic",
        *extra_columns,
    )
