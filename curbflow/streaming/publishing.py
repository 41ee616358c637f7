"""Publish CSV files and tables as messages."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.functions.csv_fields import quote, unquote, split_raw_fields
from curbflow.functions.evaluation import with_column_evaluated_once
from curbflow.functions.times import format_timestamp
from curbflow.functions.values import parse_strictly
from curbflow.functions.wire import SEPARATOR, join_fields, message_text
from curbflow.operators.intake import (
    IngestionReport,
    ingestion_counts,
    log_ingestion_report,
)
from curbflow.operators.records import is_record, well_formed_records
from curbflow.schemas import FHV_TRIP_SCHEMA, TIMESTAMP_NTZ
from curbflow.sources.dataset import resolve_raw_source, read_table
from curbflow.sources.lines import read_first_lines, read_lines
from curbflow.sources.scratch import materialize, create_temp_folder
from curbflow.sources.topics import TopicFolder, Topics
from curbflow.streaming.feeds import FEED_TOPICS, FEEDS, FHV


def records_to_messages(lines: DataFrame) -> DataFrame:
    """Convert each well-formed record of any width to a message for its ``topic``, keyed by its first field."""
    return well_formed_records(lines).select(
        "topic",
        "file_path",
        "byte_pos",
        F.get("fields", 0).alias("msg_key"),
        join_fields(F.col("fields")).alias("msg_value"),
    )


def lines_to_publish(
    spark: SparkSession, sources: Mapping[str, str], limit: int | None = None
) -> DataFrame:
    """Union the lines of all sources, tagged with their ``topic``, so they can be published in one write.

    With ``limit``, read only the header and the first ``limit`` records of each file.
    """

    def read_source(source: str) -> DataFrame:
        return (
            read_lines(spark, source)
            if limit is None
            else read_first_lines(spark, source, is_record(), limit)
        )

    topic_dfs = (
        read_source(source).withColumn("topic", F.lit(topic))
        for topic, source in sources.items()
    )
    return reduce(DataFrame.unionByName, topic_dfs)


def publish_files(
    spark: SparkSession,
    sources: Mapping[str, str],
    target: Topics,
    limit: int | None = None,
    keyed: bool = True,
) -> dict[str, IngestionReport]:
    """Publish each source's records to its topic. ``limit`` caps the records per file for a smoke test.

    The message key is the vendor or base. Vendor cardinality is low, so a broker puts most messages in two
    or three partitions. With ``keyed=False``, it distributes them evenly.
    """
    lines = lines_to_publish(spark, sources, limit)
    lines = lines if limit is None else materialize(lines)
    messages = records_to_messages(lines)
    target.publish(messages if keyed else messages.withColumn("msg_key", F.lit(None)))
    counts = {
        topic: metrics
        for topic, *metrics in lines.groupBy("topic").agg(*ingestion_counts()).collect()
    }
    return {
        topic: log_ingestion_report(
            lines.filter(F.col("topic") == topic), topic, *counts.get(topic, (0, 0, 0))
        )
        for topic in sources
    }


def rows_to_messages(
    df: DataFrame, topic: str, quoted: bool = False, kept: Sequence[str] = ()
) -> DataFrame:
    """Serialize streaming or batch rows as messages keyed by the first column. The ``kept`` columns pass through.

    The plain format writes nulls as empty strings and does no escaping. The ``quoted`` format preserves nulls,
    empty strings and embedded separators, and can be read with :func:`parse_quoted`.
    """
    string_cols = [
        (
            format_timestamp(F.col(field.name))
            if field.dataType == TIMESTAMP_NTZ
            else F.col(field.name).cast("string")
        )
        for field in df.schema
        if field.name not in kept
    ]
    serialized_cols = map(quote, string_cols) if quoted else string_cols
    return df.select(
        F.lit(topic).alias("topic"),
        string_cols[0].alias("msg_key"),
        join_fields(F.array(*serialized_cols)).alias("msg_value"),
        *kept,
    )


def parse_quoted(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse quoted-format messages back into their original rows, alongside the raw ``value_text``."""
    decoded = messages.select(message_text(F.col("msg_value")).alias("value_text"))
    with_fields = with_column_evaluated_once(
        decoded, "written", split_raw_fields(F.col("value_text"), SEPARATOR)
    )
    parsed_cols = (
        parse_strictly(unquote(F.get("written", position)), field.dataType).alias(
            field.name
        )
        for position, field in enumerate(schema)
    )
    return with_fields.select("value_text", *parsed_cols)


def as_text(messages: DataFrame, *kept: str) -> DataFrame:
    key, value = (message_text(F.col(name)) for name in ("msg_key", "msg_value"))
    return messages.select(*kept, key.alias("key_text"), value.alias("value_text"))


def feed_sources(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Map each feed's topic to its source files in the dataset."""
    return {
        feed.topic: resolve_raw_source(spark, data_dir, f"{feed.fleet}_csv")
        for feed in FEEDS
    }


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the green and for-hire files and return the contents of both topics."""
    topics = TopicFolder(spark, create_temp_folder(spark))
    publish_files(spark, feed_sources(spark, data_dir), topics)
    return as_text(topics.read(*FEED_TOPICS), "topic")


def head_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each file's first five records as a smoke test and return the messages with their source positions."""
    topics = TopicFolder(spark, create_temp_folder(spark))
    publish_files(spark, feed_sources(spark, data_dir), topics, limit=5)
    return as_text(
        topics.read_with_origin(*FEED_TOPICS), "topic", "file_path", "byte_pos"
    )


def quoted_message_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the for-hire trips in the quoted format and parse them back from the topic."""
    topics = TopicFolder(spark, create_temp_folder(spark))
    topic = f"{FHV.topic}_quoted"
    topics.publish(
        rows_to_messages(read_table(spark, data_dir, "fhv_trip"), topic, quoted=True)
    )
    return parse_quoted(topics.read(topic), FHV_TRIP_SCHEMA)
