"""Archive all live topics by arrival date, with retention and compaction.

Data files are immutable. Each write goes to a new folder and is committed once a small versioned index
references it, so an interruption never loses or duplicates a retained message.
"""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from curbflow.schemas import BIGINT, MESSAGE_SCHEMA, TEXT, columns, extend_schema
from curbflow.sources.filesystem import Location, escape_glob
from curbflow.sources.topics import Topics
from curbflow.sources.versioned import VersionedTable
from curbflow.streaming.feeds import recorded_topics
from curbflow.streaming.job import StreamJob

log = logging.getLogger(__name__)

RETENTION_DAYS = 30
MAINTENANCE_INTERVAL_BATCHES = 720

# Fixed current time used for maintenance when replaying a dataset.
DATASET_NOW = datetime(2019, 2, 15)

TOPIC_DAY_KEY = ["topic", "arrival_date"]
ARCHIVED_MESSAGE_SCHEMA = extend_schema(MESSAGE_SCHEMA, arrival_date=DateType())
# Each topic and day has one row per ``part`` (data folder), plus a row with a null part for expired messages.
INDEX_SCHEMA = columns(
    topic=TEXT, arrival_date=DateType(), part=TEXT, messages=BIGINT, batch_id=BIGINT
)


class TopicArchive:
    """A message archive stored in ``folder``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.data = spark, f"{folder}/data"
        self.index = VersionedTable(spark, f"{folder}/index", INDEX_SCHEMA)
        self._made: dict[str, set[str]] = {}

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it has already been archived."""
        index = self.index.read()
        if index.filter(F.col("batch_id") >= batch_id).isEmpty():
            dated_messages = messages.withColumn(
                "arrival_date", F.col("arrived_at").cast("date")
            )
            self.index.replace(index.unionByName(self._write(dated_messages, batch_id)))

    def upkeep(self, now: datetime, keep_days: int = RETENTION_DAYS) -> None:
        """Expire days that ended at least ``keep_days`` days before ``now``, and compact the rest.

        Obsolete parts are deleted only if this instance wrote them. Those from earlier runs are
        logged for external cleanup.
        """
        index = self.index.read()
        is_expired = F.isnull("part") | (
            F.col("arrival_date") < (now - timedelta(days=keep_days)).date()
        )
        is_fragmented = F.count("part").over(Window.partitionBy(TOPIC_DAY_KEY)) > 1
        plan = index.withColumn(
            "step",
            F.when(is_expired, "drop").when(is_fragmented, "merge").otherwise("keep"),
        )
        obsolete_parts = (
            plan.filter("step <> 'keep' AND part IS NOT NULL")
            .select("part", "step")
            .collect()
        )
        if not obsolete_parts:
            return

        expired = plan.filter("step = 'drop'").groupBy(TOPIC_DAY_KEY)
        expired = expired.agg(
            F.sum("messages").alias("messages"), F.max("batch_id").alias("batch_id")
        )
        messages_to_compact = self._read_parts(
            [part for part, action in obsolete_parts if action == "merge"]
        )
        compacted = self._write(
            messages_to_compact, index.agg(F.max("batch_id")).first()[0]
        )
        unchanged = plan.filter("step = 'keep'").drop("step")
        self.index.replace(
            unchanged.unionByName(compacted).unionByName(
                expired, allowMissingColumns=True
            )
        )
        self._remove({part for part, _ in obsolete_parts})

    def read(self) -> DataFrame:
        """Return the retained messages with their ``arrival_date``."""
        return self._read_parts(
            [row.part for row in self.index.read().select("part").dropna().collect()]
        )

    def summary(self) -> DataFrame:
        """Return the total archived count and the retained count, bytes and arrival range per topic and day."""
        size_bytes = sum(
            F.coalesce(F.length(name), F.lit(0)).cast(BIGINT)
            for name in ("msg_key", "msg_value")
        )
        retained_stats = (
            self.read()
            .groupBy(TOPIC_DAY_KEY)
            .agg(
                F.count("*").alias("kept_messages"),
                F.sum(size_bytes).alias("kept_bytes"),
                F.min("arrived_at").alias("first_arrival"),
                F.max("arrived_at").alias("last_arrival"),
            )
        )
        archived_counts = (
            self.index.read()
            .groupBy(TOPIC_DAY_KEY)
            .agg(F.sum("messages").alias("archived_messages"))
        )
        return archived_counts.join(retained_stats, TOPIC_DAY_KEY, "left").fillna(0)

    def _write(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Write one new part per topic and day, in evenly sized files, and return their index rows."""
        write_id = uuid4().hex
        rebalanced_df = messages.withColumn("day", _day_folder_name()).hint(
            "rebalance", "day"
        )
        rebalanced_df.write.partitionBy("day").parquet(f"{self.data}/{write_id}")
        child_names = Location(self.spark, f"{self.data}/{write_id}").child_names()
        self._made[write_id] = {
            f"{write_id}/{name}" for name in child_names if name.startswith("day=")
        }

        counts = (
            self._read_parts(list(self._made[write_id]))
            .groupBy(TOPIC_DAY_KEY)
            .agg(F.count("*").alias("messages"))
        )
        part_path = F.concat(F.lit(f"{write_id}/day="), _day_folder_name())
        return counts.withColumns(
            {"part": part_path, "batch_id": F.lit(batch_id).cast(BIGINT)}
        )

    def _read_parts(self, parts: list[str]) -> DataFrame:
        paths = (escape_glob(f"{self.data}/{part}") for part in parts)
        return self.spark.read.schema(ARCHIVED_MESSAGE_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def _remove(self, obsolete_parts: set[str]) -> None:
        for part in obsolete_parts.difference(*self._made.values()):
            log.warning("%s/%s is no longer in use and may be deleted", self.data, part)
        for write_id, parts in list(self._made.items()):
            for relative_path in (
                [write_id] if parts <= obsolete_parts else parts & obsolete_parts
            ):
                Location(self.spark, f"{self.data}/{relative_path}").remove()
            parts -= obsolete_parts
            if not parts:
                del self._made[write_id]


def _day_folder_name() -> Column:
    """Build a folder name from the arrival date and a topic hash, since topic names may not be path-safe."""
    return F.concat_ws("-", "arrival_date", F.md5("topic"))


def run_archive(
    job: StreamJob,
    source: Topics,
    now: Callable[[], datetime] = datetime.now,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Archive all topics and return the archive summary. Maintenance runs roughly hourly and at the end."""
    archive = TopicArchive(job.spark, job.path("archive"))

    def archive_batch(batch: DataFrame, batch_id: int) -> None:
        archive.add(batch, batch_id)
        if (batch_id + 1) % MAINTENANCE_INTERVAL_BATCHES == 0:
            archive.upkeep(now(), keep_days)

    job.run([job.for_each_batch("archive", source.subscribe(), archive_batch)])
    if not job.peek:
        archive.upkeep(now(), keep_days)
    return archive.summary()


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all recorded topics and return the daily summary, with retention applied as of 2019-02-15."""
    return run_archive(
        StreamJob.replay(spark), recorded_topics(spark, data_dir), lambda: DATASET_NOW
    )
