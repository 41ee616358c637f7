"""Manage a streaming job's sinks, checkpoints and query lifecycle."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbflow.session import temporary_settings
from curbflow.sources.scratch import create_temp_folder
from curbflow.sources.topics import Topics
from curbflow.sources.versioned import VersionedTable

TRIGGER_INTERVAL = "5 seconds"
POLL_SECONDS = 0.05

# No job drops late messages, so state is unbounded. RocksDB stores it on disk instead of the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Output:
    """A streaming query that is ready to start. ``read`` returns the output written so far.

    ``after_batches`` is called from the polling thread whenever the query has completed new batches.
    """

    name: str
    stream: DataFrame
    mode: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame] | None = None
    after_batches: Callable[[int], None] | None = None


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores outputs and checkpoints in ``folder`` and resumes from them on restart.

    It triggers a batch every ``interval`` until stopped or, with ``drain``, runs until all available input
    is processed. With ``display_rows``, it also prints that many rows of each written batch.
    With ``peek``, it starts no queries and only reads what another process has written so far.
    """

    spark: SparkSession
    folder: str
    interval: str = TRIGGER_INTERVAL
    drain: bool = False
    display_rows: int = 0
    peek: bool = False

    @classmethod
    def replay(cls, spark: SparkSession, display_rows: int = 0) -> "StreamJob":
        """Create a job in a temporary folder that processes its input once from the beginning."""
        return cls(
            spark, create_temp_folder(spark), drain=True, display_rows=display_rows
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def append(self, name: str, df: DataFrame) -> Output:
        """Append every row to a Parquet table, exactly once."""
        path = self.path(name)
        writer = df.writeStream.format("parquet").option("path", path)
        reader = self.spark.read.schema(df.schema)
        modified_ms, last_shown_ms = F.unix_millis(
            "_metadata.file_modification_time"
        ), int(time.time() * 1000)

        def show_new_files(batch_id: int) -> None:
            nonlocal last_shown_ms
            new_rows = reader.parquet(path).filter(modified_ms > last_shown_ms)
            last_shown_ms = new_rows.agg(F.max(modified_ms)).first()[0] or last_shown_ms
            self._show(name, batch_id, new_rows)

        display_callback = show_new_files if self.display_rows else None
        return Output(
            name, df, "append", writer, lambda: reader.parquet(path), display_callback
        )

    def upsert(self, name: str, aggregate: DataFrame, keys: Sequence[str]) -> Output:
        """Upsert an aggregate into a keyed table. Each batch writes only the groups that changed."""
        table = VersionedTable(self.spark, self.path(name), aggregate.schema, keys)
        writer = aggregate.writeStream.foreachBatch(
            self._storing(name, table, table.merge)
        )
        return Output(name, aggregate, "update", writer, table.read)

    def snapshot(self, name: str, aggregate: DataFrame) -> Output:
        """Write a full snapshot of a small aggregate after each batch."""
        table = VersionedTable(self.spark, self.path(name), aggregate.schema)
        writer = aggregate.writeStream.foreachBatch(
            self._storing(name, table, table.replace)
        )
        return Output(name, aggregate, "complete", writer, table.read)

    def publish(self, name: str, messages: DataFrame, topics: Topics) -> Output:
        return Output(name, messages, "append", topics.writer(messages))

    def for_each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> Output:
        """Pass each batch and its id to ``handler``, which must be idempotent because batches can be replayed."""
        return Output(name, df, "append", df.writeStream.foreachBatch(handler))

    def run(self, *stages: Sequence[Output]) -> None:
        """Run stages of outputs, where a stage may read the output of earlier stages.

        By default, all stages run concurrently until any query terminates. With ``drain``, each stage
        completes before the next starts. If a query fails, the others are stopped and its error is raised.
        """
        if self.peek:
            return
        if not self.drain:
            stages = ([output for stage in stages for output in stage],)
        for stage in stages:
            queries = []
            try:
                for output in stage:
                    queries.append(self._start(output))
                self._wait(stage, queries)
            finally:
                for query in queries:
                    query.stop()

    def result(self, output: Output) -> DataFrame:
        """Run a single output until it terminates and return the rows it has written."""
        self.run([output])
        return output.read()

    def _storing(
        self,
        name: str,
        table: VersionedTable,
        write_batch: Callable[[DataFrame, int], None],
    ) -> Callable[[DataFrame, int], None]:
        def write_and_show(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, batch_id)
            if self.display_rows:
                self._show(name, batch_id, table.written_in(batch_id))

        return write_and_show

    def _show(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Print written rows with untruncated values. Spark's console sink would collect them all to the driver."""
        print(f"{name}, batch {batch_id}: {df.count()} rows")
        df.show(self.display_rows, truncate=False)

    def _start(self, output: Output) -> StreamingQuery:
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        writer = output.writer.outputMode(output.mode).trigger(**trigger)
        with temporary_settings(self.spark, _missing_settings(self.spark)):
            return writer.start(
                checkpointLocation=self.path(f"checkpoints/{output.name}")
            )

    def _wait(self, outputs: Sequence[Output], queries: list[StreamingQuery]) -> None:
        stop_condition = all if self.drain else any
        handled_batch_ids = {}
        while True:
            is_done = stop_condition([_has_terminated(query) for query in queries])
            for output, query in zip(outputs, queries):
                progress = output.after_batches and query.lastProgress
                # An idle query reports the id of the next batch, which hasn't started yet.
                last_batch_id = progress and progress.batchId - (
                    "addBatch" not in progress.durationMs
                )
                if progress and last_batch_id > handled_batch_ids.get(output.name, -1):
                    handled_batch_ids[output.name] = last_batch_id
                    output.after_batches(last_batch_id)
            if is_done:
                return
            time.sleep(POLL_SECONDS)


def _missing_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults for state settings the session hasn't set. A checkpoint keeps its first run's values."""
    defaults = dict(STATE_STORE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Spark never coalesces state partitions, and the default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def _has_terminated(query: StreamingQuery) -> bool:
    """Return whether the query has terminated, raising its exception if it failed."""
    if query.isActive:
        return False
    query.awaitTermination()
    return True
