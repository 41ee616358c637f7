"""Incremental exact deduplication of a corpus, using stateful streaming with built-in operators.

Two streaming queries are chained. The first records a digest and a *locator* (file and row) for every new
document. The second keeps one entry per digest in RocksDB, with no expiry: the smallest id, the row count,
and the locator of the first text seen. When a digest repeats (a *hit*), both texts are fetched by their
locators and compared in full. The state therefore holds no text, and a hash collision never drops a document.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.llm.words import text_or_empty
from curbflow.operators.joins import broadcast_if_small, join_lookup, salted_join
from curbflow.session import temporary_settings
from curbflow.sources.dataset import table_path
from curbflow.sources.filesystem import Location, file_stream_reader, to_stream_path
from curbflow.sources.scratch import materialize, create_temp_folder, temporary_folder

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Micro-batches are large and infrequent, so executors keep only their active state stores open.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

# If hits span at most this many files, read only those files. Otherwise scan the whole source.
MAX_LISTED_FILES = 1000

_ROW_LOCATION_COLUMNS = ["file", "row"]
_SCHEMAS = {
    "arrivals": "doc_id long, text_sha256 string, key binary, file string, row long",
    "hits": "key binary, keeper struct<no_id boolean, doc_id long, file string, row long>, group_size long",
    "checks": "key binary, doc_id long, file string, row long, other_text string",
}


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces for speed."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


class StreamingDeduplicator:
    """Deduplicates ``source``, a Parquet file or an append-only folder of Parquet files.

    ``folder`` holds the state and checkpoints, so a new instance can resume. ``key_bytes`` is the length of
    the SHA-256 prefix used as the state key. Shorter keys shrink the state and collide more often, without
    affecting results. ``batch_bytes`` is how many source bytes to read per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        key_bytes: int = 32,
        batch_bytes: int = 2**40,
    ):
        self.spark = spark
        self.source = source
        self.folder = folder
        self.key_bytes = key_bytes
        self.batch_bytes = batch_bytes
        self._schema = spark.read.parquet(source).schema
        for name in _SCHEMAS:
            Location(spark, f"{folder}/{name}").make_folder()

    def catch_up(self) -> "StreamingDeduplicator":
        """Ingest all unprocessed files, regardless of age. Call again to resume after an interruption."""
        self._drain("arrivals", self._digests(), "append", self._store_arrivals)
        first_seen = F.min_by(
            F.struct(*_ROW_LOCATION_COLUMNS), F.struct("batch", *_ROW_LOCATION_COLUMNS)
        )
        arrivals = self._stream(
            f"{self.folder}/arrivals", f"{_SCHEMAS['arrivals']}, batch long"
        )
        state = arrivals.groupBy("key").agg(
            *_duplicate_group_aggregates(), first_seen.alias("first")
        )
        with temporary_settings(self.spark, ROCKSDB_STATE_CONFIG):
            self._drain("state", state, "update", self._check_hits)
        return self

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every ingested row.

        Texts are compared after :func:`normalize_whitespace`, with null treated as empty. Each duplicate group
        keeps exactly one row: the one with the smallest id (nulls last), with ties broken by file and row.
        The result is independent of arrival order and batch boundaries.
        """
        return self._decided().select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated source rows with all their columns."""
        kept_locators = materialize(
            self._decided().filter("kept").select(*_ROW_LOCATION_COLUMNS)
        )
        docs = _select_with_row_location(
            self._read_source(self.spark), F.struct("*").alias("document")
        )
        return docs.join(
            broadcast_if_small(kept_locators), _ROW_LOCATION_COLUMNS, "left_semi"
        ).select("document.*")

    def _digests(self) -> DataFrame:
        source = to_stream_path(self.spark, self.source)
        docs = self._stream(source, self._schema, maxBytesPerTrigger=self.batch_bytes)
        digest = F.sha2(normalize_whitespace(text_or_empty()), 256).alias("text_sha256")
        key = F.unhex(F.substring("text_sha256", 1, 2 * self.key_bytes))
        return _select_with_row_location(
            docs, F.col("doc_id").cast("long"), digest
        ).withColumn("key", key)

    def _store_arrivals(self, arrivals: DataFrame, batch_id: int) -> None:
        self._store(arrivals, "arrivals", batch_id)

    def _check_hits(self, state_updates: DataFrame, batch_id: int) -> None:
        """For each repeated key, compare the text of every unchecked row with the key's first-seen text."""
        spark = state_updates.sparkSession
        with temporary_folder(spark) as temp_dir:
            hits = materialize(state_updates.filter(F.col("group_size") > 1), temp_dir)
            checked = self._stored(spark, "checks").filter(F.col("batch") < batch_id)
            candidates = join_lookup(
                self._stored(spark, "arrivals"),
                hits.select("key"),
                ["key"],
                F.struct(*_ROW_LOCATION_COLUMNS),
            )
            unchecked = candidates.join(
                checked, _ROW_LOCATION_COLUMNS, "left_anti"
            ).select("key", "doc_id", *_ROW_LOCATION_COLUMNS)
            locators = unchecked.withColumn("is_first", F.lit(False)).union(
                hits.select("key", F.lit(None), "first.*", F.lit(True))
            )
            texts = materialize(self._fetch(materialize(locators, temp_dir)), temp_dir)

            first_texts = texts.filter("is_first").select(
                "key", F.col("text").alias("first_text")
            )
            text_pairs = salted_join(
                texts.filter("NOT is_first"),
                first_texts,
                ["key"],
                F.struct(*_ROW_LOCATION_COLUMNS),
            )
            other_text = F.nullif("text", "first_text").alias("other_text")
            self._store(
                text_pairs.select("key", "doc_id", *_ROW_LOCATION_COLUMNS, other_text),
                "checks",
                batch_id,
            )
            self._store(hits.drop("first"), "hits", batch_id)

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Add the normalized ``text`` that each locator points to."""
        docs = _select_with_row_location(
            self._read_source(locators.sparkSession), text_or_empty()
        )
        files = [
            row["file"]
            for row in locators.select("file").distinct().take(MAX_LISTED_FILES + 1)
        ]
        if len(files) <= MAX_LISTED_FILES:
            docs = docs.filter(F.col("file").isin(files))
        return docs.join(
            broadcast_if_small(locators), _ROW_LOCATION_COLUMNS
        ).withColumn("text", normalize_whitespace(F.col("text")))

    def _decided(self) -> DataFrame:
        """Join ingested rows to their deduplication decisions. A row with a unique key is a group of one."""
        arrivals = self._stored(self.spark, "arrivals").drop("batch")
        decisions = broadcast_if_small(materialize(self._verdicts_of_hits()))
        return arrivals.join(decisions, _ROW_LOCATION_COLUMNS, "left").withColumns(
            {
                "keep_id": F.coalesce("keep_id", "doc_id"),
                "group_size": F.coalesce("group_size", F.lit(1)),
                "kept": F.coalesce("kept", F.lit(True)),
            }
        )

    def _verdicts_of_hits(self) -> DataFrame:
        """Resolve each repeated key from its latest state entry, or regroup by text on a hash collision."""
        checks = self._stored(self.spark, "checks").drop("batch")
        latest_aggs = (
            F.max_by(name, "batch").alias(name) for name in ("keeper", "group_size")
        )
        latest_state = self._stored(self.spark, "hits").groupBy("key").agg(*latest_aggs)
        collision_keys = (
            checks.filter(F.col("other_text").isNotNull()).select("key").distinct()
        )
        regrouped = (
            checks.join(collision_keys, "key")
            .groupBy("key", "other_text")
            .agg(*_duplicate_group_aggregates())
        )
        groups = regrouped.unionByName(
            latest_state.join(collision_keys, "key", "left_anti"),
            allowMissingColumns=True,
        )

        survivor = F.col("keeper")
        is_kept = (F.col("file") == survivor["file"]) & (
            F.col("row") == survivor["row"]
        )
        grouped = join_lookup(
            checks,
            materialize(groups),
            ["key", "other_text"],
            F.struct(*_ROW_LOCATION_COLUMNS),
        )
        return grouped.select(
            *_ROW_LOCATION_COLUMNS,
            survivor["doc_id"].alias("keep_id"),
            "group_size",
            is_kept.alias("kept"),
        )

    def _stream(
        self, path: str, schema: StructType | str, **options: object
    ) -> DataFrame:
        return (
            file_stream_reader(self.spark)
            .schema(schema)
            .options(**options)
            .parquet(path)
        )

    def _drain(
        self,
        name: str,
        stream: DataFrame,
        mode: str,
        sink: Callable[[DataFrame, int], None],
    ) -> None:
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(sink)
            .trigger(availableNow=True)
        )
        writer.start(
            checkpointLocation=f"{self.folder}/progress/{name}"
        ).awaitTermination()

    def _read_source(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._schema).parquet(self.source)

    def _store(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Overwrite the batch's partition, so that replaying a batch after a restart is idempotent."""
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch_id}")

    def _stored(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.schema(f"{_SCHEMAS[name]}, batch long").parquet(
            f"{self.folder}/{name}"
        )


def _duplicate_group_aggregates() -> list[Column]:
    sort_key = F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", *_ROW_LOCATION_COLUMNS
    )
    return [F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")]


def _select_with_row_location(docs: DataFrame, *columns: Column) -> DataFrame:
    metadata = docs.metadataColumn("_metadata")
    return docs.select(
        *columns,
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate any DataFrame as in :meth:`StreamingDeduplicator.decisions`, leaving kept rows unchanged."""
    folder = create_temp_folder(docs.sparkSession)
    docs.write.parquet(f"{folder}/source")
    return (
        StreamingDeduplicator(docs.sparkSession, f"{folder}/source", folder)
        .catch_up()
        .kept_documents()
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming deduplication on all documents from empty state and return the decision for each row."""
    source = table_path(data_dir, "documents")
    return (
        StreamingDeduplicator(spark, source, create_temp_folder(spark))
        .catch_up()
        .decisions()
    )
