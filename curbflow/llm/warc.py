"""Write web pages to WARC archives and read them back, quarantining corrupt byte ranges.

Each task streams its own files through pyarrow's file systems (local or mounted, HDFS, S3, GCS), one record
at a time. Each archive is roughly the size of a Spark partition, so reads are parallel too.
"""

import io
import logging
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from curbflow.llm.batches import (
    SLICE_BYTES,
    Batches,
    as_list,
    map_batches,
    rebatch_by_text_size,
)
from curbflow.llm.warc_records import (
    MAX_RECORD_BYTES,
    serialize_record,
    recover_records,
    sha1_digest,
)
from curbflow.llm.words import text_or_empty
from curbflow.operators.joins import join_lookup
from curbflow.sources.dataset import read_table
from curbflow.sources.filesystem import Location
from curbflow.sources.scratch import materialize, create_temp_folder, temporary_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SPAN_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)

logger = logging.getLogger(__name__)


class _Page(NamedTuple):
    page_id: int | None
    url: str
    payload: bytes
    first: dict | None


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    level: int | None = 4,
) -> int:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row to a new folder and return the count.

    The payload is the UTF-8 HTML, with null treated as empty. Identical payloads are deduplicated: the page
    with the smallest id is written as a response and the others as revisits that refer to it. Null ids sort
    last, and rows that share the smallest id are all responses. URLs are percent-encoded, and a null URL
    becomes ``about:blank``. Each record is a gzip member compressed at ``level``, or uncompressed if ``None``.

    Archives stay hidden until complete and are named by partition, so a retried task overwrites its output.
    """
    target = Location(pages.sparkSession, folder)
    if target.child_names():
        raise FileExistsError(f"{folder} already holds files")
    target.make_folder()
    folder_uri = target.file_system.makeQualified(target.path).toUri().toASCIIString()
    warc_date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        records = (_build_page_record(page, warc_date) for page in _iter_pages(batches))
        if level is not None:
            records = (zlib.compress(record, level, wbits=31) for record in records)
        record_count = _write_archive(
            records, folder_uri, ".warc" if level is None else ".warc.gz"
        )
        yield pa.record_batch({"records": [record_count]})

    df = pages.select(
        F.col("page_id").cast("long"),
        text_or_empty("url"),
        text_or_empty("html").alias("text"),
    )
    df = df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    first_page = F.min(
        F.struct(F.isnull("page_id").alias("no_id"), "page_id", "url")
    ).alias("first")
    duplicates = (
        df.groupBy("digest")
        .agg(first_page, F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    with temporary_folder(pages.sparkSession) as temp_folder:
        joined = join_lookup(
            df,
            materialize(duplicates, temp_folder),
            ["digest"],
            F.struct("page_id", "url"),
            "left",
        )
        return (
            map_batches(joined, write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def _iter_pages(batches: Batches) -> Iterator[_Page]:
    for batch in rebatch_by_text_size(batches):
        payloads = as_list(batch["text"].cast(pa.large_binary()))
        yield from map(
            _Page,
            batch["page_id"].to_pylist(),
            as_list(batch["url"]),
            payloads,
            batch["first"].to_pylist(),
        )


def _build_page_record(page: _Page, warc_date: str) -> bytes:
    digest = sha1_digest(page.payload)

    def build_id_and_uri(page_id: int | None, url: str) -> tuple[str, str]:
        uri = quote(url, safe=punctuation) or "about:blank"
        return (
            f"<{uuid5(NAMESPACE_URL, f'{uri} {page_id} {warc_date} {digest}').urn}>",
            uri,
        )

    record_id, uri = build_id_and_uri(page.page_id, page.url)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_head %= len(page.payload)
    if page.first is None or page.first["page_id"] == page.page_id:
        return serialize_record(fields, http_head + page.payload)

    original_id, original_uri = build_id_and_uri(
        page.first["page_id"], page.first["url"]
    )
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": page.first["page_id"],
    }
    return serialize_record(fields | revisit_fields, http_head)


def _write_archive(records: Iterator[bytes], folder_uri: str, suffix: str) -> int:
    if (first_record := next(records, None)) is None:
        return 0
    task_context, record_count = TaskContext.get(), 0
    file_system, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.attempt-{task_context.taskAttemptId()}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as archive:
        for record in chain([first_record], records):
            archive.write(record)
            record_count += 1
    file_system.move(
        temp_path, f"{folder}/pages-{task_context.partitionId():05d}{suffix}"
    )
    return record_count


def scan_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return one row per record or gap in the files at ``path``, with its ``archive``, ``offset`` and ``length``.

    A record has header ``fields`` keyed by lowercase name, an optional ``http_head`` and a ``payload``.
    A gap (an unreadable byte range) has only a ``fault`` and is also logged. Corrupt data never fails
    the job, and an empty file produces no rows.
    """

    def scan_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(as_list(batch["uri"]) for batch in batches):
            file_system, file_path = FileSystem.from_uri(quote(uri, safe=punctuation))
            with file_system.open_input_file(file_path) as file:
                for span in recover_records(
                    io.BufferedReader(file, SLICE_BYTES), file.size(), max_record_bytes
                ):
                    if span.fault:
                        logger.warning(
                            "%s: %d bytes from %d skipped (%s)",
                            uri,
                            span.length,
                            span.offset,
                            span.fault,
                        )
                    rows.append({"archive": uri, **span._asdict()})
                    buffered_bytes += max(span.length, len(span.payload or b""))
                    if buffered_bytes >= 4 * SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _SPAN_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _SPAN_SCHEMA)

    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return map_batches(
        files.select(F.col("_metadata.file_path").alias("uri")),
        scan_partition,
        from_arrow_schema(_SPAN_SCHEMA),
    )


def salvage_archives(
    spark: SparkSession, path: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Scan archives once into a new Parquet table and return the valid records and the quarantined gaps."""
    spans = scan_archives(spark, path).withColumn(
        "kind", F.nvl2("fault", F.lit("gap"), F.lit("record"))
    )
    spans.write.partitionBy("kind").parquet(output_path)
    stored_spans = spark.read.schema(spans.schema).parquet(output_path)
    gaps = stored_spans.where("kind = 'gap'").select(
        "archive", "offset", "length", "fault"
    )
    return stored_spans.where("kind = 'record'").drop("kind", "fault"), gaps


def describe_pages(spans: DataFrame) -> DataFrame:
    """Return each page's payload size, payload digest and record type.

    For a revisit, the size and digest of the original payload are read from its headers.
    """

    def get_field(name: str) -> Column:
        return F.col("fields")[name]

    content_length = F.regexp_extract(
        F.col("http_head").cast("string"), r"(?im)^content-length: *(\d+)", 1
    )
    is_response = get_field("warc-type") == "response"
    payload_size = F.when(is_response, F.length("payload")).otherwise(
        content_length.try_cast("long")
    )
    return spans.where(get_field("warc-type").isin("response", "revisit")).select(
        get_field("page-id").try_cast("long").alias("page_id"),
        payload_size.alias("payload_bytes"),
        F.substring_index(get_field("warc-payload-digest"), ":", -1).alias(
            "payload_digest"
        ),
        get_field("warc-type").alias("record_type"),
        get_field("refers-to-page-id").try_cast("long").alias("refers_to"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, using revisits for duplicate payloads, then read back and summarize the records."""
    folder = create_temp_folder(spark)
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return describe_pages(scan_archives(spark, folder))
