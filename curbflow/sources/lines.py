"""Read CSV files as a table of lines: ``file_path``, ``byte_pos`` and ``raw_line``.

Every job that reads files takes a *source*, which is either

* a CSV file or a folder tree of them, as described in :mod:`curbflow.sources.csv_files`, or
* a *line archive*: Parquet with those three columns, at a path that ends in ``.parquet``.

Gzip isn't splittable, so each compressed file is decompressed by a single task. That task only writes
the lines to Parquet, so parsing, validation and loading run on evenly sized splits even when file
sizes are skewed. An archive persists the same format for reuse.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.operators.joins import broadcast_if_small, exclude_files
from curbflow.operators.ranking import get_first_lines_per_file
from curbflow.operators.records import is_header
from curbflow.schemas import LINE_SCHEMA
from curbflow.sources.csv_files import list_csv_files, scan_csv_files, stream_csv_files
from curbflow.sources.filesystem import file_stream_reader, to_stream_path
from curbflow.sources.scratch import materialize

ARCHIVE_SUFFIX = ".parquet"


class NoFilesError(ValueError):
    """Raised when a source has no files, since loading it would only empty the target table."""


def is_archive(source: str) -> bool:
    return source.rstrip("/").endswith(ARCHIVE_SUFFIX)


def read_lines(
    spark: SparkSession,
    source: str,
    file_names: Sequence[str] | None = None,
    skip: DataFrame | None = None,
    any_name: bool = False,
) -> DataFrame:
    """Read the lines of a source's files, optionally restricted to ``file_names``.

    ``skip`` holds the ``file_path`` of each file to exclude. With ``any_name``, files in a folder are read
    regardless of extension.
    """
    file_filter = F.lit(True) if file_names is None else _matches_file_names(file_names)
    if is_archive(source):
        lines = spark.read.schema(LINE_SCHEMA).parquet(source).where(file_filter)
    else:
        lines = materialize_lines(
            scan_csv_files(spark, source, skip, any_name).where(file_filter)
        )
    return lines if skip is None else exclude_files(lines, skip)


def read_first_lines(
    spark: SparkSession, source: str, line_filter: Column, limit: int
) -> DataFrame:
    """Read each file's header and first ``limit`` lines matching ``line_filter``, without materializing the rest."""

    def take_first_lines(lines: DataFrame, order_by: list[str]) -> DataFrame:
        return get_first_lines_per_file(
            lines.where(is_header() | line_filter), limit + 1, order_by
        )

    if is_archive(source):
        return take_first_lines(read_lines(spark, source), ["byte_pos"])
    sized_lines = _with_size_and_offset(scan_csv_files(spark, source))
    # This position is exact only in a file's first split, but is enough to distinguish the header from records.
    approx_positions = sized_lines.withColumn(
        "byte_pos", F.col("split_start") + F.col("offset")
    )
    first_lines = materialize(
        take_first_lines(approx_positions, ["split_start", "offset"])
    )
    is_exact = first_lines.where("split_start > 0").isEmpty()
    return (
        first_lines.select(*LINE_SCHEMA.names)
        if is_exact
        else _with_byte_positions(first_lines, sized_lines)
    )


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``file_path`` of each file in a source, without opening any CSV files."""
    if is_archive(source):
        return read_lines(spark, source).where(is_header()).select("file_path")
    return list_csv_files(spark, source)


def require_files(lines: DataFrame, source: str) -> None:
    if lines.isEmpty():
        raise NoFilesError(f"{source} names no file to load")


def archive_lines(spark: SparkSession, source: str, archive_path: str) -> None:
    """Write a source to a new line archive, so files read by several jobs are only decompressed once."""
    if not is_archive(archive_path):
        raise ValueError(
            f"the path of a line archive ends in {ARCHIVE_SUFFIX}: {archive_path}"
        )
    read_lines(spark, source).write.parquet(archive_path)


def read_lines_stream(
    spark: SparkSession, source: str, file_filter: Column | str = "true"
) -> DataFrame:
    """Stream the files that land in a source and whose ``file_path`` satisfies ``file_filter``.

    Call :func:`materialize_lines` on each micro-batch to get its lines. Files must appear atomically, e.g. by rename.
    """
    if not is_archive(source):
        return stream_csv_files(spark, source).where(file_filter)
    reader = (
        file_stream_reader(spark)
        .schema(LINE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    return reader.parquet(to_stream_path(spark, source)).where(file_filter)


def materialize_lines(scanned_lines: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize scanned lines under ``folder`` and add exact byte positions. Archive lines are returned as is."""
    if "byte_pos" in scanned_lines.columns:
        return scanned_lines
    sized_lines = materialize(_with_size_and_offset(scanned_lines), folder)
    return _with_byte_positions(sized_lines, sized_lines, folder)


def _matches_file_names(file_names: Sequence[str]) -> Column:
    """Build a file name predicate. The suffix check is logically redundant but enables Parquet row group skipping."""
    has_suffix = reduce(or_, map(F.col("file_path").endswith, file_names), F.lit(False))
    return has_suffix & F.substring_index("file_path", "/", -1).isin(*file_names)


def _with_size_and_offset(text_df: DataFrame) -> DataFrame:
    """Return each line's text, its byte ``size`` including the line terminator, and its ``offset`` in its split."""
    value = F.col("value")
    size = F.octet_length(value).cast("bigint") + 1
    stripped_line = F.when(
        value.endswith("\r"), F.regexp_replace(value, r"\r\z", "")
    ).otherwise(value)
    return text_df.select(
        "file_path",
        "split_start",
        _offset_in_split(F.xxhash64("file_path", "split_start"), size).alias("offset"),
        size.alias("size"),
        F.make_valid_utf8(stripped_line).alias("raw_line"),
    )


def _with_byte_positions(
    selected_lines: DataFrame, sized_lines: DataFrame, folder: str | None = None
) -> DataFrame:
    """Compute ``byte_pos`` as each line's offset plus the size of preceding splits, to avoid shuffling the lines."""
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    splits = materialize(
        sized_lines.groupBy("file_path", "split_start")
        .agg(F.sum("size").alias("split_size"))
        .withColumn(
            "bytes_before", F.sum("split_size").over(file_window) - F.col("split_size")
        ),
        folder,
    )
    return selected_lines.join(
        broadcast_if_small(splits), ["file_path", "split_start"]
    ).select(
        "file_path",
        (F.col("bytes_before") + F.col("offset")).alias("byte_pos"),
        "raw_line",
    )


def _offset_in_split(split_id: Column, size: Column) -> Column:
    """Return the cumulative size of the preceding lines in the same split, in scan order.

    Only two numbers per line are serialized to Python. The UDF is nested so that it is pickled by value
    and executors don't need this package installed.
    """

    @F.pandas_udf("bigint")
    def compute_offsets(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        last_split_id, last_end_offset = None, 0
        for split_ids, sizes in batches:
            end_offsets = (
                sizes.groupby(split_ids).cumsum()
                + (split_ids == last_split_id) * last_end_offset
            )
            if len(end_offsets):
                last_split_id = split_ids.iloc[-1]
                last_end_offset = end_offsets.iloc[-1]
            yield end_offsets - sizes

    # The result depends on preceding rows, so the optimizer must not push filters below the UDF.
    return compute_offsets.asNondeterministic()(split_id, size)
