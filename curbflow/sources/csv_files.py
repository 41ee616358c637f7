"""Discover and scan CSV files.

A path to a single file is read regardless of its name. Folders are searched recursively for ``*.csv`` and
``*.csv.gz`` files (``csv`` is case-insensitive), and other files are logged and skipped. So are files and folders
whose names start with ``_`` or ``.``, which by convention are incomplete and which Spark never reads.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.operators.intake import MAX_LOGGED_EXAMPLES, log_examples
from curbflow.operators.joins import exclude_files
from curbflow.sources.filesystem import (
    Location,
    file_stream_reader,
    escape_glob,
    to_stream_path,
)
from curbflow.sources.scratch import create_temp_folder

GZIP_MAGIC = b"\x1f\x8b"

# Splitting on line feeds only keeps carriage returns in the line, so byte counts stay accurate.
TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

# Maximum number of paths in the IN filter that prunes the scan so other files are never opened.
MAX_EXPLICIT_PATHS = 10_000


def list_csv_files(
    spark: SparkSession, source: str, any_name: bool = False
) -> DataFrame:
    """Return the ``file_path`` of each file that :func:`scan_csv_files` reads, without opening any."""
    location = Location(spark, source)
    if location.is_file():
        return spark.range(1).select(F.lit(location.uri()).alias("file_path"))
    return _list_file_paths(spark, source).filter(F.lit(any_name) | _is_csv())


def scan_csv_files(
    spark: SparkSession,
    source: str,
    skip: DataFrame | None = None,
    any_name: bool = False,
) -> DataFrame:
    """Return the ``file_path``, ``split_start`` and ``value`` of every line.

    With ``any_name``, files in a folder are read regardless of extension. Files in ``skip`` are pruned from
    the scan if at most ``MAX_EXPLICIT_PATHS`` files remain; otherwise the caller must filter out their lines.
    """
    if Location(spark, source).is_file():
        text_df = _scan_one_file(spark, source)
    else:
        _log_skipped_files(spark, source, any_name)
        text_df = _with_split_metadata(
            spark.read.options(**TEXT_OPTIONS).text(source)
        ).filter(F.lit(any_name) | _is_csv())
    if skip is None:
        return text_df
    files_to_read = exclude_files(list_csv_files(spark, source, any_name), skip).take(
        MAX_EXPLICIT_PATHS + 1
    )
    if len(files_to_read) > MAX_EXPLICIT_PATHS:
        return text_df
    return text_df.filter(
        F.col("file_path").isin([row.file_path for row in files_to_read])
    )


def stream_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the streaming equivalent of :func:`scan_csv_files`. Skipped files are logged on each start."""
    is_file = Location(spark, source).is_file()
    if is_file and _get_corrected_file_name(spark, source):
        raise ValueError(
            f"a stream can't read {source} under that name; load it once, or rename it"
        )
    if not is_file:
        _log_skipped_files(spark, source, any_name=False)
    text_df = (
        file_stream_reader(spark)
        .options(**TEXT_OPTIONS)
        .text(to_stream_path(spark, source))
    )
    return _with_split_metadata(text_df).filter(F.lit(is_file) | _is_csv())


def _scan_one_file(spark: SparkSession, path: str) -> DataFrame:
    """Scan a single file, using a renamed copy if its name would make Spark skip it or pick the wrong codec."""
    original = Location(spark, path)
    if corrected_name := _get_corrected_file_name(spark, path):
        path = f"{create_temp_folder(spark)}/{corrected_name}"
        original.copy_to(Location(spark, path))
    text_df = _with_split_metadata(
        spark.read.options(**TEXT_OPTIONS).text(escape_glob(path))
    )
    return text_df.withColumn("file_path", F.lit(original.uri()))


def _get_corrected_file_name(spark: SparkSession, path: str) -> str | None:
    """Return a new name if the file is hidden or its extension doesn't match its gzip compression, else None."""
    name = path.rpartition("/")[2]
    is_gzipped = Location(spark, path).read_start(len(GZIP_MAGIC)) == GZIP_MAGIC
    if name.startswith(("_", ".")) or is_gzipped != name.endswith(".gz"):
        return "copy.csv.gz" if is_gzipped else "copy.csv"
    return None


def _log_skipped_files(spark: SparkSession, source: str, any_name: bool) -> None:
    if not any_name:
        log_examples(
            _list_file_paths(spark, source).filter(~_is_csv()),
            f"{source}: skipped file of another kind",
        )
    folder_glob = source.rstrip("/")
    while Location(spark, f"{folder_glob}/*").matches(1):
        for hidden_path in Location(spark, f"{folder_glob}/[_.]*").matches(
            MAX_LOGGED_EXAMPLES
        ):
            if not hidden_path.endswith("/_SUCCESS"):
                logging.getLogger(__name__).warning(
                    "%s: skipped hidden path: %s", source, hidden_path
                )
        folder_glob += "/[^_.]*"


def _list_file_paths(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.load(source, "binaryFile", recursiveFileLookup=True).select(
        "_metadata.file_path"
    )


def _is_csv() -> Column:
    return F.col("file_path").rlike(r"\.(?i:csv)(\.gz)?\z")


def _with_split_metadata(text_df: DataFrame) -> DataFrame:
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return text_df.select("_metadata.file_path", split_start, "value")
