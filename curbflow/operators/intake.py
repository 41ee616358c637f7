"""Ingestion metrics and logging, so records are never skipped silently."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.operators.records import (
    is_header,
    is_malformed_record,
    is_well_formed_record,
)

log = logging.getLogger(__name__)

MAX_LOGGED_EXAMPLES = 10


@dataclass(frozen=True)
class IngestionReport:
    """File and record counts, with the malformed lines as a lazy DataFrame."""

    files: int
    well_formed_records: int
    malformed_records: int
    malformed: DataFrame


def ingestion_counts() -> list[Column]:
    """Return the aggregate expressions over lines for the three :class:`IngestionReport` counts."""
    return [
        F.count_if(is_header()).alias("files"),
        F.count_if(is_well_formed_record()).alias("well_formed_records"),
        F.count_if(is_malformed_record()).alias("malformed_records"),
    ]


def report_ingestion(lines: DataFrame, target: str) -> IngestionReport:
    """Compute and log ingestion counts for ``target``, with a warning for malformed records."""
    return log_ingestion_report(lines, target, *lines.agg(*ingestion_counts()).first())


def log_ingestion_report(
    lines: DataFrame, target: str, files: int, well_formed: int, malformed: int
) -> IngestionReport:
    log.info("%s: %d well-formed records in %d files", target, well_formed, files)
    if malformed:
        log.warning("%s: %d malformed records skipped", target, malformed)
    return IngestionReport(
        files, well_formed, malformed, lines.filter(is_malformed_record())
    )


def log_examples(df: DataFrame, prefix: str) -> None:
    """Log the first few rows of a materialized report. The caller passes the full report downstream."""
    examples = df.take(MAX_LOGGED_EXAMPLES + 1)
    for row in examples[:MAX_LOGGED_EXAMPLES]:
        log.warning("%s: %s", prefix, row.asDict())
    if len(examples) > MAX_LOGGED_EXAMPLES:
        log.warning("%s: %d in all", prefix, df.count())
