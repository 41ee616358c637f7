"""Ingest monthly yellow files exactly once as they arrive in a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.amounts import from_hundredths, hundredths, wide_sum
from curbflow.functions.months import FIRST_MONTH, checked_month, file_month
from curbflow.operators.intake import report_ingestion
from curbflow.operators.records import is_header
from curbflow.plans.monthly import (
    MALFORMED_LINE,
    MONTH,
    malformed_lines,
    malformed_table,
    yellow_rows,
)
from curbflow.schemas import (
    BIGINT,
    LINE_SCHEMA,
    TEXT,
    YELLOW_TRIP_SCHEMA,
    extend_schema,
)
from curbflow.sources.dataset import resolve_raw_source
from curbflow.sources.lines import materialize_lines, read_lines_stream
from curbflow.sources.scratch import materialize, create_temp_database, temporary_folder
from curbflow.sources.tables import ensure_table, replace_partitions
from curbflow.sources.versioned import VersionedTable
from curbflow.streaming.job import StreamJob

LANDED_TRIP = extend_schema(
    YELLOW_TRIP_SCHEMA, file_path=TEXT, source_month=TEXT, batch_id=BIGINT
)
LANDED_MALFORMED_LINE = extend_schema(MALFORMED_LINE, batch_id=BIGINT)


def run_file_ingest(
    job: StreamJob, source: str, table: str, start_month: str = FIRST_MONTH
) -> DataFrame:
    """Watch ``source`` and append each file for ``start_month`` or later to a table owned by this job.

    The checkpoint tracks the files in each batch. The table is partitioned by month and batch, so a
    batch replayed after a restart overwrites only its own rows. Malformed lines are written to the
    corresponding ``_malformed`` table in the same way.

    An archive may deliver a file in several parts, so headers are persisted across batches. Records that
    arrive before their header fail the batch.
    """
    ensure_table(job.spark, table, LANDED_TRIP, MONTH, "batch_id")
    ensure_table(
        job.spark, malformed_table(table), LANDED_MALFORMED_LINE, MONTH, "batch_id"
    )
    headers = VersionedTable(job.spark, job.path("headers"), LINE_SCHEMA, ["file_path"])

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_folder(job.spark) as folder:
            lines = materialize_lines(batch, folder)
            headers.merge(lines.filter(is_header()), batch_id)
            trips = yellow_rows(
                lines, ["file_path"], materialize(headers.read(), folder)
            )
            for df, target in (
                (trips, table),
                (malformed_lines(lines), malformed_table(table)),
            ):
                replace_partitions(
                    df.withColumn("batch_id", F.lit(batch_id)),
                    target,
                    MONTH,
                    "batch_id",
                )
                job.spark.catalog.refreshTable(target)
            report_ingestion(lines, table)

    month_filter = file_month(F.col("file_path")) >= checked_month(start_month)
    job.run(
        [
            job.for_each_batch(
                "landed_files",
                read_lines_stream(job.spark, source, month_filter),
                load_batch,
            )
        ]
    )
    return job.spark.table(table)


def summarise_landed(trips: DataFrame) -> DataFrame:
    """Aggregate files, trips, fares and tips by month for a table written by :func:`run_file_ingest`."""
    has_timestamps = (
        F.col("tpep_pickup_datetime").isNotNull()
        & F.col("tpep_dropoff_datetime").isNotNull()
    )
    file_totals = trips.groupBy(MONTH, "file_path").agg(
        F.count("*").alias("trips"),
        F.count_if(has_timestamps).alias("timed_trips"),
        wide_sum(hundredths("fare_amount")).alias("fares"),
        wide_sum(hundredths("tip_amount")).alias("tips"),
    )
    return file_totals.groupBy(MONTH).agg(
        F.count("*").alias("file_count"),
        F.sum("trips").alias("trips"),
        F.sum("timed_trips").alias("timed_trips"),
        from_hundredths(F.sum("fares")).alias("total_fare"),
        from_hundredths(F.sum("tips")).alias("total_tip"),
    )


def stream_monthly_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dataset's yellow files as a stream and return monthly totals."""
    table = f"{create_temp_database(spark)}.landed_yellow_trip"
    trips = run_file_ingest(
        StreamJob.replay(spark),
        resolve_raw_source(spark, data_dir, "yellow_csv"),
        table,
    )
    return summarise_landed(trips)
