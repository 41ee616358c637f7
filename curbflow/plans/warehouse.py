"""Load the zone lookup and green trips from CSV into the warehouse, enforcing types and key constraints.

Each change is committed in a single catalog operation, so an interrupted job never leaves a partially
loaded file. Each trip file is loaded only once, so a job can safely be rerun over the same directories.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.amounts import exact_sum
from curbflow.operators.constraints import (
    FIELD_COUNT,
    INVALID_VALUE,
    MALFORMED,
    NULL_KEY,
    check_records,
    first_faults,
    flag_foreign_keys,
    refused_files,
)
from curbflow.operators.intake import log_examples
from curbflow.operators.joins import exclude_files
from curbflow.operators.records import is_header
from curbflow.plans.questions import Questions, answer_questions
from curbflow.schemas import (
    BIGINT,
    GREEN_TRIP_SCHEMA,
    LINE_SCHEMA,
    TEXT,
    ZONE_SCHEMA,
    columns,
    extend_schema,
)
from curbflow.sources.dataset import resolve_raw_source, read_table
from curbflow.sources.lines import read_lines
from curbflow.sources.scratch import materialize, create_temp_database
from curbflow.sources.tables import (
    LOAD_ID,
    empty_frame,
    ensure_load_table,
    ensure_table,
    get_last_load_id,
    swap_table_atomically,
    replace_table,
    write_load,
)

ZONE_KEY = "location_id"
TRIP_FOREIGN_KEYS = {
    "fk_pu_location_id": "pu_location_id",
    "fk_do_location_id": "do_location_id",
}

UNKNOWN_ZONE = "unknown_zone"
TRIP_ERROR_TYPES = (MALFORMED, FIELD_COUNT, INVALID_VALUE, UNKNOWN_ZONE)

STORED_TRIP_SCHEMA = extend_schema(GREEN_TRIP_SCHEMA, file_path=TEXT)
QUARANTINED_LINE_SCHEMA = extend_schema(LINE_SCHEMA, fault=TEXT)
# A rejected file has the error type and byte offset of its first bad record; both are null for a loaded file.
FILE_OUTCOME_SCHEMA = columns(file_path=TEXT, fault=TEXT, byte_pos=BIGINT)


@dataclass(frozen=True)
class Warehouse:
    """The names of the warehouse's catalog tables."""

    zones: str = "taxi_zone"
    trips: str = "trip"

    @classmethod
    def in_database(cls, database: str) -> "Warehouse":
        return cls(f"{database}.{cls.zones}", f"{database}.{cls.trips}")

    @property
    def quarantine(self) -> str:
        """Name of the view of bad records (raw line and error type) from each trip file's latest attempt."""
        return f"{self.trips}_quarantine"

    @property
    def quarantine_log(self) -> str:
        """Name of the table of bad records from all loads."""
        return f"{self.trips}_quarantine_log"

    @property
    def trip_files(self) -> str:
        """Name of the table that tracks each trip file's outcome per load."""
        return f"{self.trips}_file"


def load_warehouse(
    spark: SparkSession,
    zone_source: str,
    trip_source: str,
    warehouse: Warehouse = Warehouse(),
    keep_good_records: bool = False,
) -> DataFrame:
    """Load zone files, then the trip files that reference them. Returns the rejected files."""
    rejected_zone_files = load_zones(spark, zone_source, warehouse)
    zones = spark.table(warehouse.zones)
    rejected_trip_files = load_trips(
        spark, trip_source, zones, warehouse, keep_good_records
    )
    return rejected_zone_files.unionByName(rejected_trip_files)


def load_and_answer(
    spark: SparkSession,
    zone_source: str,
    trip_source: str,
    warehouse: Warehouse = Warehouse(),
    asked: Questions = Questions(),
) -> DataFrame:
    """Load raw files into the warehouse, then run the standard queries on its tables."""
    load_warehouse(spark, zone_source, trip_source, warehouse)
    return answer_questions(
        spark.table(warehouse.trips), spark.table(warehouse.zones), asked
    )


def load_zones(spark: SparkSession, source: str, warehouse: Warehouse) -> DataFrame:
    """Append zone files in path order, all-or-nothing per file. Returns the rejected files."""
    ensure_table(spark, warehouse.zones, ZONE_SCHEMA)
    existing_zones = spark.table(warehouse.zones)
    checked_records = check_records(read_lines(spark, source), ZONE_SCHEMA)
    rejected_files = refused_files(checked_records, existing_zones, ZONE_KEY)
    accepted_zones = exclude_files(checked_records, rejected_files).select(
        *ZONE_SCHEMA.names
    )
    swap_table_atomically(existing_zones.unionByName(accepted_zones), warehouse.zones)
    log_examples(rejected_files, f"{warehouse.zones}: refused file")
    return rejected_files


def merge_zones(
    spark: SparkSession, source: str, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Upsert zones from a newer version of the lookup. Existing zones are never deleted.

    Bad records are skipped individually, and the rest are deduplicated by id, keeping the last record.
    Returns the merged zones, each with its ``outcome``, and the skipped records.
    """
    ensure_table(spark, warehouse.zones, ZONE_SCHEMA)
    error_type = F.coalesce("fault", F.when(F.col(ZONE_KEY).isNull(), NULL_KEY))
    checked_records = materialize(
        check_records(read_lines(spark, source), ZONE_SCHEMA).withColumn(
            "fault", error_type
        )
    )

    attributes = F.struct(*(name for name in ZONE_SCHEMA.names if name != ZONE_KEY))
    existing_zones = spark.table(warehouse.zones).select(
        ZONE_KEY, attributes.alias("old")
    )
    incoming_zones = (
        checked_records.filter(F.col("fault").isNull())
        .groupBy(ZONE_KEY)
        .agg(F.max_by(attributes, F.struct("file_path", "byte_pos")).alias("new"))
    )
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new") != F.col("old"), "updated")
        .otherwise("unchanged")
    )
    merged_zones = materialize(
        existing_zones.join(incoming_zones, ZONE_KEY, "full")
        .withColumn("kept", F.coalesce("new", "old"))
        .select(ZONE_KEY, "kept.*", outcome.alias("outcome"))
    )
    swap_table_atomically(merged_zones, warehouse.zones)

    skipped_records = checked_records.filter(F.col("fault").isNotNull()).select(
        *QUARANTINED_LINE_SCHEMA.names
    )
    log_examples(skipped_records.drop("raw_line"), f"{warehouse.zones}: skipped record")
    return merged_zones, skipped_records


def load_trips(
    spark: SparkSession,
    source: str,
    zones: DataFrame | None,
    warehouse: Warehouse,
    keep_good_records: bool = False,
) -> DataFrame:
    """Append the trip files that aren't loaded yet. Returns the rejected files.

    Bad records are quarantined. By default, a file with any bad record is rejected entirely and retried
    on the next load. With ``keep_good_records``, its valid records are loaded instead. Foreign keys
    aren't checked if ``zones`` is None.

    The input is scanned once to validate it and once to write it, and is not shuffled. The trips table
    is written last, which commits the load. If the job is interrupted before then, the next run reuses
    the load id and overwrites the partial output in the other two tables.
    """
    ensure_load_table(spark, warehouse.trips, STORED_TRIP_SCHEMA)
    ensure_load_table(spark, warehouse.quarantine_log, QUARANTINED_LINE_SCHEMA)
    ensure_load_table(spark, warehouse.trip_files, FILE_OUTCOME_SCHEMA)
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS {warehouse.quarantine} AS SELECT * FROM {warehouse.quarantine_log}
        WHERE (file_path, {LOAD_ID}) IN (SELECT file_path, max({LOAD_ID}) FROM {warehouse.trip_files} GROUP BY 1)
    """)

    load_id = get_last_load_id(spark, warehouse.trips) + 1
    loaded_files = (
        materialize(get_loaded_trip_files(spark, warehouse)) if load_id > 1 else None
    )
    lines = read_lines(spark, source, skip=loaded_files)

    parsed_records = check_records(lines, GREEN_TRIP_SCHEMA)
    checked_records = (
        parsed_records if zones is None else _flag_unknown_zones(parsed_records, zones)
    )
    bad_records = write_load(
        checked_records.filter(F.col("fault").isNotNull()),
        warehouse.quarantine_log,
        load_id,
    )

    file_errors = (
        empty_frame(spark, FILE_OUTCOME_SCHEMA)
        if keep_good_records
        else first_faults(bad_records)
    )
    files = lines.filter(is_header()).select("file_path")
    outcomes = write_load(
        files.join(file_errors, "file_path", "left"), warehouse.trip_files, load_id
    )
    rejected_files = outcomes.filter(F.col("fault").isNotNull())

    if keep_good_records:
        write_load(
            checked_records.filter(F.col("fault").isNull()), warehouse.trips, load_id
        )
        log_examples(
            bad_records.drop("raw_line"), f"{warehouse.trips}: quarantined record"
        )
    else:
        write_load(
            exclude_files(parsed_records, rejected_files), warehouse.trips, load_id
        )
        log_examples(rejected_files, f"{warehouse.trips}: refused file")
    return rejected_files


def get_loaded_trip_files(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the ``file_path`` and ``load_id`` of each file accepted by a committed load."""
    is_committed = F.col(LOAD_ID) <= get_last_load_id(spark, warehouse.trips)
    accepted_files = spark.table(warehouse.trip_files).filter(
        is_committed & F.col("fault").isNull()
    )
    return accepted_files.select("file_path", LOAD_ID)


def summarise_trip_files(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return each loaded file's stored row count, total amount and quarantined row counts by error type."""
    files = get_loaded_trip_files(spark, warehouse)
    join_keys = ["file_path", LOAD_ID]
    load_stats = (
        spark.table(warehouse.trips)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("loaded_rows"),
            exact_sum("total_amount").alias("loaded_amount"),
        )
    )
    quarantine_stats = (
        spark.table(warehouse.quarantine_log)
        .groupBy(*join_keys)
        .agg(
            *(
                F.count_if(F.col("fault") == error_type).alias(f"{error_type}_rows")
                for error_type in TRIP_ERROR_TYPES
            )
        )
    )
    count_cols = [
        "loaded_rows",
        *(f"{error_type}_rows" for error_type in TRIP_ERROR_TYPES),
    ]
    file_stats = files.join(load_stats, join_keys, "left").join(
        quarantine_stats, join_keys, "left"
    )
    return file_stats.fillna(0, count_cols).select(
        "file_path", *count_cols, "loaded_amount"
    )


def _flag_unknown_zones(records: DataFrame, zones: DataFrame) -> DataFrame:
    flagged_records = flag_foreign_keys(records, zones, ZONE_KEY, TRIP_FOREIGN_KEYS)
    zone_error = F.when(F.greatest(*TRIP_FOREIGN_KEYS), UNKNOWN_ZONE)
    return flagged_records.withColumn("fault", F.coalesce("fault", zone_error))


def zone_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's zone files into an empty warehouse and return the zone table."""
    warehouse = Warehouse.in_database(create_temp_database(spark))
    load_zones(spark, resolve_raw_source(spark, data_dir, "zone_csv"), warehouse)
    return spark.table(warehouse.zones)


def zone_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dataset's zone files into a copy of its zone table and return each zone with its outcome."""
    warehouse = Warehouse.in_database(create_temp_database(spark))
    replace_table(read_table(spark, data_dir, "taxi_zone"), warehouse.zones)
    merged_zones, _ = merge_zones(
        spark, resolve_raw_source(spark, data_dir, "zone_csv"), warehouse
    )
    return spark.table(warehouse.zones).join(
        merged_zones.select(ZONE_KEY, "outcome"), ZONE_KEY
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's zone and green trip files into an empty warehouse and return the trips."""
    warehouse = Warehouse.in_database(create_temp_database(spark))
    sources = resolve_raw_source(spark, data_dir, "zone_csv"), resolve_raw_source(
        spark, data_dir, "green_csv"
    )
    load_warehouse(spark, *sources, warehouse)
    return spark.table(warehouse.trips).select(*GREEN_TRIP_SCHEMA.names)


def warehouse_files_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's raw files into an empty warehouse and return the standard query results."""
    sources = resolve_raw_source(spark, data_dir, "zone_csv"), resolve_raw_source(
        spark, data_dir, "green_csv"
    )
    return load_and_answer(
        spark, *sources, Warehouse.in_database(create_temp_database(spark))
    )


def csv_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return trips from green files that contain only valid records, skipping foreign key checks."""
    warehouse = Warehouse.in_database(create_temp_database(spark))
    load_trips(spark, resolve_raw_source(spark, data_dir, "green_csv"), None, warehouse)
    return spark.table(warehouse.trips).select(*GREEN_TRIP_SCHEMA.names)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid green trip records, quarantine the bad ones and return a per-file summary."""
    warehouse = Warehouse.in_database(create_temp_database(spark))
    zones = read_table(spark, data_dir, "taxi_zone")
    load_trips(
        spark,
        resolve_raw_source(spark, data_dir, "green_csv"),
        zones,
        warehouse,
        keep_good_records=True,
    )
    return summarise_trip_files(spark, warehouse)
