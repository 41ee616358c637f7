"""Profile raw CSV files before loading: field counts, types, row indexes, keys and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.functions.amounts import wide_sum
from curbflow.operators.constraints import (
    primary_key_violations,
    type_violations,
    valid_values,
)
from curbflow.operators.inference import (
    CANDIDATE_TYPES,
    describe_fields,
    inferred_type,
    named_fields,
    valid_count,
)
from curbflow.operators.joins import salted_join
from curbflow.operators.ranking import get_first_lines_per_file, number_lines
from curbflow.operators.records import (
    is_header,
    is_record,
    is_well_formed_record,
    with_parsed_fields,
)
from curbflow.schemas import (
    FHV_TRIP_SCHEMA,
    GREEN_TRIP_SCHEMA,
    YELLOW_TRIP_SCHEMA,
    ZONE_SCHEMA,
)
from curbflow.sources.dataset import resolve_raw_source, read_table
from curbflow.sources.lines import read_first_lines, read_lines
from curbflow.sources.scratch import materialize

SAMPLE_RECORDS = 100


def classify_record_shapes(lines: DataFrame, expected_count: int) -> DataFrame:
    """Classify each record as short, ok, long or malformed, without padding or truncating its fields."""
    field_count = F.array_size("fields")
    shape = (
        F.when(field_count < expected_count, "short")
        .when(field_count == expected_count, "ok")
        .when(field_count > expected_count, "long")
        .otherwise("malformed")
    )
    return with_parsed_fields(lines.filter(is_record())).select(
        "file_path",
        "byte_pos",
        shape.alias("shape"),
        field_count.alias("field_count"),
        F.col("fields").alias("field_texts"),
    )


def index_records(lines: DataFrame) -> DataFrame:
    """Index each file's well-formed records from 0, regardless of storage layout or partitioning."""
    return number_lines(
        lines.filter(is_well_formed_record()).select("file_path", "byte_pos")
    )


def profile_files(lines: DataFrame, sample_size: int | None = None) -> DataFrame:
    """Return the inferred type, non-empty count and numeric range of each column in each file.

    If ``sample_size`` is set, profile only the first ``sample_size`` well-formed records of each file.
    """
    sample = None
    if sample_size is not None:
        sample = get_first_lines_per_file(
            lines.filter(is_well_formed_record()), sample_size
        )
    is_numeric = F.col("column_type").isin("bigint", "double")
    return (
        describe_fields(lines, sample)
        .withColumn("column_type", inferred_type())
        .select(
            "file_path",
            "column_no",
            "column_name",
            "column_type",
            "filled_rows",
            *(
                F.when(is_numeric, F.col(name)).alias(name)
                for name in ("min_value", "max_value")
            ),
        )
    )


def profile_source(
    spark: SparkSession, source: str, sample_size: int | None = None
) -> DataFrame:
    """Run :func:`profile_files` on a source. Sampling happens before any lines are materialized."""
    if sample_size is None:
        return profile_files(read_lines(spark, source))
    return profile_files(
        read_first_lines(spark, source, is_well_formed_record(), sample_size)
    )


def detect_schema_drift(lines: DataFrame, expected_schema: StructType) -> DataFrame:
    """Report each file's added, missing, moved or mistyped columns relative to the expected schema."""
    type_names = {data_type: name for name, data_type in CANDIDATE_TYPES.items()}
    expected_fields = (
        F.struct(
            F.lit(field.name.lower()).alias("column_name"),
            F.lit(column_no).alias("pinned_no"),
            F.lit(type_names[field.dataType]).alias("pinned_type"),
        )
        for column_no, field in enumerate(expected_schema, start=1)
    )
    expected = lines.filter(is_header()).select(
        "file_path", F.inline(F.array(*expected_fields))
    )
    actual = named_fields(describe_fields(lines))

    num_valid = F.coalesce(
        *(
            F.when(F.col("pinned_type") == name, F.col(valid_count(name)))
            for name in CANDIDATE_TYPES
        )
    )
    num_invalid = F.col("filled_rows") - num_valid
    drift_types = F.array(
        F.when(F.col("pinned_no").isNull(), "added"),
        F.when(F.col("column_no").isNull(), "missing"),
        F.when(F.col("column_no") != F.col("pinned_no"), "moved"),
        F.when(num_invalid > 0, "mistyped"),
    )
    return (
        expected.join(actual, ["file_path", "column_name"], "full")
        .withColumn("drift", F.explode(F.array_compact(drift_types)))
        .withColumn("bad_values", F.when(F.col("drift") == "mistyped", num_invalid))
        .select("file_path", "column_name", "drift", "bad_values")
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with duplicate content, treating the one whose path sorts first as the ``original``.

    A file's fingerprint sums the SHA-256 digests of its lines and their byte offsets in four 56-bit
    chunks. Sums are order-independent, so no single task has to read an entire file.
    """
    digest = F.sha2(F.concat_ws(" ", "byte_pos", "raw_line"), 256)
    chunks = (
        F.conv(F.substring("digest", start, 14), 16, 10).cast("bigint")
        for start in (1, 15, 29, 43)
    )
    fingerprints = materialize(
        lines.select("file_path", digest.alias("digest"))
        .groupBy("file_path")
        .agg(
            F.count("*").alias("line_count"),
            F.array(*map(wide_sum, chunks)).alias("fingerprint"),
        )
    )
    originals = fingerprints.groupBy("fingerprint").agg(
        F.min("file_path").alias("original")
    )
    duplicates = salted_join(
        fingerprints, originals, ["fingerprint"], "file_path"
    ).filter("file_path != original")
    return duplicates.select("file_path", "original", "line_count")


def _read_raw_lines(spark: SparkSession, data_dir: str, source_name: str) -> DataFrame:
    return read_lines(spark, resolve_raw_source(spark, data_dir, source_name))


def csv_scan_ragged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every record in the for-hire files and classify it by field count."""
    return classify_record_shapes(
        _read_raw_lines(spark, data_dir, "fhv_csv"), len(FHV_TRIP_SCHEMA)
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type, non-empty count and numeric range of each column in each yellow file."""
    return profile_files(_read_raw_lines(spark, data_dir, "yellow_csv"))


def csv_sample_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each green and for-hire file from its first 100 well-formed records."""
    green, fhv = (
        profile_source(
            spark, resolve_raw_source(spark, data_dir, f"{fleet}_csv"), SAMPLE_RECORDS
        ).select(
            F.lit(fleet).alias("fleet"),
            "file_path",
            "column_no",
            "column_name",
            "column_type",
        )
        for fleet in ("green", "fhv")
    )
    return green.unionByName(fhv)


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a zero-based index to the well-formed records of each yellow file."""
    return index_records(_read_raw_lines(spark, data_dir, "yellow_csv"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the yellow files and the yellow table."""
    return detect_schema_drift(
        _read_raw_lines(spark, data_dir, "yellow_csv"), YELLOW_TRIP_SCHEMA
    )


def copied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate yellow files delivered under a different name or in a different folder."""
    return find_duplicate_files(_read_raw_lines(spark, data_dir, "yellow_csv"))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records and values in the zone and green files that violate the target table's schema."""
    zone_violations, trip_violations = (
        type_violations(_read_raw_lines(spark, data_dir, source), schema).select(
            F.lit(table).alias("target_table"), "*"
        )
        for source, table, schema in [
            ("zone_csv", "taxi_zone", ZONE_SCHEMA),
            ("green_csv", "trip", GREEN_TRIP_SCHEMA),
        ]
    )
    return zone_violations.unionByName(trip_violations)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zone IDs that would be null or duplicated after appending all zone files to the zone table."""
    incoming = valid_values(
        _read_raw_lines(spark, data_dir, "zone_csv"), ZONE_SCHEMA, "location_id"
    )
    return primary_key_violations(
        read_table(spark, data_dir, "taxi_zone"), incoming, "location_id"
    )
