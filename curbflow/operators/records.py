"""Parse CSV lines into records and typed rows.

The line at byte offset 0 is the file's header. Every other non-empty line is one *record*, including
repeated headers. Lines are parsed independently, so a malformed line never affects adjacent lines,
and parsing does not shuffle the records.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, VarcharType

from curbflow.functions.csv_fields import field_texts, is_well_formed
from curbflow.functions.evaluation import with_column_evaluated_once
from curbflow.functions.values import non_empty, parse_leniently
from curbflow.operators.joins import broadcast_if_small
from curbflow.operators.ranking import number_lines
from curbflow.sources.scratch import materialize


def is_header() -> Column:
    return F.col("byte_pos") == 0


def is_record() -> Column:
    return ~is_header() & (F.col("raw_line") != "")


def is_well_formed_record() -> Column:
    return is_record() & is_well_formed(F.col("raw_line"))


def is_malformed_record() -> Column:
    return is_record() & ~is_well_formed(F.col("raw_line"))


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``, an array of the line's string values, or null if the line is malformed."""
    line = F.col("raw_line")
    return with_column_evaluated_once(
        lines, "fields", F.when(is_well_formed(line), field_texts(line))
    )


def well_formed_records(lines: DataFrame) -> DataFrame:
    """Return the well-formed records with their ``fields``, regardless of field count."""
    return with_column_evaluated_once(
        lines.filter(is_well_formed_record()), "fields", field_texts(F.col("raw_line"))
    )


def get_header_columns(lines: DataFrame) -> DataFrame:
    """Return each file's ``column_no`` (one-based) and ``column_name``. Malformed headers yield no rows."""
    header_fields = with_parsed_fields(lines.filter(is_header())).select(
        "file_path", F.posexplode("fields")
    )
    return header_fields.select(
        "file_path",
        (F.col("pos") + 1).alias("column_no"),
        F.col("col").alias("column_name"),
    )


def parse_by_position(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse well-formed records into typed rows by field position, ignoring header names.

    Missing, empty and invalid values become null, and extra fields are ignored.
    """
    return well_formed_records(lines).select(*parse_fields_leniently(schema))


def parse_by_name(
    lines: DataFrame,
    schema: StructType,
    passthrough_cols: Sequence[str] = (),
    per_file_cols: Mapping[str, Column] | None = None,
    scratch_dir: str | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Parse well-formed records into typed rows, matching fields by each file's header.

    Matching is case-insensitive and uses the first occurrence of a duplicate name. Absent columns and
    missing, empty or invalid values become null. The output starts with ``passthrough_cols`` from
    ``lines``, followed by ``per_file_cols``, which are computed from ``file_path`` once per file.
    """
    aligned = align_fields_by_name(lines, schema, per_file_cols, scratch_dir, headers)
    return aligned.select(
        *passthrough_cols, *(per_file_cols or ()), *parse_fields_leniently(schema)
    )


def align_fields_by_name(
    lines: DataFrame,
    schema: StructType,
    per_file_cols: Mapping[str, Column] | None = None,
    scratch_dir: str | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Return well-formed records with ``fields`` in ``schema`` order. A missing header is an error.

    The size of the file layouts must be known when they are joined to the records, so they are materialized
    first (under ``scratch_dir`` if given), unless ``headers`` supplies already materialized header lines.
    """
    layouts = _get_column_positions(
        lines if headers is None else headers, schema
    ).withColumns(dict(per_file_cols or {}))
    layouts = materialize(layouts, scratch_dir) if headers is None else layouts
    records = well_formed_records(lines).join(
        broadcast_if_small(layouts), "file_path", "left"
    )
    error_message = F.concat(F.lit("records came without the header of "), "file_path")
    validated = records.filter(
        F.assert_true(F.col("has_header"), error_message).isNull()
    )
    reordered = F.transform("positions", lambda position: F.get("fields", position))
    return validated.withColumn("fields", F.coalesce(reordered, "fields"))


def parse_with_index(
    lines: DataFrame, schema: StructType, headers: DataFrame | None = None
) -> DataFrame:
    """Apply :func:`parse_by_name`, prepending a zero-based ``index`` over each file's well-formed records."""
    records = number_lines(lines.filter(is_well_formed_record())).withColumnRenamed(
        "row_index", "index"
    )
    headers = materialize(lines.filter(is_header())) if headers is None else headers
    return parse_by_name(records, schema, ["index"], headers=headers)


def _get_column_positions(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's column positions (-1 if absent), or null if they already match ``schema``."""
    headers = with_parsed_fields(
        lines.filter(is_header()).withColumn("raw_line", F.lower("raw_line"))
    )
    indices = (
        F.array_position("fields", name.lower()).cast("int") - 1
        for name in schema.names
    )
    positions = F.nullif(F.array(*indices), F.lit(list(range(len(schema))))).cast(
        "array<int>"
    )
    return headers.select(
        "file_path", positions.alias("positions"), F.lit(True).alias("has_header")
    )


def parse_fields_leniently(schema: StructType) -> Iterator[Column]:
    for position, field in enumerate(schema):
        raw_value = F.get("fields", position)
        is_string = isinstance(field.dataType, StringType | VarcharType)
        yield parse_leniently(
            non_empty(raw_value) if is_string else raw_value, field.dataType
        ).alias(field.name)
