"""Helpers for creating and writing Parquet tables in the session catalog.

Each table supports one writer at a time. Table names may be database-qualified.
"""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.schemas import BIGINT, extend_schema
from curbflow.session import temporary_settings
from curbflow.sources.filesystem import Location

LOAD_ID = "load_id"


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def ensure_table(
    spark: SparkSession, table: str, schema: StructType, *partition_by: str
) -> None:
    """Create a table with the given schema. An existing table and its data are left unchanged."""
    column_defs = ", ".join(
        f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({column_defs}) USING parquet {partition_clause}"
    )


def replace_table(frame: DataFrame, table: str, *partition_by: str) -> None:
    """Create or replace the table with the data and schema of ``frame``."""
    frame.write.saveAsTable(table, "parquet", "overwrite", list(partition_by) or None)


def replace_with_empty_table(
    spark: SparkSession, table: str, schema: StructType
) -> None:
    replace_table(empty_frame(spark, schema), table)


def append_by_name(frame: DataFrame, table: str) -> None:
    """Append ``frame``, selecting the table's columns by name. Does not upsert or evolve the schema."""
    _align_to_table_columns(frame, table).write.insertInto(table)


def replace_partitions(frame: DataFrame, table: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``frame`` (dynamic partition overwrite).

    Rows are staged before each partition directory is moved into place. A failed job leaves the old
    partitions intact, and a new partition becomes visible only once complete. A table with different
    partitioning is rejected, since the overwrite would also delete unrelated rows.
    """
    spark = frame.sparkSession
    partition_spec = ", ".join(map(quoted, partition_by))
    target = f"{table} WITH (partitionOverwriteMode = 'dynamic') PARTITION ({partition_spec})"
    # The write option is thread-safe. The session setting covers table formats that ignore the option.
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        spark.sql(
            f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}",
            rows=_align_to_table_columns(frame, table),
        )


def replace_partition(
    frame: DataFrame, table: str, column: str, value: str | int
) -> None:
    """Overwrite a single partition with ``frame``, even if ``frame`` is empty."""
    spark = frame.sparkSession
    rows = frame.select(
        *(quoted(name) for name in spark.table(table).columns if name != column)
    )
    statement = f"INSERT OVERWRITE {table} PARTITION ({quoted(column)} = :value) SELECT * FROM {{rows}}"
    spark.sql(statement, {"value": value}, rows=rows)


def truncate_partition(
    spark: SparkSession, table: str, column: str, value: str
) -> None:
    """Delete all rows in a partition but keep its directory, which readers expect to exist."""
    replace_partition(
        empty_frame(spark, spark.table(table).schema), table, column, value
    )
    Location(
        spark, f"{_get_table_location(spark, table)}/{column}={value}"
    ).make_folder()


def list_partition_values(spark: SparkSession, table: str) -> list[str]:
    """Return the values of a table's single partition column, using only catalog metadata."""
    partitions = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return [row.partition.split("=", 1)[1] for row in partitions]


def ensure_load_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create a table for incremental loads, partitioned by ``load_id``, if it does not exist.

    A partition is registered in the catalog only after all its files are written, so each load
    becomes visible atomically.
    """
    ensure_table(spark, table, extend_schema(schema, **{LOAD_ID: BIGINT}), LOAD_ID)


def get_last_load_id(spark: SparkSession, table: str) -> int:
    """Return the ID of the table's latest completed load, or 0 if there is none."""
    return max(map(int, list_partition_values(spark, table)), default=0)


def write_load(frame: DataFrame, table: str, load_id: int) -> DataFrame:
    """Write a load, overwriting any output of an interrupted attempt, and return the stored rows."""
    replace_partition(frame, table, LOAD_ID, load_id)
    return (
        frame.sparkSession.table(table).filter(F.col(LOAD_ID) == load_id).drop(LOAD_ID)
    )


def swap_table_atomically(frame: DataFrame, table: str) -> None:
    """Atomically replace the contents of an unpartitioned lookup table.

    The new version is written to a sibling directory before the table location is updated, so ``frame``
    may be derived from the table itself, and an interruption leaves the old version active. Old versions
    stay on disk for in-flight readers.
    """
    spark = frame.sparkSession
    base_path = re.sub(r"-edition-[0-9a-f]{32}$", "", _get_table_location(spark, table))
    new_path = f"{base_path}-edition-{uuid4().hex}"
    schema = spark.table(table).schema
    typed_df = frame.select(*(F.col(quoted(f.name)).cast(f.dataType) for f in schema))
    typed_df.write.parquet(new_path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION :edition", {"edition": new_path})


def _get_table_location(spark: SparkSession, table: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {detail.col_name: detail.data_type for detail in details}["Location"]


def _align_to_table_columns(frame: DataFrame, table: str) -> DataFrame:
    return frame.select(*map(quoted, frame.sparkSession.table(table).columns))
