"""Access a dataset folder containing one city's tables, raw files and recorded messages."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.sources.filesystem import Location


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset table, which may be a single Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def resolve_raw_source(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a raw source: its line archive if one exists, otherwise the folder ``name``."""
    archive_path = table_path(data_dir, name)
    return (
        archive_path
        if Location(spark, archive_path).exists()
        else archive_path.removesuffix(".parquet")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
