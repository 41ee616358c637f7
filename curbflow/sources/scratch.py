"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results live there and not on executors, so losing an executor loses none of them.
Every folder handed out is newly made, and only those folders are ever removed.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from curbflow.session import temporary_settings
from curbflow.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Once a result is materialized, its shuffle files are never read again and can be cleaned up.
MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, which must be configured unless running in local mode."""
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_folder:
        return configured_folder.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="curbflow-")).as_uri())
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/curbflow-{uuid4().hex}"
    location = Location(spark, folder)
    location.make_folder()
    location.file_system.deleteOnExit(location.path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield an empty folder and delete it when the block exits. Intended for long-running jobs."""
    folder = create_temp_folder(spark)
    try:
        yield folder
    finally:
        location = Location(spark, folder)
        location.remove()
        location.file_system.cancelDeleteOnExit(location.path)


def create_temp_database(spark: SparkSession) -> str:
    """Create a catalog database and return its name. Its table data is deleted when the application exits."""
    name = f"curbflow_scratch_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :folder",
        {"folder": create_temp_folder(spark)},
    )
    return name


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet, under ``folder`` if given, and read it back.

    This truncates the lineage. Unlike an RDD checkpoint, it preserves column pruning and gives the planner
    accurate size statistics. Skew join optimization is forced for the write, whatever the session's setting.
    """
    spark = df.sparkSession
    path = f"{folder or create_temp_folder(spark)}/rows-{uuid4().hex}"
    with temporary_settings(spark, MATERIALIZE_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
