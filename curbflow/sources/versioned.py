"""A keyed Parquet table with atomic, versioned commits.

Plain Parquet has no ``MERGE``, so each change is written to a new folder containing only the changed
rows, and is committed once Spark writes its ``_SUCCESS`` marker. Nothing is rewritten in place, so an
interruption loses no data. Writing a version again, as when a stream replays a batch, is idempotent.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from curbflow.schemas import BIGINT, extend_schema
from curbflow.sources.filesystem import Location
from curbflow.sources.tables import empty_frame

SNAPSHOT, CHANGES = "snapshot", "changes"
FOLDER_NAME = re.compile(rf"([0-9]+)-({SNAPSHOT}|{CHANGES})")


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table at ``path``. Reads return the latest snapshot with subsequent changes applied.

    Every ``snapshot_every``-th version is written as a snapshot to keep reads fast. Versions before a
    snapshot are needed only by in-flight reads and are deleted ``grace_versions`` versions later. An
    instance deletes only the versions it wrote, so those from earlier processes remain.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    snapshot_every: int = 100
    grace_versions: int = 120
    _written: list[tuple[int, str]] = field(
        default_factory=list, init=False, repr=False
    )

    def exists(self) -> bool:
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        return self._current_rows(self._live_folders())

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written in the given version, excluding deletes."""
        folders = (_folder_name(version, kind) for kind in (SNAPSHOT, CHANGES))
        return self._current_rows(list(filter(self._is_complete, folders)))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table by committing ``df`` as a snapshot."""
        version = self._next_version() if version is None else version
        self._commit(self._stamped(df, version), version, SNAPSHOT)

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert one row per key, or delete the key if the optional ``deleted`` column is true."""
        version = self._next_version() if version is None else version
        changes = self._stamped(changes, version)
        if version % self.snapshot_every:
            self._commit(changes, version, CHANGES)
        elif live_folders := self._live_folders():
            self.replace(
                self._latest(self._stored(live_folders).unionByName(changes)), version
            )
        else:
            self.replace(changes.filter(~F.col("deleted")), version)

    def _current_rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self.schema)
        if len(folders) == 1:
            return (
                self._stored(folders)
                .filter(~F.col("deleted"))
                .select(*self.schema.names)
            )
        return self._latest(self._stored(folders))

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.keys]
        latest_record = F.max_by(F.struct(*value_columns, "deleted"), "version").alias(
            "newest"
        )
        latest_df = (
            versioned_df.groupBy(*self.keys)
            .agg(latest_record)
            .select(*self.keys, "newest.*")
        )
        return latest_df.filter(~F.col("deleted")).select(*self.schema.names)

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        is_deleted = F.col("deleted") if "deleted" in df.columns else F.lit(False)
        version_column = F.lit(version).cast(BIGINT).alias("version")
        return df.select(
            *self.schema.names, version_column, is_deleted.alias("deleted")
        )

    def _stored(self, folders: list[str]) -> DataFrame:
        schema = extend_schema(self.schema, version=BIGINT, deleted=BooleanType())
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _commit(self, versioned_df: DataFrame, version: int, kind: str) -> None:
        folder = _folder_name(version, kind)
        writer = versioned_df.write.mode("overwrite")
        if self._is_complete(folder):
            # A replayed batch must still be evaluated for the stream to commit its state.
            writer.format("noop").save()
        else:
            writer_with_marker = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer_with_marker.parquet(f"{self.path}/{folder}")
            self._written.append((version, kind))
            self._expire(version - self.grace_versions)

    def _expire(self, min_readable_version: int) -> None:
        snapshots = (version for version, kind in self._written if kind == SNAPSHOT)
        min_retained_version = max(
            (version for version in snapshots if version <= min_readable_version),
            default=0,
        )
        while self._written[0][0] < min_retained_version:
            Location(
                self.spark, f"{self.path}/{_folder_name(*self._written.pop(0))}"
            ).remove()

    def _is_complete(self, folder: str) -> bool:
        return Location(self.spark, f"{self.path}/{folder}/_SUCCESS").exists()

    def _live_folders(self) -> list[str]:
        """List committed version folders, newest first, up to and including the latest snapshot."""
        folders = filter(
            FOLDER_NAME.fullmatch, Location(self.spark, self.path).child_names()
        )
        live_folders = []
        for folder in filter(self._is_complete, sorted(folders, reverse=True)):
            live_folders.append(folder)
            if folder.endswith(SNAPSHOT):
                break
        return live_folders

    def _next_version(self) -> int:
        live_folders = self._live_folders()
        return int(FOLDER_NAME.fullmatch(live_folders[0])[1]) + 1 if live_folders else 0


def _folder_name(version: int, kind: str) -> str:
    return f"{version:012}-{kind}"
