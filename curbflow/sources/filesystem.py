"""File system operations that Spark's readers and writers don't provide."""

import re

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


class Location:
    """A path on any file system supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self.path = self._hadoop.Path(path)
        self.file_system = self.path.getFileSystem(self._settings)

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def is_file(self) -> bool:
        return self.exists() and self.file_system.getFileStatus(self.path).isFile()

    def uri(self) -> str:
        """Return the fully qualified URI, as reported by Spark's readers."""
        return (
            self._hadoop.Path(self.file_system.makeQualified(self.path).toString())
            .toUri()
            .toString()
        )

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.path)

    def child_names(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self.file_system.listStatus(self.path)
        ]

    def matches(self, limit: int | None = None) -> list[str]:
        """Expand this path as a glob pattern and return up to ``limit`` matching paths."""
        statuses = self.file_system.globStatus(self.path) or []
        return [statuses[i].getPath().toString() for i in range(len(statuses))[:limit]]

    def read_start(self, num_bytes: int) -> bytes:
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def write(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self.file_system.create(self.path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def copy_to(self, target: "Location") -> None:
        self._hadoop.FileUtil.copy(
            self.file_system,
            self.path,
            target.file_system,
            target.path,
            False,
            False,
            self._settings,
        )

    def move_to(self, target: "Location") -> None:
        self.file_system.mkdirs(target.path.getParent())
        if not self.file_system.rename(self.path, target.path):
            raise OSError(f"{self.uri()} can't be moved to {target.uri()}")

    def remove(self) -> None:
        """Delete this path recursively. Only use on folders that the caller created in the current run."""
        self.file_system.delete(self.path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader with the file age limit effectively disabled.

    Files moved into the source keep their modification time and could otherwise be skipped as too old.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a path that a file stream accepts, converting a single file to a glob that matches only that file."""
    return (
        f"{escape_glob(path[:-1])}[{path[-1]}]"
        if Location(spark, path).is_file()
        else path
    )
