"""File operations missing from Spark's API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on the local file system, HDFS or an object store, depending on its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The directory's normalized, fully qualified URI."""
        return self._system.makeQualified(self._location).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or [] if the directory doesn't exist."""
        statuses = self._system.globStatus(self._entry(pattern)) or []
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._system.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Never overwrites."""
        temp_path = self._entry(f"_unfinished-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to the `target` directory, keeping its name. Never overwrites."""
        destination = target._entry(name)
        self._system.mkdirs(destination.getParent())
        if target.has(name) or not self._system.rename(self._entry(name), destination):
            raise FileExistsError(f"{target.path}/{name}")

    def make_temporary(self) -> None:
        """Create the directory, which must not exist, and delete it on application exit."""
        if self._system.exists(self._location):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    @contextmanager
    def for_a_while(self) -> Iterator[str]:
        """Create the directory, which must not exist, and delete it when the context exits."""
        self.make_temporary()
        try:
            yield self.path
        finally:
            self._system.delete(self._location, True)
            self._system.cancelDeleteOnExit(self._location)

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)
