"""Directory and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._locate = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._locate(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        if not self._files.exists(self._location):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith("."))

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(self._location, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        target = self._locate(self._location, name)
        temp_path = self._locate(self._location, f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, name: str, destination: Folder) -> None:
        """Move an entry to `destination`, failing if the name already exists there."""
        self._files.mkdirs(destination._location)
        source, target = (
            self._locate(folder._location, name) for folder in (self, destination)
        )
        if destination.has(name) or not self._files.rename(source, target):
            raise OSError(f"Cannot move {self.path}/{name} to {destination.path}")


class TemporaryFolder(Folder):
    """A new, uniquely named directory in `parent`, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/tallyframe-{purpose}-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)
