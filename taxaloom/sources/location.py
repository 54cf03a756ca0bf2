"""Path abstraction over the file systems that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from taxaloom.errors import WriteConflictError


class Location:
    """A local, HDFS or object store path, accessed through the Hadoop FileSystem API.

    Intended for listings and small metadata files. Pre-existing data is never overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    @property
    def _files(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the total size of this file or directory tree in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def last_match(self, pattern: str) -> Location | None:
        """Return the lexicographically last child matching the glob pattern, or None."""
        matches = self._files.globStatus((self / pattern)._path)
        return (
            Location(self._spark, matches[len(matches) - 1].getPath().toString())
            if matches
            else None
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file."""
        temp_file = Location(self._spark, f"{self}.{uuid.uuid4().hex}.partial")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise WriteConflictError(f"{target} already exists")

    @contextmanager
    def temporary_child(self) -> Iterator[Location]:
        """Create a randomly named subdirectory and delete it on exit."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        self._files.mkdirs(temp_dir._path)
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._path, True)
