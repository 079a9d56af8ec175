"""Directory operations on any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import bisect
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class FileSystemFolder:
    """Hadoop FileSystem wrapper for file operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> FileSystemFolder:
        return FileSystemFolder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory is missing."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._entry(pattern)) or []
        ]

    def last_number(self, name_format: str) -> int:
        """Return the highest entry number, or 0 if there are none. Numbers must be consecutive from 1.

        Exponential search needs about 2 log n existence checks, whereas a directory listing is O(n).
        """

        def is_missing(number: int) -> bool:
            return not self.contains(name_format.format(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, even on file systems that implement rename as a copy."""
        temp_name = f"_pending-{uuid.uuid4().hex}"
        self.write_bytes(temp_name, text.encode())
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.contains(new_name):
            raise FileExistsError(self.path_of(new_name))
        if not self._fs.rename(self._entry(old_name), self._entry(new_name)):
            raise OSError(f"could not rename {self.path_of(old_name)} to {new_name}")

    def make_child(self, name: str) -> FileSystemFolder:
        self._fs.mkdirs(self._entry(name))
        return self / name

    def _entry(self, name: str):
        return self._new_path(self.path_of(name))


class PersistentFolder(FileSystemFolder):
    """A persistent directory that tracks the subdirectories it allocates and can delete only those."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._made: set[str] = set()

    def new_name(self, parent: str, prefix: str = "") -> str:
        """Generate and track a unique name for a directory that the caller will create under `parent`."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(f"{parent}/{name}")
        return name

    def remove_own_among(self, unused_paths: Iterable[str]) -> set[str]:
        """Delete the unused paths that were allocated by `new_name` and return the remaining ones."""
        remaining_paths = set(unused_paths)
        for subdir in [
            subdir for subdir in self._made if self.path_of(subdir) in remaining_paths
        ]:
            if self._fs.delete(self._entry(subdir), True):
                self._made.remove(subdir)
                remaining_paths.remove(self.path_of(subdir))
        return remaining_paths


class TemporaryFolder(FileSystemFolder):
    """A uniquely named directory that this object creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._made = self._new_path(self.path)
        self._fs.mkdirs(self._made)

    def remove(self) -> None:
        self._fs.delete(self._made, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._made)
