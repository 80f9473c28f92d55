"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"([\\{}\[\]*?])")


@dataclass(frozen=True)
class Location:
    """A file or folder on shared storage."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark's readers match it literally."""
        return _GLOB_CHARACTERS.sub(r"\\\1", self.path)

    @property
    def stream_pattern(self) -> str:
        """The path as a glob, since file streams only accept a single file as a glob match."""
        parent, _, name = self.pattern.rstrip("/").rpartition("/")
        escaped_name = name.replace(",", r"\,")
        return f"{parent or '.'}/{{{escaped_name}}}"

    @property
    def qualified(self) -> str:
        """The fully qualified path, for code that does not know Spark's default file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def create_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def child_names(self, pattern: str = "*") -> Iterator[str]:
        """Yield the matching child names in descending order, fetching them lazily from the JVM."""
        fs, _ = self._resolve()
        matches = fs.globStatus(self._hadoop_path(f"{self.pattern}/{pattern}")) or []
        for index in reversed(range(len(matches))):
            yield matches[index].getPath().getName()

    def size(self) -> tuple[int, int]:
        """Return the number of files at or under this path and their total size in bytes."""
        fs, path = self._resolve()
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        fs, path = self._resolve()
        destination = target._resolve()[1]
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def discard(self) -> None:
        """Delete recursively. Only for uniquely named working folders that this job created."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def discard_on_exit(self) -> None:
        """Like ``discard``, but deferred until the application exits."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    def _hadoop_path(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    def _resolve(self):
        path = self._hadoop_path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
