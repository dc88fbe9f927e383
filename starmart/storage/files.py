"""Manage small metadata files on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on HDFS, an object store or a local disk. It never reads or writes table data."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def count(self, pattern: str) -> int:
        """Count the paths under this folder that match a glob pattern."""
        return len(self._matches(pattern))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder matching a glob pattern, if any."""
        matches = self._matches(pattern)
        # Hadoop returns the matches sorted by name.
        return matches[-1].getPath().getName() if len(matches) else None

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to this file, which must not already exist."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> bool:
        """Rename this path in a single operation. Return False if that fails or `target` exists."""
        return not target.exists() and self._file_system.rename(
            self._path, target._path
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def make_temporary_folder(self, name: str) -> "Location":
        """Create a subfolder that is deleted when the application exits."""
        folder = self / name
        if folder.exists():
            raise FileExistsError(folder.uri)
        folder.make_folder()
        self._file_system.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def passing_folder(self, name: str) -> Iterator["Location"]:
        """Yield a new subfolder and delete it when the block exits. It must not already exist."""
        folder = self.make_temporary_folder(name)
        try:
            yield folder
        finally:
            self._file_system.delete(folder._path, True)

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._path) or []

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
