"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which is interpreted the same way on every node."""
        return self._fs.makeQualified(self._new_path(self.path)).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Use only on paths the caller created."""
        self._fs.delete(self._at(name), True)

    def create_temporary(self) -> None:
        """Create this directory, which must not already exist, and register it for deletion on application exit."""
        if self.exists("."):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._at("."))
        self._fs.deleteOnExit(self._at("."))

    @contextmanager
    def created_for_a_while(self) -> Iterator[Folder]:
        """Create this directory, which must not already exist, and delete it when the ``with`` block exits."""
        self.create_temporary()
        try:
            yield self
        finally:
            self.remove(".")
