"""Small-file I/O and directory listing on any Hadoop-compatible file system (local, HDFS, object stores)."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder that may not exist yet. Entry names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether a folder or file exists at this path."""
        return self._files.exists(self._hadoop_path(self.path))

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._files.exists(self._hadoop_path(self / name))

    def names_descending(self, pattern: str = "*") -> Iterator[str]:
        """Return the entry names that match a glob pattern, in descending order."""
        matches = (
            self._files.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        return (match.getPath().getName() for match in reversed(matches))

    def size(self, name: str) -> int:
        """Return the size of an entry in bytes, including any nested files."""
        return self._files.getContentSummary(self._hadoop_path(self / name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file fully into memory."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a text file. Fails if it exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file. Fails if it exists."""
        stream = self._files.create(self._hadoop_path(self / name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Fails if the target exists."""
        source = self._hadoop_path(self / name)
        target = self._hadoop_path(self / new_name)
        self._files.mkdirs(target.getParent())
        if self.holds(new_name) or not self._files.rename(source, target):
            raise OSError(f"Could not rename {self / name} to {new_name}.")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Yield a uniquely named temporary subfolder and delete it on exit."""
        child = copy(self)
        child.path = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield child
        finally:
            self._files.delete(self._hadoop_path(child.path), True)
