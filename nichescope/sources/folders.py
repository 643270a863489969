"""Access to small metadata files on any file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. `name` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def greatest_name(self, name: str, pattern: str) -> str | None:
        """Return the lexicographically last glob match in a subdirectory, or None. Only that name is fetched from the JVM."""
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{self.path}/{name}")
        entries = self._files.globStatus(self._hadoop_path(f"{escaped_dir}/{pattern}"))
        return entries[-1].getPath().getName() if entries else None

    def names(self, name: str) -> list[str]:
        """List the entry names of a subdirectory in sorted order."""
        entries = self._files.listStatus(self._at(name)) if self.has(name) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def address(self) -> str:
        """Return the fully qualified path, which resolves to the same location in every session."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def depth(self) -> int:
        """Return the depth of the directory below the file system root."""
        return self._files.makeQualified(self._hadoop_path(self.path)).depth()

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        target_path = self._at(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
