"""Read and write small metadata files on any file system Spark is configured for."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already published to the same path."""


class Folder:
    """A directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at this relative path."""
        return self._files.exists(self._child(name))

    def has_match(self, pattern: str) -> bool:
        """Return whether any name matches a glob pattern."""
        return self.last_name(pattern) is not None

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI of the directory or a child, valid in any session and working directory."""
        return self._files.makeQualified(self._child(name)).toString()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, if any."""
        statuses = self._files.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def names(self, pattern: str) -> list[str]:
        """Return all names that match a glob pattern, in sorted order."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or []
        ]

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small binary file."""
        with self.publishing(name) as temp_path:
            stream = self._files.create(self._hadoop_path(temp_path), False)
            try:
                stream.write(content)
            finally:
                stream.close()

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary path and rename it to ``name`` on success. Never overwrites an existing path."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        yield f"{self.path}/{temp_name}"
        if self.has(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise ConcurrentWriteError(
                f"{self.path}/{name} was written by someone else"
            )

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")


class Journal:
    """A directory of JSON entries numbered consecutively from 1. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._number, self._text = 0, "{}"

    def last(self) -> tuple[int, dict[str, Any]]:
        """Return the latest entry's sequence number and content, or ``(0, {})`` if the journal is empty.

        Uses exponential search from the last known entry to avoid listing the directory.
        """
        sequence_no, step = self._number, 1
        while self._folder.has(_entry_name(sequence_no + step)):
            sequence_no, step = sequence_no + step, step * 2
        while step := step // 2:
            sequence_no += step * self._folder.has(_entry_name(sequence_no + step))
        if sequence_no != self._number:
            self._text, self._number = (
                self._folder.read_text(_entry_name(sequence_no)),
                sequence_no,
            )
        return sequence_no, json.loads(self._text)

    def add(self, sequence_no: int, entry: dict[str, Any]) -> None:
        """Write an entry under the next sequence number, failing if another writer has already used it."""
        self._folder.publish_text(_entry_name(sequence_no), json.dumps(entry))


def _entry_name(sequence_no: int) -> str:
    return f"{sequence_no:010d}.json"
