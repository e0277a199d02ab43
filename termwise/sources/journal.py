"""An append-only log of small, numbered JSON records on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._system.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._hadoop_path(self._root, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def head(self, name: str, size: int) -> bytes:
        """Read up to `size` bytes from the start of a file."""
        with closing(self._system.open(self._hadoop_path(self._root, name))) as stream:
            return bytes(stream.readNBytes(size))

    def create(self, name: str, text: str) -> None:
        """Create a file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._hadoop_path(self._root, f"_{uuid4().hex}")
        target_path = self._hadoop_path(self._root, name)
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class Journal:
    """An append-only log of immutable records, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = HadoopFolder(spark, path)

    def newest_first(self) -> Iterator[tuple[int, dict[str, Any]]]:
        """Lazily yield (sequence number, record) pairs, newest first."""
        for name in reversed(self._folder.names()):
            yield int(name.removesuffix(".json")), json.loads(self._folder.read(name))

    def last(self) -> tuple[int, dict[str, Any] | None]:
        """Return the latest sequence number and its record, or (0, None) if the journal is empty."""
        return next(self.newest_first(), (0, None))

    def __contains__(self, number: int) -> bool:
        return f"{number:012d}.json" in self._folder.names()

    def add(self, number: int, record: dict[str, Any]) -> None:
        """Write a record. Raises FileExistsError if its sequence number is already in use."""
        self._folder.create(f"{number:012d}.json", json.dumps(record))
