"""File listing, moves and temporary directories on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        matches = self._system.globStatus(self._path(pattern))
        return [match.getPath().toString() for match in matches or []]

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file, creating parent directories as needed."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"Can't move {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str, name: str) -> Iterator[str]:
        """Create a uniquely named directory and delete it when the context exits."""
        path = f"{parent}/{name}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(path))
        try:
            yield path
        finally:
            self._system.delete(self._path(path), True)
