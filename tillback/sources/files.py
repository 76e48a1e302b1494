"""Helpers for small files and directories on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. Entry names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.root).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        """Return the full path of an entry, for use with Spark readers and writers."""
        return f"{self.root}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, including scheme, for non-Spark readers."""
        return self._fs.makeQualified(self._entry(name)).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._entry(name))

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None."""
        statuses = self._fs.globStatus(self._entry(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the entries matching a glob pattern."""
        depth = pattern.count("/") + 1
        paths = (
            s.getPath().toString()
            for s in self._fs.globStatus(self._entry(pattern)) or ()
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make_folder(self, name: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._entry(name))

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the path of a uniquely named subdirectory and delete it on exit."""
        name = f"{prefix}-{uuid4().hex}"
        try:
            yield self.path(name)
        finally:
            self._fs.delete(self._entry(name), True)

    def move(self, source: str, target: str) -> None:
        """Rename an entry. Raise FileExistsError rather than overwrite an existing target."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        if not self._fs.rename(self._entry(source), self._entry(target)):
            raise OSError(
                f"could not rename {self.path(source)} to {self.path(target)}"
            )

    def read_json(self, name: str) -> Any:
        """Parse a small JSON file."""
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, value: Any) -> None:
        """Atomically create a small JSON file."""
        self.publish(name, json.dumps(value, indent=1).encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        tmp_name = f"{name}.{uuid4().hex}.tmp"
        stream = self._fs.create(self._entry(tmp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(tmp_name, name)

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(self.path(name))
