"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from bisect import bisect_left

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed; rerunning the job starts from that writer's commit."""


class Folder:
    """A directory of small files, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        self._files = self._hadoop_path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path(self.path))

    def resolve(self) -> str:
        """Return the fully qualified path, independent of the working directory. Raises if it does not exist."""
        return (
            self._files.getFileStatus(self._hadoop_path(self.path)).getPath().toString()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        entries = (
            self._files.listStatus(self._hadoop_path(self.path))
            if self.has(".")
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically: write a temporary file, then rename it, so readers never see a partial write."""
        temp_name = f"draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise ConcurrentWriteError(f"{self.path} already has {new_name}")

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")


class VersionedDocument:
    """A small, atomically updated document. Revisions are files numbered from 1; the highest is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> int:
        """Return the current revision number, or 0 if none. Exponential search avoids listing a long history."""
        upper_bound = 1
        while not self._is_absent(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_absent
            )
            - 1
        )

    def read(self, revision: int) -> bytes:
        return self._folder.read(_revision_file_name(revision))

    def publish(self, revision: int, content: bytes) -> None:
        """Commit ``revision``, which must be the caller's base revision plus one."""
        self._folder.publish(_revision_file_name(revision), content)

    def current(self) -> bytes | None:
        revision = self.latest()
        return self.read(revision) if revision else None

    def replace(self, content: bytes) -> None:
        """Commit ``content`` as the next revision, regardless of the current content."""
        self.publish(self.latest() + 1, content)

    def _is_absent(self, revision: int) -> bool:
        return not self._folder.has(_revision_file_name(revision))


def _revision_file_name(revision: int) -> str:
    return f"{revision:010d}"
