"""Hadoop FileSystem operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file. Other stores don't, so they rely on the existence
# check before the rename, which this lock makes race-free only within one application.
_RENAME_LOCK = threading.Lock()


class Location:
    """A path whose file system is resolved from its scheme and the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Make the folder for the length of a block. One that already exists is refused."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()
        try:
            yield self.uri
        finally:
            self._fs.delete(self._path, True)

    def last_match(self) -> str | None:
        """Expand the path as a glob and return the last match in sort order, if any."""
        matches = self._fs.globStatus(self._path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Write a new file atomically, without overwriting an existing one."""
        temp_path = self._to_path(
            self._path.getParent(), f"_{uuid.uuid4().hex}.partial"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not self.exists() and self._fs.rename(temp_path, self._path):
                return
        raise (
            FileExistsError(self.uri)
            if self.exists()
            else OSError(f"cannot write {self.uri}")
        )
