"""Small-file I/O on any Hadoop-compatible file system. No operation deletes or overwrites files."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# A local rename overwrites its target, so serialize renames across the application's threads.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory that may not exist yet. All ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def list(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(name))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def copy(self, name: str, target: Folder) -> None:
        """Copy a file or subfolder into ``target``, where it must not already exist."""
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._fs,
            self._child(name),
            target._fs,
            target._child(name),
            False,
            False,
            self._fs.getConf(),
        )

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if another writer created it first."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not self._fs.exists(target_path) and self._fs.rename(
                temp_path, target_path
            ):
                return True
        if self._fs.exists(target_path):
            return False
        raise OSError(f"could not create {self.path}/{name}")
