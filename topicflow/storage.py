"""Directory listing and small-file I/O for any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession


class Storage:
    """Wraps Hadoop FileSystem operations that PySpark does not expose."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._hadoop = spark._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._made: set[str] = set()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._hadoop), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def size(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(
                self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def rename(self, path: str, new_path: str) -> None:
        fs, hadoop_path = self._locate(path)
        if not fs.rename(hadoop_path, self._path(new_path)):
            raise OSError(f"could not rename {path} to {new_path}")

    def publish_text(self, path: str, text: str) -> None:
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically so that readers never see a partial write."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        temp_path = self._path(hadoop_path.getParent(), f".{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"could not publish {path}")
        self._made.add(path)

    def unused_path(self, folder: str, prefix: str) -> str:
        """Generate and track a random path under ``folder`` for the caller to write to."""
        path = f"{folder}/{prefix}-{uuid.uuid4().hex[:12]}"
        self._made.add(path)
        return path

    def discard_own(self, keep: Collection[str]) -> None:
        """Delete all paths published or generated by this instance, except those in ``keep``."""
        for path in self._made.difference(keep):
            self.remove(path)
            self._made.remove(path)

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Use only for paths the caller wrote during this run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
