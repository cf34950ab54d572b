"""File utilities built on the Hadoop FileSystem API, for any file system that Spark supports."""

from __future__ import annotations

import os
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fail if the file already exists."""
        self._write(self._path, content)

    def create_text(self, text: str) -> bool:
        """Atomically create the file with ``text``. Return False if it already exists.

        A rename never overwrites on HDFS, but it does on a local or mounted disk. There, the
        temporary file is hard-linked to the target path instead, so only one process can succeed.
        """
        temp_path = self._path.suffix(f".{uuid4().hex}.unfinished")
        self._write(temp_path, text.encode("utf-8"))
        try:
            if self._system.getUri().getScheme() != "file":
                return not self.exists() and self._system.rename(temp_path, self._path)
            os.link(temp_path.toUri().getPath(), self._path.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            self._system.delete(temp_path, False)

    def _write(self, path: JavaObject, content: bytes) -> None:
        stream = self._system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class ManagedFolder(Location):
    """A newly created, randomly named folder. No other kind of location supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
