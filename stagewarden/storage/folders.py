"""Folder operations on any Hadoop file system that the Spark session is configured for."""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path with the file system operations that the sinks need."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{str(self.path).rstrip('/')}/{name}".rstrip("/"))

    @property
    def name(self) -> str:
        return posixpath.basename(str(self.path).rstrip("/"))

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, posixpath.dirname(str(self.path).rstrip("/")) or ".")

    @cached_property
    def hadoop_path(self):
        """The Hadoop ``FileSystem`` and ``Path`` JVM objects for this folder."""
        jvm_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(str(self.path))
        return jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm_path

    def absolute(self) -> Folder:
        """Return this folder with a fully qualified path, including the scheme."""
        fs, jvm_path = self.hadoop_path
        return Folder(self.spark, fs.makeQualified(jvm_path).toString())

    def exists(self) -> bool:
        fs, jvm_path = self.hadoop_path
        return fs.exists(jvm_path)

    def is_file(self) -> bool:
        fs, jvm_path = self.hadoop_path
        return fs.getFileStatus(jvm_path).isFile()

    def create(self) -> Folder:
        fs, jvm_path = self.hadoop_path
        if not fs.exists(jvm_path):
            fs.mkdirs(jvm_path)
        return self

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        fs, jvm_path = self.hadoop_path
        target.parent.create()
        if target.exists() or not fs.rename(jvm_path, target.hadoop_path[1]):
            raise OSError(f"{self.path} could not be renamed to {target.path}.")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        fs, jvm_path = self.hadoop_path
        fs.delete(jvm_path, True)

    def _matches(self, pattern: str):
        fs, jvm_path = (self / pattern).hadoop_path
        return fs.globStatus(jvm_path) or []

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names that match a glob, or ``[]`` if the folder is missing."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names`, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        fs, jvm_path = (self / name).hadoop_path
        stream = fs.open(jvm_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, contents: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        fs, target_path = (self / name).hadoop_path
        _, temp_path = (self / f"_draft-{uuid.uuid4().hex}").hadoop_path
        stream = fs.create(temp_path, False)
        try:
            stream.write(contents)
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another run.")
