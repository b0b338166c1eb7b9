"""Directory listing and small metadata file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cached_property
from os import PathLike
from uuid import uuid4

from pyspark.sql import SparkSession

from curate.functions.clock import EPOCH


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str | PathLike[str]) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def beside(self, name: str) -> Location:
        """Return the sibling path with the given name."""
        return Location(self.spark, self.uri().rpartition("/")[0]) / name

    def exists(self) -> bool:
        """Return whether the path exists. File system errors other than "not found" are raised."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark hides. A missing directory gives an empty list."""
        return sorted(self._entries())

    def modification_times(self) -> dict[str, datetime]:
        """Return the UTC modification time of each entry in :meth:`names`."""
        entries = self._entries().items()
        return {
            name: EPOCH + timedelta(milliseconds=status.getModificationTime())
            for name, status in entries
        }

    def _entries(self) -> dict:
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status for name, status in entries if not name.startswith(("_", "."))
        }

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        """Read a small metadata file as UTF-8 text."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_file(self, name: str, content: str | bytes) -> None:
        """Atomically create a small file in this directory. An existing file is never overwritten."""
        temp_file = self / f"_{uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(
                content.encode("utf-8") if isinstance(content, str) else content
            )
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def create_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")


class NewFolder(Location):
    """A uniquely named directory under ``parent``. This is the only kind of location that can be deleted."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}{uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)


class TemporaryFolder(NewFolder):
    """A directory that is created immediately and deleted on application exit, unless removed earlier."""

    def __init__(self, parent: Location, purpose: str) -> None:
        super().__init__(parent, f"{purpose}-")
        self.create_folder()
        self._file_system.deleteOnExit(self._hadoop_path)
