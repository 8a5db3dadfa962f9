"""File utilities for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_type(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def has(self, name: str = "") -> bool:
        """Return whether the named entry exists. If `name` is omitted, check the directory itself."""
        return self._files.exists(self._child(name))

    def names(self, subdir: str = "") -> list[str]:
        statuses = (
            self._files.listStatus(self._child(subdir)) if self.has(subdir) else ()
        )
        return [status.getPath().getName() for status in statuses]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subdirectory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def create(self) -> None:
        if not self.has():
            self._files.mkdirs(self._child(""))

    def absolute(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._files.makeQualified(self._child("")).toString()

    def move_files(self, source: str, target: str) -> None:
        """Move data files between subdirectories. Retrying after an interruption moves the remaining files."""
        self._files.mkdirs(self._child(target))
        for name in self.names(source):
            if not name.startswith("_"):
                self._rename(f"{source}/{name}", f"{target}/{name}")

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small text file. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._child(temp_name), False)) as stream:
            stream.write(bytearray(text.encode()))
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name} was written by another job.")
        self._rename(temp_name, name)

    def _rename(self, source: str, target: str) -> None:
        if not self._files.rename(self._child(source), self._child(target)):
            raise FileExistsError(f"{self.path}/{target} was written by another job.")

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()
