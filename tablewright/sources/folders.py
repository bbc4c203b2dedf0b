"""Directory operations on any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API, on local disk or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        return self._files.makeQualified(self._root).toString()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories that match a glob pattern."""
        statuses = self._files.globStatus(self._hadoop_path(self._root, pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._files.create(self._hadoop_path(self._root, name), False).close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        stream = self._files.create(self._hadoop_path(self._root, name))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def create_temporary(self) -> None:
        """Create this directory, failing if it exists, and delete it when the application exits."""
        if self._files.exists(self._root):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)
