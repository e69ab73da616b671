"""Directory and marker file operations on any Spark-writable file system. Handles no row data."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A path on one of the session's Hadoop file systems. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so it is unambiguous across nodes."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def add_marker(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._file_system.create((self / name)._hadoop_path).close()

    def move_to(self, target: Folder) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete recursively. Use only on temporary directories created by the current job."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the Spark application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)
