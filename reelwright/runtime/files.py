"""Small-file I/O and temporary directories on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def create_folder(self, path: str) -> str:
        """Create a directory if it does not exist and return its fully qualified URI."""
        self._system.mkdirs(self._path(path))
        return self._system.makeQualified(self._path(path)).toString()

    def folders_in(self, path: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories of ``path``."""
        entries = self._system.listStatus(self._path(path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``, recursively."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` instead of overwriting an existing file."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)


class TemporaryFolder(HadoopFileSystem):
    """A new, uniquely named directory under ``parent``. This package never deletes data outside such directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._created = self._path(self.path)
        self._system.mkdirs(self._created)

    def remove(self) -> None:
        self._system.delete(self._created, True)

    def remove_partition(self, partition_id: int) -> None:
        """Delete one partition of the table in this directory, which must be partitioned by ``part``."""
        self._system.delete(self._path(self._created, f"part={partition_id:d}"), True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._created)
