"""Directory listings and small text file I/O on any file system that Spark can access."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    @property
    def qualified_path(self) -> str:
        """Like ``uri``, but without percent-encoding."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def resolved_path(self) -> str:
        """Return the absolute path with its scheme. The directory must exist."""
        return self.file_system.resolvePath(self.hadoop_path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path, which must exist."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def create(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: "Folder") -> None:
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.file_system.exists(self.hadoop_path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.hadoop_path)
        )

    def partitions(self, column: str) -> dict[str, "Folder"]:
        """Return the partition directories for ``column``, keyed by partition value."""
        prefix = f"{column}="
        return {
            name.removeprefix(prefix): self / name
            for name in self.names()
            if name.startswith(prefix)
        }

    def numbered_partitions(self, column: str) -> dict[int, "Folder"]:
        """Like ``partitions``, but for an integer column and sorted in ascending order."""
        partitions = self.partitions(column)
        return {int(value): partitions[value] for value in sorted(partitions, key=int)}

    def has(self, name: str) -> bool:
        return self.file_system.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raise FileExistsError if it already exists."""
        temp_path = self._entry(f".{uuid.uuid4().hex}.draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self.file_system.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _entry(self, name: str):
        return self.hadoop_path.suffix(f"/{name}")
