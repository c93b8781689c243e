"""Folder operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._resolve().getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        return self._fs.isDirectory(self._resolve())

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def create(self) -> None:
        self._fs.mkdirs(self._resolve())

    def create_until_exit(self) -> None:
        """Create the folder and mark it for deletion on application exit. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._fs.deleteOnExit(self._resolve())

    def names(self, pattern: str) -> Sequence[str]:
        """List the names that match a glob, in ascending order. Each name is fetched lazily from the JVM."""
        return _FileNameSequence(self._fs.globStatus(self._resolve(pattern)) or [])

    def names_descending(self, pattern: str) -> Iterator[str]:
        return reversed(self.names(pattern))

    def size(self, name: str) -> int:
        """Return the total size in bytes of the files in a subfolder."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a subfolder. Fail if the destination already exists."""
        renamed = not self.contains(new_name) and self._fs.rename(
            self._resolve(name), self._resolve(new_name)
        )
        # If another writer creates the destination after the check, Hadoop moves the folder into it and reports success.
        if not renamed or self.contains(f"{new_name}/{name}"):
            raise FileExistsError(self.child(new_name))

    def write(self, name: str, content: bytes = b"") -> None:
        """Write a small new file atomically."""
        temp_name = f"_pending-{uuid.uuid4().hex}"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.contains(name) or not self._fs.rename(
            self._resolve(temp_name), self._resolve(name)
        ):
            raise FileExistsError(self.child(name))

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on folders that the caller created."""
        self._fs.delete(self._resolve(name), True)

    def _resolve(self, name: str | None = None):
        return self._hadoop_path(self.child(name) if name else self.path)


class _FileNameSequence(Sequence[str]):
    def __init__(self, statuses):
        self._statuses = statuses
        self._length = len(statuses)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> str:
        return self._statuses[index].getPath().getName()
