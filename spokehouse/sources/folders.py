"""Helpers for managing small metadata files on any file system Spark is configured to access."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API. All names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._files.makeQualified(self._root).depth()

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def names(self, subfolder: str, prefix: str = "") -> list[str]:
        """Return the sorted names in ``subfolder`` that start with ``prefix``, or ``[]`` if it is missing."""
        path = self._hadoop_path(self._root, subfolder)
        if not self._files.exists(path):
            return []
        names = (status.getPath().getName() for status in self._files.listStatus(path))
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically."""
        with self.publishing(name) as staging_path:
            stream = self._files.create(self._hadoop_path(staging_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path to write to, and rename it to ``name`` if the block succeeds."""
        staging_name = f"_draft-{uuid4().hex}"
        yield f"{self.path}/{staging_name}"
        self.move(staging_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        source, target = (
            self._hadoop_path(self._root, relative_path)
            for relative_path in (name, new_name)
        )
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._files.mkdirs(target.getParent())
        if not self._files.rename(source, target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Delete a file or folder recursively. Callers must only delete paths they wrote in this run."""
        self._files.delete(self._hadoop_path(self._root, name), True)
