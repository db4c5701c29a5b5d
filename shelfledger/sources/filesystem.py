"""Manage directories and small marker files on any file system supported by Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on HDFS, an object store or a local disk, accessed through the session's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._path_class(str(path))
        self._filesystem = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._filesystem.makeQualified(jvm_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        # Reuse the parent's file system to save a dozen JVM calls.
        child = object.__new__(HadoopPath)
        vars(child).update(vars(self), _path=self._path_class(f"{self}/{name}"))
        return child

    @property
    def uri(self) -> str:
        """The path as an absolute, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._filesystem.exists(self._path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they don't exist."""
        self._filesystem.mkdirs(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._path)
        )

    def touch(self) -> None:
        """Create an empty file if it doesn't exist."""
        self._filesystem.createNewFile(self._path)

    def publish(self, content: bytes) -> None:
        """Write a small file to a temporary path, then rename it so readers never see a partial write."""
        temp_path = self._path_class(
            f"{self._path.getParent().toString()}/.{self._path.getName()}.draft"
        )
        stream = self._filesystem.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._filesystem.rename(temp_path, self._path):
            raise OSError(f"Could not create {self}")


class ManagedFolder(HadoopPath):
    """A directory created and owned by this object, and therefore the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()

    def remove_file(self, name: str) -> None:
        """Delete one file from the directory."""
        self._filesystem.delete((self / name)._path, False)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._filesystem.delete(self._path, True)
