"""Basic file operations for the jobs, backed by the session's Hadoop FileSystem API."""

from uuid import uuid4

import pyarrow.fs
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(uri))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.uri}/{name}")

    def qualified(self) -> str:
        """Return the absolute URI, using the default file system's scheme if none was given."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def for_tasks(self) -> str:
        """The URI under which Python tasks open this path. Raises if PyArrow cannot reach it."""
        uri = self.qualified().replace("s3a://", "s3://", 1)
        try:
            filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
            filesystem.get_file_info(path)
        except (OSError, ValueError) as error:
            raise OSError(f"PyArrow cannot reach {self.uri}: {error}") from error
        return uri

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file. The path must exist."""
        return self._files.getFileStatus(self._path).isFile()

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def changed_at(self) -> int:
        """Return the modification time in epoch milliseconds. The path must exist."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def signature(self) -> str:
        """Return a fingerprint that changes when files under this path are added or replaced."""
        summary = self._files.getContentSummary(self._path)
        return f"{self.uri} {summary.getFileCount()} {summary.getLength()} {self.changed_at()}"

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raises FileExistsError if it already exists."""
        parent_dir = self.uri.rpartition("/")[0]
        temp_file = StoragePath(self.spark, f"{parent_dir}/.draft-{uuid4().hex}")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(self.uri)


class TemporaryFolder(StoragePath):
    """A temporary directory under ``parent``, deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tillwise-{uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
