"""Basic file operations for jobs, on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system. Names passed to the methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, usable by programs that don't know Spark's default file system."""
        return self._files.makeQualified(self._resolve("")).toString()

    @property
    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._resolve(pattern)) or ()
        ]

    def size(self, name: str) -> int:
        """Return the total size of a directory's files, in bytes."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def file_count(self) -> int:
        return self._files.getContentSummary(self._resolve("")).getFileCount()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically, so readers never see a partial write."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex[:8]}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._resolve(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def create_temporary(self) -> None:
        """Create this directory, which must not exist yet, and mark it for deletion when the application exits."""
        if self.exists() or not self._files.mkdirs(self._resolve("")):
            raise FileExistsError(f"could not create {self.path} as a new folder")
        self._files.deleteOnExit(self._resolve(""))

    def remove(self, name: str = "") -> None:
        """Recursively delete a file or directory. Use this only on paths created by the current run."""
        self._files.delete(self._resolve(name), True)
        self._files.cancelDeleteOnExit(self._resolve(name))
