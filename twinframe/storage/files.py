"""Directory listing and small-file I/O on any file system accessible to the Spark session."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify(spark: SparkSession, path: str) -> str:
    """Return `path` qualified with the scheme and authority that the session resolves it to.

    Python tasks need qualified paths because they don't know the session's default file system.
    """
    return HadoopFileSystem(spark, path).qualify(path)


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified URI of `path`."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def glob(self, base_dir: str, pattern: str) -> list[str]:
        """List the paths under `base_dir` that match `pattern`."""
        statuses = (
            self._system.globStatus(self._path(f"{escape_glob(base_dir)}/{pattern}"))
            or []
        )
        return [status.getPath().toString() for status in statuses]

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file."""
        target_path = self._path(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}")
        if self._system.exists(target_path):
            raise FileExistsError(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, target_path):
            raise OSError(f"Could not create {path}")

    def create_folder(self, path: str) -> None:
        """Create a directory, failing if it already exists."""
        if self._system.exists(self._path(path)):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))

    def temporary_folder(self, parent_dir: str, prefix: str) -> str:
        """Create a uniquely named directory that Hadoop deletes when the application exits."""
        temp_dir = f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.create_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir
