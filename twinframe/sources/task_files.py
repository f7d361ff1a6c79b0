"""File access inside Python tasks, which cannot use the file systems of the Spark session."""

import re
from urllib.parse import quote

import pyarrow.dataset as ds
from pyarrow import fs

_QUALIFIED_URI_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]+):(?://([^/]*))?(/.*)", re.DOTALL
)
_DATA_FILE_PATTERN = re.compile(r"[^._].*\.parquet")


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark URI to an Arrow file system and path.

    Unqualified paths are rejected: a task would treat them as local, regardless of how Spark
    resolves them.
    """
    uri_match = _QUALIFIED_URI_PATTERN.fullmatch(uri)
    if not uri_match:
        raise ValueError(
            f"Expected a path with its file system, like hdfs://host/a: {uri}"
        )
    scheme, authority, path = uri_match.groups("")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")


class ParquetFolder:
    """A directory of Parquet files written by Spark, listed in partition order."""

    def __init__(self, uri: str):
        self._system, self._path = resolve(uri)

    def names(self) -> list[str]:
        """List data file names, shortest first, as partition numbers can exceed their padding."""
        file_infos = self._system.get_file_info(fs.FileSelector(self._path))
        names = filter(
            _DATA_FILE_PATTERN.fullmatch, (info.base_name for info in file_infos)
        )
        return sorted(names, key=lambda name: (len(name), name))

    def open(self, name: str | None = None) -> ds.Dataset:
        """Open one file, or the whole directory, as a dataset for batched or filtered reads."""
        return ds.dataset(
            f"{self._path}/{name}" if name else self._path, filesystem=self._system
        )
