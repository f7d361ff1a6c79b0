"""Versioned Parquet tables with idempotent writes, so restarts never lose or duplicate rows.

Each write goes to its own directory and is committed once its schema file exists. The job assigns
each write an increasing version (a micro-batch, an export, a day), and versions the table has
already reached are skipped. Nothing is overwritten or deleted, so readers never see partial writes.
A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from twinframe.storage.files import HadoopFileSystem, escape_glob

_SCHEMA_FILE = "_schema.json"
_FULL, _ADDED = "full", "added"


class _TableWrite(NamedTuple):
    number: int
    scope: str
    folder: str


class StoredTable:
    """A versioned table that supports appends and full overwrites."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark, path)
        self._held: list[_TableWrite] | None = None

    def hold(self) -> None:
        """Cache the list of committed writes, for a long-running writer such as a stream."""
        self._held = self._listed()

    def last_number(self) -> int | None:
        """Return the latest committed version, which tells a restarted job where to resume."""
        return max((write.number for write in self._writes()), default=None)

    def has(self, version: int) -> bool:
        """Return whether the latest committed version is at least `version`."""
        latest_version = self.last_number()
        return latest_version is not None and latest_version >= version

    def append(
        self, df: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `df`. The table adopts its schema, which may add columns but not change any."""
        self._write(df, version, _ADDED, partition_by)

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the table contents with `df`. Without a `version`, the write is never skipped."""
        self._write(
            df, next_number(self) if version is None else version, _FULL, partition_by
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot at version `as_of`."""
        return self._scan(self.folders(as_of))

    def read_since(self, version: int | None) -> DataFrame:
        """Read the rows written after `version`, or the rows of all writes if it is None."""
        writes = [
            write
            for write in self._writes()
            if version is None or write.number > version
        ]
        return self._scan([write.folder for write in writes])

    def folders(self, as_of: int | None = None) -> list[str]:
        """List the plain Parquet directories that make up the table, for external readers."""
        data_dirs = []
        for write in self._writes():
            if as_of is None or write.number <= as_of:
                if write.scope == _FULL:
                    data_dirs.clear()
                data_dirs.append(write.folder)
        return data_dirs

    def obsolete_folders(self) -> list[str]:
        """List the directories superseded by later writes, for a retention policy to delete."""
        active_dirs = set(self.folders())
        return [
            write.folder for write in self._writes() if write.folder not in active_dirs
        ]

    def _writes(self) -> list[_TableWrite]:
        return self._listed() if self._held is None else self._held

    def _listed(self) -> list[_TableWrite]:
        writes = {}
        for commit_marker in sorted(self._files.glob(self.path, f"*/{_SCHEMA_FILE}")):
            data_dir = commit_marker.rpartition("/")[0]
            scope, version, _ = data_dir.rpartition("/")[2].split("_")
            writes.setdefault(version, _TableWrite(int(version), scope, data_dir))
        return sorted(writes.values())

    def _write(
        self, df: DataFrame, version: int, scope: str, partition_by: Sequence[str]
    ) -> None:
        if not self.has(version):
            data_dir = f"{self.path}/{scope}_{version}_{uuid.uuid4().hex}"
            df.write.parquet(data_dir, partitionBy=list(partition_by) or None)
            self._files.write_text(f"{data_dir}/{_SCHEMA_FILE}", df.schema.json())
            if self._held is not None:
                self._held.append(_TableWrite(version, scope, data_dir))

    def _scan(self, data_dirs: list[str]) -> DataFrame:
        if not data_dirs:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        schema = json.loads(self._files.read_text(f"{data_dirs[-1]}/{_SCHEMA_FILE}"))
        reader = self.spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*map(escape_glob, data_dirs))


class MergedTable(StoredTable):
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    `merge_fn` reduces rows to their current state, for example the latest row per key, and must
    return the same result whether applied to all rows at once or to its own partial results.
    Batches are stored separately and merged on read. To limit write amplification, they are
    compacted only when at least `compact_after` batches follow the oldest directory and their
    combined size matches or exceeds it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_after: int = 16,
    ):
        super().__init__(spark, path)
        self._merge = merge_fn
        self._compact_after = compact_after
        # Committed directories are immutable, so their sizes can be cached across micro-batches.
        self._size_of = cache(self._files.size)

    def upsert(
        self, df: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Merge a batch into the table."""
        data_dirs = self.folders()
        if len(data_dirs) > self._compact_after and self._outweigh_oldest(data_dirs):
            self.replace(
                self._merge(self._scan(data_dirs).unionByName(df)),
                version,
                partition_by,
            )
        else:
            self.append(self._merge(df), version, partition_by)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the merged state at the latest version, or at version `as_of`."""
        data_dirs = self.folders(as_of)
        df = self._scan(data_dirs)
        return self._merge(df) if len(data_dirs) > 1 else df

    def _outweigh_oldest(self, data_dirs: list[str]) -> bool:
        base_size, *delta_sizes = map(self._size_of, data_dirs)
        return sum(delta_sizes) >= base_size


def next_number(*tables: StoredTable) -> int:
    """Return the next version that none of the tables has reached."""
    return max(table.last_number() or 0 for table in tables) + 1
