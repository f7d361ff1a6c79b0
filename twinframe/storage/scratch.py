"""Scratch storage for intermediate results, in a shared directory that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from twinframe.storage.files import HadoopFileSystem

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Maps each shared directory to this application's scratch subdirectory.
_scratch_dirs: dict[str, str] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
    if not sc.getCheckpointDir():
        if not (configured_dir or sc.master.startswith("local")):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            configured_dir
            or _get_or_create_scratch_dir(spark, f"file:{tempfile.gettempdir()}")
        )
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, qualified path in the shared directory, deleted on application exit."""
    return f"{_get_or_create_scratch_dir(spark, get_shared_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` so that downstream consumers don't reparse the same JSON."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch while it is written to multiple tables, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def save_step(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet, for iterative algorithms and frequently filtered data.

    A checkpoint inherits the size estimates of its joins, which compound with each iteration.
    Writing to Parquet and reading it back resets the estimate to the actual size.
    """
    output_dir = new_folder(rows.sparkSession, "step")
    rows.write.parquet(output_dir, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def _get_or_create_scratch_dir(spark: SparkSession, parent_dir: str) -> str:
    if parent_dir not in _scratch_dirs:
        fs = HadoopFileSystem(spark, parent_dir)
        _scratch_dirs[parent_dir] = fs.temporary_folder(
            fs.qualify(parent_dir), "twinframe"
        )
    return _scratch_dirs[parent_dir]
