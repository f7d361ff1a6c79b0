"""Read and write response bodies as one file per page, named by scan ID and page number."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

import twinframe.sources
from twinframe.sources.task_files import resolve
from twinframe.storage.files import HadoopFileSystem, escape_glob, qualify

_FILE_NAME_TEMPLATE = "scan_%d_page_%d.json"
_FILE_PATTERN = r"^scan_(-?[0-9]+)_page_(-?[0-9]+)\.json$"


def write_page_files(pages: DataFrame, folder: str, subfolders: int = 16) -> int:
    """Write each `body` unchanged to a UTF-8 file in a new folder and return the file count.

    Spark's text writer would append a newline, so tasks write the files directly. Each file is
    written to a temporary path and renamed once complete, and task retries are idempotent.
    Increase `subfolders` if the file system limits the number of entries per folder.
    """
    folder = qualify(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve(folder)
        for batch in batches:
            for subfolder in batch["subfolder"].unique().to_pylist():
                fs.create_dir(f"{root}/{subfolder}")
            for subfolder, name, body in zip(*batch.columns):
                temp_path = f"{root}/{subfolder}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as file:
                    file.write(body.as_buffer())
                fs.move(temp_path, f"{root}/{subfolder}/{name}")
            yield batch.select(["subfolder"])

    HadoopFileSystem(pages.sparkSession, folder).create_folder(folder)
    cloudpickle.register_pickle_by_value(twinframe.sources)
    files = pages.selectExpr(
        f"pmod(xxhash64(scan_id, page_no), {subfolders}) AS subfolder",
        f"format_string('{_FILE_NAME_TEMPLATE}', scan_id, page_no) AS name",
        "body",
    )
    return files.mapInArrow(write_partition, "subfolder BIGINT").count()


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the page files under a folder as `scan_id`, `page_no` and `body`."""
    files = spark.read.schema("body STRING").text(
        escape_glob(folder),
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter=_FILE_NAME_TEMPLATE.replace("%d", "*"),
    )
    file_name = col("_metadata.file_name")
    return files.select(
        regexp_extract(file_name, _FILE_PATTERN, 1).cast("bigint").alias("scan_id"),
        regexp_extract(file_name, _FILE_PATTERN, 2).cast("int").alias("page_no"),
        "body",
    )
