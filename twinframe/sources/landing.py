"""Readers for the landing folder, which holds raw Parquet tables ingested from the twin service."""

from pyspark.sql import DataFrame, SparkSession

from twinframe.storage.files import escape_glob

_EXPORTED_RECORD_SCHEMA = (
    "record_id BIGINT, export_no INT, fetched_at TIMESTAMP, doc STRING"
)

SCHEMAS = {
    "scan_requests": (
        "scan_id BIGINT, dataset STRING, submitted_at TIMESTAMP,"
        " load_options ARRAY<STRUCT<name STRING, value STRING>>"
    ),
    "result_pages": (
        "fetch_id BIGINT, scan_id BIGINT, page_no INT, request_token STRING,"
        " fetched_at TIMESTAMP, status INT, reason STRING, body STRING"
    ),
    "resumed_fetches": (
        "fetch_id BIGINT, scan_id BIGINT, request_token STRING,"
        " fetched_at TIMESTAMP, status INT, reason STRING, body STRING"
    ),
    "twin_records": _EXPORTED_RECORD_SCHEMA,
    "relationship_records": _EXPORTED_RECORD_SCHEMA,
    "reading_records": "record_id BIGINT, twin_id STRING, fetched_at TIMESTAMP, doc STRING",
    "twin_models": "model_id STRING, display_name STRING, parents ARRAY<STRING>",
    "model_fields": "model_id STRING, path STRING, kind STRING",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table defined in `SCHEMAS` from the file or folder `<folder>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{folder}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_bytes_per_batch: int = 256 * 1024**3,
) -> DataFrame:
    """Read a landing table as a stream, picking up files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    # The file source requires a folder or a glob, and this glob also matches a single file.
    pattern = f"{escape_glob(folder)}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(pattern)
