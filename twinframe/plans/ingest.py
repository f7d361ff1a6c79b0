"""Ingestion jobs that write tables and return their contents or summary statistics."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from twinframe.ingest.datasets import ModelExport, publish_datasets
from twinframe.ingest.readings import EvolvingReadings, ValidatedReadings
from twinframe.ingest.relationships import RelationshipMirror
from twinframe.ingest.twins import CurrentTwins, VersionHistory
from twinframe.operators.documents import readable
from twinframe.operators.fields import compute_field_stats
from twinframe.operators.flatten import flatten_arrays
from twinframe.operators.keyed import drop_copies
from twinframe.operators.pages import SCAN_ORDER
from twinframe.sources.landing import read_table
from twinframe.storage import StoredTable, new_folder

_RECORD_TABLES = ("twin_records", "relationship_records", "reading_records")
_DATASET_FIELDS = "dataset STRING, path STRING, kind STRING, sibling INT, n_rows BIGINT, n_filled BIGINT"


def datasets_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw pages and write one typed table per dataset, preserving every scalar value.

    Returns one row per dataset and field with the stored table's row count and the field's
    non-null count.
    """
    tables = publish_datasets(
        read_table(spark, data_dir, "result_pages"),
        read_table(spark, data_dir, "scan_requests"),
        output_dir or new_folder(spark, "datasets"),
    )
    field_stats = [
        compute_field_stats(table.read(), skip=SCAN_ORDER).select(
            lit(dataset).alias("dataset"), "*"
        )
        for dataset, table in tables.items()
    ]
    if not field_stats:
        return spark.createDataFrame([], _DATASET_FIELDS)
    return reduce(DataFrame.union, field_stats).drop("newest_time")


def arrays_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten all arrays into a child table, since typed tables have no array columns.

    Each row is an element, or a value nested in an element, and joins to its parent record on
    `source_table` and `record_id`. Each run overwrites the table.
    """

    def read_array_candidates(table_name: str) -> DataFrame:
        # Documents without a bracket cannot contain arrays, so avoid shuffling or parsing them.
        records = read_table(spark, data_dir, table_name).filter("contains(doc, '[')")
        return drop_copies(
            records.select(lit(table_name).alias("source_table"), "record_id", "doc")
        )

    records = reduce(DataFrame.union, map(read_array_candidates, _RECORD_TABLES))
    table = StoredTable(spark, output_dir or new_folder(spark, "array-contents"))
    table.replace(flatten_arrays(readable(records), ["source_table", "record_id"]))
    return table.read()


def twins_export_by_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest twins to one typed table that supports reading each model separately.

    Returns statistics read back from that table: one row per model with its twin, value and path
    counts and latest timestamp.
    """
    export = ModelExport(spark, output_dir or new_folder(spark, "twins-by-model"))
    export.publish(read_table(spark, data_dir, "twin_records"))
    return export.account()


def twins_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert new twin records into the current-state table and return that table.

    Late-arriving rows from older exports never overwrite newer ones. Twins missing from the latest
    export are soft-deleted by setting `is_gone`.
    """
    twins = CurrentTwins(spark, output_dir or new_folder(spark, "current-twins"))
    twins.catch_up(read_table(spark, data_dir, "twin_records"), n_batches)
    return twins.read()


def twins_version_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 1,
) -> DataFrame:
    """Merge new twin records into the version history table (SCD Type 2) and return that table.

    A version is valid from `valid_from` until the twin's etag changes, which supports
    point-in-time queries.
    """
    history = VersionHistory(spark, output_dir or new_folder(spark, "twin-history"))
    history.catch_up(read_table(spark, data_dir, "twin_records"), n_batches)
    return history.read()


def relationships_mirror(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_export: int | None = None,
) -> DataFrame:
    """Sync the stored links with each new export and return the change log.

    The service does not report deletions, so they are detected by diffing exports. The log has one
    `insert`, `update` or `delete` row per export and changed link, and is corrected when rows
    arrive late.
    """
    mirror = RelationshipMirror(spark, output_dir or new_folder(spark, "link-mirror"))
    mirror.catch_up(read_table(spark, data_dir, "relationship_records"), last_export)
    return mirror.log()


def readings_ingest_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid readings to a typed table and quarantine invalid ones with their raw text.

    Returns every distinct record with its `verdict`: `accepted`, `unreadable`, `bad_id`,
    `bad_time`, `no_data` or `bad_value`.
    """
    readings = ValidatedReadings(
        spark, output_dir or new_folder(spark, "validated-readings")
    )
    readings.publish(read_table(spark, data_dir, "reading_records"))
    return readings.read().select(
        "record_id",
        "twin_id",
        "verdict",
        "observed_at",
        "temperature",
        "co2",
        "humidity",
    )


def readings_append_evolving(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days_per_append: int = 14,
    last_day: str = "9999-12-31",
) -> DataFrame:
    """Append newly landed readings to a table with additive schema evolution.

    Existing columns never change, so firmware updates do not break queries. Returns one row per
    field with the day it was added and its non-null count.
    """
    readings = EvolvingReadings(
        spark, output_dir or new_folder(spark, "evolving-readings")
    )
    records = read_table(spark, data_dir, "reading_records")
    readings.catch_up(records, days_per_append, date.fromisoformat(last_day))
    return readings.account()
