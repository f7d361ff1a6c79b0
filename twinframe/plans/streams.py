"""Streaming jobs that process all available landing data. Later runs process only new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from twinframe.functions import double_at
from twinframe.graph.links import get_latest_links, filter_links_by_name, resolved
from twinframe.operators.pages import SCAN_ORDER
from twinframe.operators.requests import filter_by_datasets
from twinframe.operators.twins import get_latest_twins
from twinframe.sources.landing import read_table, stream_table
from twinframe.storage import checkpoint, new_folder
from twinframe.streaming.pages import ScanProgress, TypedPages
from twinframe.streaming.readings import (
    CorrectedReadings,
    HourlyStatistics,
    ReportingSessions,
    RoomAlerts,
)
from twinframe.streaming.twins import SchemaDriftMonitor, TwinState

_PAGED_READING_SCHEMA = "`$dtId` STRING, at TIMESTAMP, dt STRUCT<data STRUCT<temperature DOUBLE, co2 DOUBLE>>"


def stream_pages_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse pages of readings into typed records while their scans are still running.

    Returns the output table, which always reflects the latest successful fetch of each page. Failed
    fetches are written to a separate quarantine table.
    """
    scans = filter_by_datasets(read_table(spark, data_dir, "scan_requests"), "readings")
    output_path = output_dir or new_folder(spark, "typed-pages")
    job = TypedPages(spark, output_path, scans, _PAGED_READING_SCHEMA)
    return job.catch_up(stream_table(spark, data_dir, "result_pages")).selectExpr(
        *SCAN_ORDER, "fetch_id", "`$dtId` AS twin_id", "at AS observed_at", "dt.data.*"
    )


def stream_scan_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track scan progress from incoming responses to determine when a load can start.

    Returns one row per scan with its fetch, page and record counts, last activity and `scan_state`.
    """
    job = ScanProgress(spark, output_dir or new_folder(spark, "scan-progress"))
    return job.catch_up(stream_table(spark, data_dir, "result_pages"))


def stream_twin_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current value of each scalar property of each twin.

    Values are merged by per-property update time, so a stale document cannot overwrite a newer
    value. Properties missing from a document keep their existing values.
    """
    job = TwinState(spark, output_dir or new_folder(spark, "twin-state"))
    return job.catch_up(stream_table(spark, data_dir, "twin_records"))


def stream_schema_watch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track fields in incoming twins that are not declared in their model.

    Returns one row per model, path and type with its first and last seen times and first record.
    This gives early warning of schema drift for loads with declared schemas.
    """
    model_fields = read_table(spark, data_dir, "model_fields")
    job = SchemaDriftMonitor(
        spark, output_dir or new_folder(spark, "schema-watch"), model_fields
    )
    return job.catch_up(stream_table(spark, data_dir, "twin_records"))


def stream_readings_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a deduplicated time series, since the same measurement is often polled twice.

    Returns one row per sensor and event time with the temperature and co2 from the latest poll.
    """
    job = CorrectedReadings(
        spark, output_dir or new_folder(spark, "corrected-readings")
    )
    return job.catch_up(stream_table(spark, data_dir, "reading_records"))


def stream_reading_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the reading count, mean temperature and peak co2 per sensor and hourly window.

    Readings with clock skew would fall into the wrong windows, so they are quarantined in the
    `set_aside` table.
    """
    job = HourlyStatistics(spark, output_dir or new_folder(spark, "hourly-statistics"))
    return job.catch_up(stream_table(spark, data_dir, "reading_records"))


def stream_room_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append an alert for every reading whose co2 exceeds its sensor's `threshold`.

    Each alert includes the sensor's room, if any. Redelivered readings do not produce duplicate
    alerts.
    """
    twins = get_latest_twins(
        read_table(spark, data_dir, "twin_records"), threshold=double_at("/threshold")
    )
    twins = checkpoint(twins.select("twin_id", "threshold"))
    links = filter_links_by_name(
        get_latest_links(read_table(spark, data_dir, "relationship_records")),
        "locatedIn",
    )
    sensor_rooms = (
        resolved(links, twins)
        .groupBy(col("source_id").alias("twin_id"))
        .agg(F.min("target_id").alias("room_id"))
    )
    sensors = twins.join(sensor_rooms, "twin_id", "left")
    job = RoomAlerts(spark, output_dir or new_folder(spark, "room-alerts"), sensors)
    return job.catch_up(stream_table(spark, data_dir, "reading_records"))


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each sensor's readings with a maximum gap of 30 minutes.

    Returns one row per session with its first and last event times and reading count. Gaps between
    sessions indicate outages.
    """
    job = ReportingSessions(
        spark, output_dir or new_folder(spark, "reporting-sessions")
    )
    return job.catch_up(stream_table(spark, data_dir, "reading_records"))
