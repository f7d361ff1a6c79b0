"""Batch jobs on sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from twinframe.functions import string_at
from twinframe.graph.links import (
    parse_links,
    get_latest_links,
    filter_links_by_name,
    resolved,
)
from twinframe.operators import readings
from twinframe.operators.inference import DEFAULT_SAMPLE_SIZE
from twinframe.operators.keyed import drop_copies, lookup
from twinframe.operators.twins import get_latest_twins
from twinframe.sources.landing import read_table
from twinframe.storage import checkpoint


def top_n(
    spark: SparkSession, data_dir: str, n: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Peek at the `n` earliest readings, with their observed time and temperature.

    Only these few documents are parsed. Unreadable ones are shown too, with nulls.
    """
    columns = readings.reading_columns("temperature")
    preview_df = readings.preview(
        read_table(spark, data_dir, "reading_records"), n, **columns
    )
    return preview_df.select("record_id", "row_no", "twin_id", "fetched_at", *columns)


def readings_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each sensor's current state from polls that contain only some metrics.

    Returns one row per sensor and metric with the latest numeric value by event time, its source
    record and the number of readings containing that metric.
    """
    return readings.get_last_known_values(
        read_table(spark, data_dir, "reading_records")
    )


def readings_by_room_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings to mean temperature and peak co2 per room and UTC day of observation.

    Sensors are mapped to rooms by their latest `locatedIn` links. Use `readings_location_as_of` if
    sensors have moved.
    """
    twins = get_latest_twins(
        read_table(spark, data_dir, "twin_records"), name=string_at("/name")
    )
    twins = checkpoint(twins.select("twin_id", "name"))
    links = filter_links_by_name(
        get_latest_links(read_table(spark, data_dir, "relationship_records")),
        "locatedIn",
    )
    placements = resolved(links, twins).selectExpr(
        "source_id AS twin_id", "target_id AS room_id"
    )
    records = read_table(spark, data_dir, "reading_records")
    daily_climate = readings.aggregate_daily_room_climate(records, placements)
    return lookup(
        daily_climate, twins.toDF("room_id", "room_name"), ["room_id"]
    ).select(
        "room_id",
        "observed_day",
        "room_name",
        "n_readings",
        "n_sensors",
        "avg_temperature",
        "max_co2",
    )


def readings_location_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each timestamped reading to its sensor's known room as of the event time.

    The room comes from the latest `locatedIn` record fetched at or before the event time, and is
    null if there is no such record.
    """
    links = filter_links_by_name(
        parse_links(read_table(spark, data_dir, "relationship_records")), "locatedIn"
    )
    location_history = links.dropna(subset=["source_id", "target_id"]).selectExpr(
        "record_id",
        "source_id AS twin_id",
        "target_id AS room_id",
        "fetched_at AS seen_at",
    )
    timestamped_readings = readings.timed_readings(
        read_table(spark, data_dir, "reading_records")
    )
    return readings.join_location_as_of(
        drop_copies(timestamped_readings), location_history
    )
