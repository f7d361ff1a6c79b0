"""Operators for sensor readings: metric extraction, last known values and location joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from twinframe.functions import double_at, members_at, timestamp_at, utc_day, value_at
from twinframe.functions.pointers import ROOT, child_path
from twinframe.operators.documents import (
    extract_columns,
    get_first_records,
    with_columns_evaluated_once,
)
from twinframe.operators.keyed import (
    drop_copies,
    assign_range_blocks,
    lookup,
    with_running_aggregate,
)

# JSON pointers to a reading's observation time and measured values.
TIME_PATH = "/at"
DATA_PATH = "/dt/data"


def metric_columns(*metrics: str) -> dict[str, Column]:
    """Return expressions that extract each named metric from a reading's data as a double."""
    return {metric: double_at(child_path(DATA_PATH, metric)) for metric in metrics}


def reading_columns(*metrics: str) -> dict[str, Column]:
    """Return the `observed_at` expression, followed by the `metric_columns`."""
    return {"observed_at": timestamp_at(TIME_PATH), **metric_columns(*metrics)}


def timed_readings(records: DataFrame, *metrics: str) -> DataFrame:
    """Extract `reading_columns` for rows with a twin ID and observation time, keeping duplicates."""
    readings = extract_columns(
        records.filter("twin_id IS NOT NULL"), **reading_columns(*metrics)
    )
    return readings.filter("observed_at IS NOT NULL")


def metric_values(records: DataFrame, **columns: Column) -> DataFrame:
    """Deduplicate readings and explode their numeric data into (`metric`, `number`) rows."""
    readings = drop_copies(
        extract_columns(records, _data=value_at(DATA_PATH), **columns)
    )
    members = readings.select(
        "*", explode(members_at(ROOT, "_data")).alias("metric", "_value")
    )
    values = with_columns_evaluated_once(members, number=double_at(ROOT, "_value"))
    return values.filter("number IS NOT NULL").drop("_data", "_value")


def preview(records: DataFrame, n: int, **columns: Column) -> DataFrame:
    """Return the first `n` records by `record_id`, with `row_no` and the extracted `columns`."""
    return extract_columns(get_first_records(records, n), **columns)


def get_last_known_values(records: DataFrame) -> DataFrame:
    """Return the latest value per sensor and metric, ignoring readings that lack the metric."""
    values = metric_values(records.filter("twin_id IS NOT NULL"), **reading_columns())
    return (
        values.filter("observed_at IS NOT NULL")
        .groupBy("twin_id", "metric")
        .agg(
            expr("max(struct(observed_at, record_id, number)) AS last"),
            count("*").alias("n"),
        )
        .selectExpr(
            "twin_id",
            "metric",
            "last.number AS last_number",
            "last.observed_at",
            "last.record_id",
            "n AS n_readings",
        )
    )


def aggregate_daily_room_climate(
    records: DataFrame, sensor_rooms: DataFrame
) -> DataFrame:
    """Compute reading and sensor counts, mean temperature and maximum CO2 per room and UTC day.

    `sensor_rooms` has `twin_id` and `room_id`. Readings are pre-aggregated to one row per sensor
    and day, so high-volume sensors do not skew the join.
    """
    daily_stats = (
        drop_copies(timed_readings(records, "temperature", "co2"))
        .groupBy("twin_id", utc_day("observed_at").alias("observed_day"))
        .agg(*climate_partial_aggregates())
    )
    return (
        lookup(
            daily_stats,
            sensor_rooms.select("twin_id", "room_id").distinct(),
            ["twin_id"],
        )
        .groupBy("room_id", "observed_day")
        .agg(
            expr("sum(n_readings) AS n_readings"),
            expr("count(*) AS n_sensors"),
            expr(
                "try_divide(sum(sum_temperature), sum(n_temperatures)) AS avg_temperature"
            ),
            expr("max(max_co2) AS max_co2"),
        )
    )


def climate_partial_aggregates() -> list[Column]:
    """Return partial aggregates of climate readings that can be rolled up to any coarser grain."""
    return [
        expr("count(*) AS n_readings"),
        expr("count(temperature) AS n_temperatures"),
        expr("sum(temperature) AS sum_temperature"),
        expr("max(co2) AS max_co2"),
    ]


def join_location_as_of(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the `room_id` and `seen_at` of the sensor's latest location at or before each reading.

    `readings` has `record_id`, `twin_id` and `observed_at`; `locations` has `record_id`, `twin_id`,
    `room_id` and `seen_at`. The as-of join unions both inputs and forward-fills the latest
    location, so each reading matches at most one location record.
    """
    timeline = readings.selectExpr(
        "record_id", "twin_id", "observed_at", "true AS is_reading", "NULL AS sighting"
    ).union(
        locations.distinct().selectExpr(
            "record_id",
            "twin_id",
            "seen_at",
            "false",
            "struct(seen_at, record_id, room_id)",
        )
    )
    order_by = ["observed_at", "is_reading", "record_id"]
    blocks = assign_range_blocks(timeline, "twin_id", order_by)
    return (
        with_running_aggregate(
            blocks, "last", F.max, "sighting", key="twin_id", order=order_by
        )
        .filter("is_reading")
        .select("record_id", "twin_id", "observed_at", "last.room_id", "last.seen_at")
    )
