"""Jobs that conform raw records to a declared schema, with one output row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from twinframe.operators.profiles import build_loss_report, profile_invalid_timestamps
from twinframe.plans.typed import typed_records
from twinframe.sources.landing import read_table

READING_SCHEMA = """
    `$dtId` STRING,
    at TIMESTAMP,
    dt STRUCT<data STRUCT<temperature DOUBLE, co2 DOUBLE, humidity DOUBLE, people DOUBLE>>
"""

CLIMATE_SCHEMA = """
    `$dtId` STRING,
    at TIMESTAMP,
    dt STRUCT<
        `$dtId` STRING,
        data STRUCT<temperature DOUBLE, co2 DOUBLE, humidity DOUBLE, pressure STRING>>
"""

MIXED_KINDS_SCHEMA = """
    dt STRUCT<
        data STRUCT<
            pressure STRING, pressure__1 DOUBLE,
            calibrated TIMESTAMP, calibrated__1 STRING, calibrated__2 BOOLEAN>,
        battery DOUBLE,
        battery__1 STRUCT<level DOUBLE>>
"""


def conform_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `READING_SCHEMA` to the readings and select the ID, observation time and four metrics.

    Every input row produces one output row, including duplicate and malformed rows, so counts can
    be reconciled. `typed_records` does the same for any schema.
    """
    typed = typed_records(spark, data_dir, "reading_records", READING_SCHEMA)
    return typed.selectExpr(
        "record_id", "`$dtId` AS dt_id", "at AS observed_at", "dt.data.*"
    )


def conform_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the two-level setpoint struct of every twin record.

    `has_setpoint` and `has_range` are true even for `{}`, which distinguishes an empty setpoint
    from one that is missing or is a plain number.
    """
    schema = "setpoint STRUCT<value DOUBLE, unit STRING, range STRUCT<low DOUBLE, high DOUBLE>>"
    return typed_records(spark, data_dir, "twin_records", schema).selectExpr(
        "record_id",
        "setpoint IS NOT NULL AS has_setpoint",
        "setpoint.value AS setpoint_value",
        "setpoint.unit AS setpoint_unit",
        "setpoint.range IS NOT NULL AS has_range",
        "setpoint.range.low AS range_low",
        "setpoint.range.high AS range_high",
    )


def conform_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract area, capacity, floor, serial and total from every twin record as doubles.

    Integers of any size are converted to the nearest double. Quoted numbers yield null, so bad
    input is not hidden by type coercion.
    """
    schema = "area DOUBLE, capacity DOUBLE, floor DOUBLE, serial DOUBLE, total DOUBLE"
    typed = typed_records(spark, data_dir, "twin_records", schema)
    return typed.withColumnsRenamed(
        {"floor": "floor_number", "serial": "serial_number"}
    )


def conform_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the alarm, occupancy and calibration flags from every reading.

    Only JSON booleans are accepted. A 0 or "false" yields null, so it cannot be read as "no alarm".
    """
    schema = (
        "alarm BOOLEAN, dt STRUCT<data STRUCT<occupied BOOLEAN, calibrated BOOLEAN>>"
    )
    typed = typed_records(spark, data_dir, "reading_records", schema)
    return typed.select("record_id", "alarm", "dt.data.*")


def conform_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the names, serial, installation and notes from every twin record as verbatim strings.

    A numeric serial yields null. `capital_name` shows how metadata maps a column to a key whose
    name would be ambiguous under Spark's case-insensitive resolution.
    """
    schema = (
        StructType()
        .add("name", StringType())
        .add("capital_name", StringType(), metadata={"key": "Name"})
        .add("serial", StringType())
        .add("installed", StringType())
        .add("notes", StringType())
    )
    return typed_records(spark, data_dir, "twin_records", schema)


def conform_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the observation and sensor calibration timestamps from every reading.

    Sensors emit local, offset and zoned timestamps. All are parsed to instants independently of
    the session time zone, and any other value yields null.
    """
    schema = "at TIMESTAMP, dt STRUCT<data STRUCT<calibrated TIMESTAMP>>"
    return typed_records(spark, data_dir, "reading_records", schema).selectExpr(
        "record_id", "at AS observed_at", "dt.data.calibrated AS calibrated_at"
    )


def conform_route_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the readings' pressure, calibration and battery values to sibling columns by kind.

    These keys have mixed types in the source data. Each value populates the compatible sibling
    columns and leaves the others null.
    """
    return typed_records(
        spark, data_dir, "reading_records", MIXED_KINDS_SCHEMA
    ).selectExpr(
        "record_id",
        "dt.data.*",
        "dt.battery",
        "dt.battery__1.level AS battery__1_level",
    )


def conform_loss_report(
    spark: SparkSession, data_dir: str, schema: StructType | str = CLIMATE_SCHEMA
) -> DataFrame:
    """Audit a schema for data loss against all readings.

    Returns one row per path and kind that would be dropped, with the cause (`unknown_key` or
    `wrong_type`), the number of affected records and the first affected record ID.
    """
    return build_loss_report(read_table(spark, data_dir, "reading_records"), schema)


def conform_timestamp_rejects(
    spark: SparkSession, data_dir: str, path: str = "/at"
) -> DataFrame:
    """Report invalid timestamp formats in the readings, so the most common can be fixed first.

    Returns one row per pattern, such as `9999-99-99 99:99:99`, with a reading count and an example.
    """
    return profile_invalid_timestamps(
        read_table(spark, data_dir, "reading_records"), path
    )
