"""Streaming jobs that process sensor readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from twinframe.functions.times import MICROS_PER_MINUTE
from twinframe.operators.documents import extract_columns
from twinframe.operators.keyed import lookup, newest
from twinframe.operators.readings import (
    climate_partial_aggregates,
    reading_columns,
    timed_readings,
)
from twinframe.storage import MergedTable, StoredTable, save_step
from twinframe.streaming.job import DeduplicatingStreamJob, StreamJob


class CorrectedReadings(StreamJob):
    """Keeps one reading per sensor and event time, with later polls replacing earlier ones."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(
            job_dir, MergedTable(spark, f"{job_dir}/readings", self._last_polls)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return timed_readings(stream_df, "temperature", "co2").drop("fetched_at")

    @staticmethod
    def _last_polls(df: DataFrame) -> DataFrame:
        return newest(df, ["twin_id", "observed_at"], ["record_id"])


class HourlyStatistics(DeduplicatingStreamJob):
    """Computes reading count, mean temperature and max CO2 per sensor and UTC event-time hour.

    A reading is quarantined in `set_aside` if it has no `twin_id`, or if `observed_at` is null or
    too far from `fetched_at`. This check depends only on the reading, never on its arrival time.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        minutes_behind: int = 120,
        minutes_ahead: int = 10,
    ):
        super().__init__(job_dir, MergedTable(spark, f"{job_dir}/hours", self._add_up))
        self.set_aside = StoredTable(spark, f"{job_dir}/set_aside")
        self._counts = (
            "twin_id IS NOT NULL AND unix_micros(observed_at) - unix_micros(fetched_at) BETWEEN"
            f" {-minutes_behind * MICROS_PER_MINUTE} AND {minutes_ahead * MICROS_PER_MINUTE}"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return extract_columns(stream_df, **reading_columns("temperature", "co2"))

    def store_unseen(self, new_records: DataFrame, batch_id: int) -> None:
        self.set_aside.append(
            new_records.filter(f"({self._counts}) IS NOT TRUE"), batch_id
        )
        hourly_aggregates = (
            new_records.filter(self._counts)
            .groupBy(
                "twin_id", F.window("observed_at", "1 hour").start.alias("window_start")
            )
            .agg(*climate_partial_aggregates())
        )
        self.table.upsert(hourly_aggregates, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "twin_id",
            "window_start",
            "n_readings",
            "try_divide(sum_temperature, n_temperatures) AS avg_temperature",
            "max_co2",
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        sum_columns = ["n_readings", "n_temperatures", "sum_temperature"]
        sums = [F.sum(name).alias(name) for name in sum_columns]
        return df.groupBy("twin_id", "window_start").agg(
            *sums, F.max("max_co2").alias("max_co2")
        )


class RoomAlerts(DeduplicatingStreamJob):
    """Emits one alert for each reading whose CO2 exceeds its sensor's threshold.

    `sensors` must have `twin_id`, `threshold` and `room_id`, and is read once at job creation.
    """

    def __init__(self, spark: SparkSession, job_dir: str, sensors: DataFrame):
        super().__init__(job_dir, StoredTable(spark, f"{job_dir}/alerts"))
        self._sensors = save_step(sensors.filter("threshold IS NOT NULL"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return extract_columns(stream_df, **reading_columns("co2")).filter(
            "co2 IS NOT NULL"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts = lookup(batch_df, self._sensors, ["twin_id"]).filter("co2 > threshold")
        columns = ["record_id", "twin_id", "room_id", "observed_at", "co2", "threshold"]
        super().store(alerts.select(*columns), batch_id)


class ReportingSessions(DeduplicatingStreamJob):
    """Sessionizes each sensor's readings, splitting on event-time gaps over `gap_minutes`.

    The table stores intervals and merges those within the gap threshold, so a late reading may
    bridge two sessions.
    """

    def __init__(self, spark: SparkSession, job_dir: str, gap_minutes: int = 30):
        super().__init__(
            job_dir, MergedTable(spark, f"{job_dir}/sessions", self._join_periods)
        )
        self._gap = gap_minutes * MICROS_PER_MINUTE

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return timed_readings(stream_df).drop("fetched_at")

    def store_unseen(self, new_records: DataFrame, batch_id: int) -> None:
        # Readings in the same gap-sized time bucket always share a session. Pre-aggregate them so
        # even a high-volume sensor sends only one row per bucket to the window in `_join_periods`.
        bucket = expr(
            f"unix_micros(observed_at) - pmod(unix_micros(observed_at), {self._gap})"
        )
        intervals = new_records.groupBy("twin_id", bucket.alias("slot")).agg(
            F.min("observed_at").alias("session_start"),
            F.max("observed_at").alias("session_end"),
            count("*").alias("n_readings"),
        )
        self.table.upsert(intervals.drop("slot"), batch_id)

    def _join_periods(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("twin_id").orderBy("session_start")
        max_prev_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = expr(
            f"unix_micros(session_start) - unix_micros(reached) > {self._gap}"
        )
        return (
            intervals.withColumn("reached", max_prev_end)
            .withColumn("session_no", count_if(is_new_session).over(window))
            .groupBy("twin_id", "session_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("n_readings").alias("n_readings"),
            )
            .drop("session_no")
        )
