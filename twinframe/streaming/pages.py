"""Streaming jobs that process service responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode_outer
from pyspark.sql.types import StructType

from twinframe.functions import elements_at
from twinframe.functions.strict import DOCUMENT
from twinframe.operators.conform import conform
from twinframe.operators.keyed import newest
from twinframe.operators.pages import (
    FETCH_KEY,
    PAGE_KEY,
    SCAN_ORDER,
    inspect_fetches,
    filter_by_scans,
    scan_progress,
)
from twinframe.storage import MergedTable, cached
from twinframe.streaming.job import StreamJob


def _deduplicate_fetches(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(FETCH_KEY)


class TypedPages(StreamJob):
    """Conforms the records of the given scans to a known schema, keeping each page exactly once.

    A refetched page replaces all rows of the earlier fetch. Failed or invalid fetches are
    quarantined and replace nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        scans: DataFrame,
        schema: StructType | str,
    ):
        super().__init__(
            job_dir, MergedTable(spark, f"{job_dir}/records", self._newest_fetches)
        )
        self.quarantine = MergedTable(
            spark, f"{job_dir}/quarantine", _deduplicate_fetches
        )
        self._scans = scans
        self._schema = schema

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        filtered_df = filter_by_scans(batch_df, self._scans)
        # Only quarantined fetches need the raw response body.
        body_if_failed = expr("if(cause IS NULL, NULL, body)")
        with cached(
            inspect_fetches(filtered_df).withColumn("body", body_if_failed)
        ) as fetches:
            failed_fetches = fetches.filter("cause IS NOT NULL")
            self.quarantine.upsert(
                failed_fetches.select(*batch_df.columns, "cause"), batch_id
            )
            # An empty page yields a row with a null `pos`, so it still replaces earlier fetches.
            records = fetches.filter("cause IS NULL").select(
                *FETCH_KEY,
                posexplode_outer(elements_at("/value")).alias("pos", DOCUMENT),
            )
            self.table.upsert(
                conform(records, self._schema, [*SCAN_ORDER, "fetch_id"]), batch_id
            )

    def read(self) -> DataFrame:
        return self.table.read().filter("pos IS NOT NULL")

    @staticmethod
    def _newest_fetches(rows: DataFrame) -> DataFrame:
        """Return the rows from the latest fetch of each page.

        Deduplicating first limits the window to one row per position, regardless of refetches.
        """
        last_fetch_id = F.max("fetch_id").over(Window.partitionBy(*PAGE_KEY))
        latest_df = newest(rows, SCAN_ORDER, ["fetch_id"]).withColumn(
            "_last_fetch", last_fetch_id
        )
        return latest_df.filter("fetch_id = _last_fetch").drop("_last_fetch")


class ScanProgress(StreamJob):
    """Tracks each scan's progress and status (`complete`, `failed` or `open`)."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(
            job_dir, MergedTable(spark, f"{job_dir}/scans", self._furthest)
        )
        self.fetches = MergedTable(spark, f"{job_dir}/fetches", _deduplicate_fetches)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return inspect_fetches(stream_df).select(
            *FETCH_KEY, "request_token", "fetched_at", "n_records", "next_token"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.fetches.upsert(batch_df, batch_id)
        updated_scan_ids = self.fetches.read_since(batch_id - 1).select("scan_id")
        # Scan IDs increase over time, so Parquet statistics let a range filter skip most history.
        id_range = updated_scan_ids.agg(F.min("scan_id"), F.max("scan_id")).first()
        candidates = self.fetches.read().filter(col("scan_id").between(*id_range))
        fetches = filter_by_scans(candidates, updated_scan_ids.distinct())
        self.table.upsert(scan_progress(fetches), batch_id)

    @staticmethod
    def _furthest(rows: DataFrame) -> DataFrame:
        return newest(rows, ["scan_id"], ["n_fetches"])
