"""Spark session builder with recommended settings. The library also works with other sessions."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins rely on adaptive execution to handle skew and choose broadcasts from runtime sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON compresses about 10x in a shuffle, so the 1 MB default is a lot of work for one core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this type has statistics that support predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use hash aggregation for per-field sketches; the default of 128 groups would force a sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Cache more generated code, since loops and micro-batches rerun the same plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("twinframe").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
