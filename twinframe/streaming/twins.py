"""Streaming jobs that process twin records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinframe.functions import string_at
from twinframe.operators.documents import parse_documents, with_columns_evaluated_once
from twinframe.operators.flatten import flatten
from twinframe.operators.keyed import newest
from twinframe.operators.profiles import with_coverage
from twinframe.operators.twins import MODEL_PATH, extract_property_observations
from twinframe.storage import MergedTable
from twinframe.streaming.job import StreamJob


class TwinState(StreamJob):
    """Maintains the most recently updated scalar value for each twin and property."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(
            job_dir, MergedTable(spark, f"{job_dir}/properties", self._newest_values)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return extract_property_observations(stream_df)

    @staticmethod
    def _newest_values(df: DataFrame) -> DataFrame:
        return newest(df, ["twin_id", "property"], ["updated_at", "record_id"])


class SchemaDriftMonitor(StreamJob):
    """Tracks field paths and types that a twin's model doesn't declare, and when they were seen.

    The state is one row per field of each model, which is small enough for Spark's state store.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str, model_fields: DataFrame):
        super().__init__(
            job_dir, MergedTable(spark, f"{job_dir}/findings", self._widest_spans)
        )
        self._model_fields = model_fields

    def transform(self, stream_df: DataFrame) -> DataFrame:
        twins = with_columns_evaluated_once(
            parse_documents(stream_df), model=string_at(MODEL_PATH)
        )
        with_model_df = twins.filter("model IS NOT NULL")
        flat_df = flatten(
            with_model_df, ["model", "record_id", "fetched_at"], properties_only=True
        )
        observations = flat_df.selectExpr(
            "*",
            "fetched_at AS first_seen",
            "fetched_at AS last_seen",
            "record_id AS first_record_id",
        )
        return self._widest_spans(observations)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # Consume the replayed batch, since Spark commits state only for fully read batches.
            batch_df.write.format("noop").mode("append").save()
        findings = with_coverage(batch_df, self._model_fields).filter(
            "covered IS NOT TRUE"
        )
        self.table.upsert(findings.drop("covered"), batch_id)

    @staticmethod
    def _widest_spans(df: DataFrame) -> DataFrame:
        return df.groupBy("model", "path", "kind").agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("first_record_id").alias("first_record_id"),
        )
