"""Incrementally maintained twin tables: current state and version history."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from twinframe.functions.strict import DOCUMENT
from twinframe.ingest.ledger import Ledger
from twinframe.operators.keyed import drop_copies, newest
from twinframe.operators.twins import with_twin_identity, identity_columns
from twinframe.storage import MergedTable, checkpoint, next_number


def iter_pending_batches(
    records: DataFrame, ledger: Ledger, n_batches: int
) -> Iterator[DataFrame]:
    """Yield the records missing from the ledger, batched by `record_id` range."""
    pending = ledger.unseen(records)
    min_id, max_id = pending.agg(F.min("record_id"), F.max("record_id")).first()
    if min_id is None:
        if ledger.last_number() is None:
            # Yield an empty batch so that the tables are created even before any record arrives.
            yield pending
        return
    range_size = (max_id - min_id) // n_batches + 1
    for start in range(min_id, max_id + 1, range_size):
        yield pending.filter(
            col("record_id").between(start, min(start + range_size - 1, max_id))
        )


class CurrentTwins:
    """The latest record of every twin. Records without an id are quarantined."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = MergedTable(spark, f"{base_path}/twins", self._merge)
        self.quarantine = MergedTable(spark, f"{base_path}/quarantine", drop_copies)
        self.ledger = Ledger(spark, f"{base_path}/applied")

    def catch_up(self, records: DataFrame, n_batches: int = 1) -> None:
        """Apply the records that have arrived since the last run, regardless of id order."""
        for batch in iter_pending_batches(records, self.ledger, n_batches):
            commit_no = next_number(self.quarantine, self.table)
            self.apply(batch, commit_no)
            self.ledger.add(batch, commit_no)

    def apply(self, batch: DataFrame, commit_no: int) -> None:
        """Upsert one batch. This is idempotent, even under a different commit number."""
        if self.table.has(commit_no):
            return
        identified = with_twin_identity(batch, **identity_columns()).drop(DOCUMENT)
        df = checkpoint(
            identified.withColumn("doc", expr("if(twin_id IS NULL, doc, NULL)"))
        )
        self.quarantine.upsert(
            df.filter("twin_id IS NULL").select(*batch.columns), commit_no
        )
        twins = df.filter("twin_id IS NOT NULL").selectExpr(
            "twin_id",
            "record_id",
            "etag",
            "model",
            "name",
            "export_no AS first_export",
            "export_no AS last_export",
        )
        self.table.upsert(twins, commit_no)

    def read(self) -> DataFrame:
        """Return all twins, flagging those missing from the latest export with `is_gone`."""
        twins = self.table.read()
        exports = twins.select("last_export").union(
            self.quarantine.read().select("export_no")
        )
        latest_export = exports.agg(F.max("last_export")).scalar()
        return twins.withColumn("is_gone", col("last_export") < latest_export)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("twin_id")
            .agg(
                expr(
                    "max(struct(last_export, record_id, etag, model, name)) AS winner"
                ),
                F.min("first_export").alias("first_export"),
            )
            .select("twin_id", "winner.*", "first_export")
            .select(*df.columns)
        )


class VersionHistory:
    """SCD Type 2 history, where a version spans a twin's consecutive exports with the same etag.

    Each twin's record from every export is stored alongside the history. A batch rebuilds the
    versions of all affected twins, so late rows from older exports are ordered correctly.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.sightings = MergedTable(
            spark, f"{base_path}/sightings", self._one_per_export
        )
        self.table = MergedTable(spark, f"{base_path}/versions", self._last_rebuilt)
        self.ledger = Ledger(spark, f"{base_path}/applied")

    def catch_up(self, records: DataFrame, n_batches: int = 1) -> None:
        """Apply the records that have arrived since the last run, regardless of id order."""
        for batch in iter_pending_batches(records, self.ledger, n_batches):
            commit_no = next_number(self.sightings, self.table)
            self.apply(batch, commit_no)
            self.ledger.add(batch, commit_no)

    def apply(self, batch: DataFrame, commit_no: int) -> None:
        """Apply one batch, closing any open versions that it supersedes."""
        if self.table.has(commit_no):
            return
        identified = with_twin_identity(batch, **identity_columns()).filter(
            "twin_id IS NOT NULL"
        )
        self.sightings.upsert(identified.drop("doc", DOCUMENT), commit_no)
        affected_ids = self.sightings.read_since(self.table.last_number()).select(
            "twin_id"
        )
        versions = self._versions(
            self.sightings.read().join(affected_ids, "twin_id", "left_semi")
        )
        self.table.upsert(
            versions.withColumn("rebuilt_in", lit(commit_no).cast("bigint")), commit_no
        )

    def read(self) -> DataFrame:
        """Return all versions. `valid_to` is null for each twin's latest version."""
        return self.table.read().drop("rebuilt_in")

    @staticmethod
    def _one_per_export(df: DataFrame) -> DataFrame:
        return newest(df, ["twin_id", "export_no"], ["record_id"])

    @staticmethod
    def _last_rebuilt(df: DataFrame) -> DataFrame:
        latest_rebuild = F.max("rebuilt_in").over(Window.partitionBy("twin_id"))
        return (
            df.withColumn("last", latest_rebuild)
            .filter("rebuilt_in = last")
            .drop("last")
        )

    @staticmethod
    def _versions(snapshots: DataFrame) -> DataFrame:
        """Collapse per-export snapshots into versions with validity periods.

        Each twin has at most one row per export, so window size is bounded by the export count.
        """
        window_sql = "OVER (PARTITION BY twin_id ORDER BY export_no)"
        is_start = f"row_number() {window_sql} = 1 OR etag IS DISTINCT FROM lag(etag) {window_sql}"
        attributes = "struct(etag, model, name, fetched_at AS valid_from)"
        return (
            snapshots.selectExpr("*", f"{is_start} AS starts_version")
            .selectExpr(
                "*", f"int(count_if(starts_version) {window_sql}) AS version_no"
            )
            .groupBy("twin_id", "version_no")
            .agg(
                expr(f"min_by({attributes}, export_no) AS v"),
                count("*").alias("n_exports"),
            )
            .selectExpr(
                "twin_id",
                "version_no",
                "v.*",
                "lead(v.valid_from) OVER (PARTITION BY twin_id ORDER BY version_no) AS valid_to",
                "n_exports",
            )
        )
