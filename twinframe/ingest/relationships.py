"""A stored mirror of the links in the latest full export, with a change log."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from twinframe.functions import string_at
from twinframe.graph.links import LINK_KEY, parse_links
from twinframe.ingest.ledger import Ledger
from twinframe.operators.keyed import newest
from twinframe.operators.twins import ETAG_PATH
from twinframe.storage import MergedTable, StoredTable, next_number
from twinframe.storage.files import HadoopFileSystem

_MIRRORED_COLUMNS = ["target_id", "name", "etag"]


class RelationshipMirror:
    """A snapshot of each export's links, along with its changes from the previous export.

    There is no lateness cutoff. A late row is merged into its export, and the change logs of that
    export and the next one are recomputed.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark, self._folder = spark, base_path
        self.ledger = Ledger(spark, f"{base_path}/applied")

    def catch_up(self, records: DataFrame, last_export: int | None = None) -> None:
        """Apply the records that have arrived since the last run, one export at a time.

        Exports after `last_export` are deferred. Use it to skip partially delivered exports, whose
        missing links would otherwise be logged as deleted until they arrive.
        """
        if last_export is not None:
            records = records.filter(col("export_no") <= last_export)
        pending = self.ledger.unseen(records)
        # Safe to collect: the number of exports grows with time, not with the size of the graph.
        for (export_no,) in sorted(pending.select("export_no").distinct().collect()):
            export_records = pending.filter(col("export_no") == export_no)
            self.apply(export_records, export_no)
            self.ledger.add(export_records, next_number(self.ledger))

    def apply(self, records: DataFrame, export_no: int) -> None:
        """Idempotently upsert records into their export's snapshot and update the change log."""
        links = parse_links(records, etag=string_at(ETAG_PATH)).dropna(subset=LINK_KEY)
        table = self._state(export_no)
        table.upsert(
            links.select(*LINK_KEY, "record_id", *_MIRRORED_COLUMNS), next_number(table)
        )
        exports = self.exports()
        self._log(
            max((other for other in exports if other < export_no), default=None),
            export_no,
        )
        if later_exports := [other for other in exports if other > export_no]:
            self._log(export_no, later_exports[0])

    def exports(self) -> list[int]:
        """Return the export numbers in the change log, in ascending order."""
        paths = HadoopFileSystem(self._spark, self._folder).glob(
            self._folder, "export_*"
        )
        started_exports = sorted(int(path.rpartition("_")[2]) for path in paths)
        return [
            export_no
            for export_no in started_exports
            if self._changes(export_no).folders()
        ]

    def links(self) -> DataFrame:
        """Return the links of the latest export."""
        return self._links_of(max(self.exports(), default=None))

    def log(self) -> DataFrame:
        """Return the inserts, updates and deletes of all exports."""
        logs = [self._changes(export_no).read() for export_no in self.exports()]
        return reduce(DataFrame.union, logs or [self._differences(None, None)])

    def _log(self, previous_export_no: int | None, export_no: int) -> None:
        self._changes(export_no).replace(
            self._differences(previous_export_no, export_no)
        )

    def _differences(
        self, previous_export_no: int | None, export_no: int | None
    ) -> DataFrame:
        changes = diff_links(
            self._links_of(previous_export_no), self._links_of(export_no)
        )
        return changes.select(lit(export_no).cast("int").alias("export_no"), "*")

    def _links_of(self, export_no: int | None) -> DataFrame:
        columns = [*LINK_KEY, *_MIRRORED_COLUMNS]
        if export_no is None:
            return self._spark.range(0).selectExpr(
                *(f"string(NULL) AS {name}" for name in columns)
            )
        return self._state(export_no).read().select(*columns)

    def _state(self, export_no: int) -> MergedTable:
        keep_latest = partial(newest, keys=LINK_KEY, order=["record_id"])
        return MergedTable(
            self._spark, f"{self._folder}/export_{export_no}/links", keep_latest
        )

    def _changes(self, export_no: int) -> StoredTable:
        return StoredTable(self._spark, f"{self._folder}/export_{export_no}/changes")


def diff_links(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots, returning the `action` and old and new target of each changed link."""
    old, new = (
        snapshot.select(*LINK_KEY, struct(*_MIRRORED_COLUMNS).alias(name))
        for snapshot, name in ((before, "old"), (after, "new"))
    )
    return (
        old.join(new, LINK_KEY, "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *LINK_KEY,
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
            " AS action",
            "old.target_id AS old_target",
            "new.target_id AS new_target",
        )
    )
