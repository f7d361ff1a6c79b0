"""Sensor reading tables, with either fixed-schema validation or schema evolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from twinframe.functions import is_object_at, string_at, utc_day
from twinframe.functions.pointers import ROOT
from twinframe.functions.strict import DOCUMENT, cast_sql
from twinframe.ingest.ledger import Ledger
from twinframe.operators.conform import build_typed_columns
from twinframe.operators.documents import (
    parse_documents,
    readable,
    with_columns_evaluated_once,
)
from twinframe.operators.fields import compute_field_stats
from twinframe.operators.inference import collect_type_counts, count_record_types
from twinframe.operators.keyed import drop_copies
from twinframe.operators.readings import DATA_PATH, reading_columns
from twinframe.operators.schemas import (
    Field,
    extend_schema,
    iter_fields,
    to_parquet_schema,
)
from twinframe.operators.twins import ID_PATH
from twinframe.storage import StoredTable, checkpoint, next_number

_CHECKED_METRICS = ("temperature", "co2", "humidity")
_RECORD_COLUMNS = ["record_id", "twin_id", "fetched_at"]


def validate_readings(records: DataFrame) -> DataFrame:
    """Deduplicate records and add a `verdict`: `accepted` or the first failed check.

    Accepted records get typed timestamp and metric columns. Only rejected records keep their `doc`.
    """
    parsed = with_columns_evaluated_once(
        parse_documents(records),
        is_readable=is_object_at(ROOT),
        stated_id=string_at(ID_PATH),
        has_data=is_object_at(DATA_PATH),
        **reading_columns(*_CHECKED_METRICS),
    )
    # Every non-null JSON value casts to a string, so the cast detects whether a value is present.
    has_type_mismatch = " OR ".join(
        f"(isnull({name}) AND isnotnull({cast_sql(DOCUMENT, f'{DATA_PATH}/{name}', 'string')}))"
        for name in _CHECKED_METRICS
    )
    verdict_sql = f"""
        CASE WHEN NOT is_readable THEN 'unreadable'
             WHEN (stated_id = twin_id) IS NOT TRUE THEN 'bad_id'
             WHEN observed_at IS NULL THEN 'bad_time'
             WHEN NOT has_data THEN 'no_data'
             WHEN {has_type_mismatch} THEN 'bad_value'
             ELSE 'accepted' END"""
    typed_columns = ["observed_at", *_CHECKED_METRICS]
    return drop_copies(
        parsed.selectExpr("*", f"{verdict_sql} AS verdict").selectExpr(
            *_RECORD_COLUMNS,
            "verdict",
            *(
                f"if(verdict = 'accepted', {name}, NULL) AS {name}"
                for name in typed_columns
            ),
            "if(verdict = 'accepted', NULL, doc) AS doc",
        )
    )


class ValidatedReadings:
    """A typed table of valid readings and a quarantine table of invalid ones with raw text."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.accepted = StoredTable(spark, f"{base_path}/accepted")
        self.quarantine = StoredTable(spark, f"{base_path}/quarantine")

    def publish(self, records: DataFrame) -> None:
        """Overwrite both tables, routing each record to exactly one of them."""
        validated = checkpoint(validate_readings(records))
        self.accepted.replace(
            validated.filter("verdict = 'accepted'").drop("verdict", "doc")
        )
        rejected = validated.filter("verdict <> 'accepted'")
        self.quarantine.replace(rejected.select(*_RECORD_COLUMNS, "verdict", "doc"))

    def read(self) -> DataFrame:
        """Return the union of both tables, with a `verdict` on every row."""
        accepted = self.accepted.read().withColumn("verdict", lit("accepted"))
        return accepted.unionByName(self.quarantine.read(), allowMissingColumns=True)


class EvolvingReadings:
    """Readings appended by UTC day of `fetched_at`, evolving the schema with each day's new fields.

    Columns are never renamed, retyped or backfilled. The schema is stored with each append, and
    each column has an `added_on` date in its metadata. There is no lateness cutoff: the next run
    appends a late record and populates all of its matching columns.
    """

    _KEYS = (*_RECORD_COLUMNS, "fetch_day")

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = StoredTable(spark, f"{base_path}/readings")
        self.ledger = Ledger(spark, f"{base_path}/appended")

    def schema(self) -> StructType:
        """Return the schema of the columns inferred from the documents."""
        if self.table.last_number() is None:
            return StructType()
        return self.table.read().drop(*self._KEYS).schema

    def catch_up(
        self, records: DataFrame, days_per_append: int = 1, last_day: date = date.max
    ) -> None:
        """Append the records that have arrived since the last run, oldest day first.

        Days after `last_day` are deferred. Batching several days into one append produces the same
        table in a single pass instead of one pass per day.
        """
        table_commit = self.table.last_number()
        ledger_commit = self.ledger.last_number()
        if table_commit != ledger_commit:
            # The last run was interrupted after appending records but before updating the ledger.
            self.ledger.add(self.table.read_since(ledger_commit), table_commit)
        pending = self.ledger.unseen(records)
        pending_days = pending.select(utc_day("fetched_at")).distinct().collect()
        days_to_load = sorted(day for (day,) in pending_days if day <= last_day)
        for start in range(0, len(days_to_load), days_per_append):
            days = days_to_load[start : start + days_per_append]
            time_range = f"'{days[0]} 00:00:00Z' AND '{days[-1]} 23:59:59.999999Z'"
            self._append(pending.filter(f"fetched_at BETWEEN {time_range}"))
        if self.table.last_number() is None:
            self._append(records.filter("false"))

    def account(self) -> DataFrame:
        """Return the date added, sibling number and populated row count of each scalar field."""
        field_stats = compute_field_stats(
            self.table.read(), skip=self._KEYS, notes=["added_on"]
        )
        return field_stats.selectExpr(
            "path", "kind", "date(added_on) AS added_on", "sibling", "n_filled"
        )

    def _append(self, records: DataFrame) -> None:
        dated = records.withColumn("fetch_day", utc_day("fetched_at"))
        type_counts = collect_type_counts(count_record_types(dated, by=["fetch_day"]))
        schema = self.schema()
        existing_fields = {(field.path, field.kind) for field in iter_fields(schema)}
        for day in sorted({row.fetch_day for row in type_counts}):
            metadata = {"added_on": str(day)}
            fields = [
                Field(row.path, row.kind, (), metadata)
                for row in type_counts
                if row.fetch_day == day
            ]
            schema = to_parquet_schema(
                extend_schema(schema, fields, reserved=self._KEYS)
            )
        field_conditions = {
            (
                field.path,
                field.kind,
            ): f"fetch_day >= DATE '{field.metadata['added_on']}'"
            for field in iter_fields(schema)
            if (field.path, field.kind) not in existing_fields
        }
        typed = readable(dated).select(
            *self._KEYS, *build_typed_columns(schema, field_conditions)
        )
        commit_no = next_number(self.table)
        self.table.append(drop_copies(typed), commit_no)
        self.ledger.add(records, commit_no)
