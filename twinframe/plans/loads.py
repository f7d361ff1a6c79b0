"""Jobs that load query results and return reports with flat, fixed schemas."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from twinframe.operators.conform import conform
from twinframe.operators.fields import cells, count_non_null_fields, field_value
from twinframe.operators.inference import DEFAULT_SAMPLE_SIZE, UnsupportedPolicy
from twinframe.operators.loads import Load, assess_loads, count_sampling_losses
from twinframe.operators.pages import (
    SCAN_ORDER,
    get_latest_pages,
    filter_by_scans,
    explode_bodies,
)
from twinframe.operators.requests import filter_by_datasets, validate_requests
from twinframe.plans.typed import typed_dataset, typed_parts
from twinframe.sources.landing import read_table
from twinframe.sources.page_files import read_page_files, write_page_files
from twinframe.sources.reader import read
from twinframe.storage import StoredTable, new_folder

PLACEMENT_SCHEMA = """
    `$dtId` STRING,
    dt STRUCT<
        name STRING, area DOUBLE, bookable BOOLEAN, floor DOUBLE, floor__1 STRING,
        `$metadata` STRUCT<`$model` STRING, name STRUCT<lastUpdateTime TIMESTAMP>>>,
    parent STRUCT<`$dtId` STRING>
"""

DIRECTORY_SCHEMA = """
    `$dtId` STRING, name STRING, area DOUBLE, bookable BOOLEAN, nameUpdated TIMESTAMP
"""

LINK_SCHEMA = """
    `$sourceId` STRING, `$relationshipId` STRING, `$targetId` STRING, `$relationshipName` STRING,
    share DOUBLE
"""

TWIN_SCHEMA = """
    `$dtId` STRING, `$metadata` STRUCT<`$model` STRING>, area DOUBLE, online BOOLEAN,
    installed TIMESTAMP, serial STRING, serial__1 DOUBLE, setpoint STRUCT<value DOUBLE>
"""

_TWIN_FIELDS = {
    "twin_id": ("/$dtId", "string"),
    "model": ("/$metadata/$model", "string"),
    "area": ("/area", "double"),
    "online": ("/online", "boolean"),
    "installed": ("/installed", "timestamp"),
    "serial_text": ("/serial", "string"),
    "serial_number": ("/serial", "double"),
    "setpoint_value": ("/setpoint/value", "double"),
}

_LATEST_DIRECTORY_ENTRIES_SQL = """
    SELECT twin_id, n_records, entry.*
    FROM (
        SELECT `$dtId` AS twin_id,
               count(*) AS n_records,
               max_by(struct(name, area, bookable, nameUpdated AS name_updated),
                      struct(scan_id, page_no, pos)) AS entry
        FROM IDENTIFIER(:view)
        WHERE `$dtId` IS NOT NULL
        GROUP BY `$dtId`
    )
"""


def read_related_inferred(
    spark: SparkSession,
    data_dir: str,
    target_id: str = "building-main",
    relationship: str = "isPartOf",
) -> DataFrame:
    """Load the twins linked to `target_id`, inferring one schema across all their models.

    The schema of `typed_parts` depends on the data, so the result is unpivoted to one row per link
    and non-null field to give consumers a stable schema.
    """
    typed_df = typed_parts(spark, data_dir, target_id, relationship)
    return cells(typed_df, ["twin_id", "relationship_id"])


def read_inferred(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "readings",
    sample: int = DEFAULT_SAMPLE_SIZE,
    unsupported: UnsupportedPolicy = "skip",
    left_out_dir: str | None = None,
) -> DataFrame:
    """Load a dataset with a schema inferred from its first records.

    The output of `typed_dataset` is unpivoted to one row per record and non-null field. Fields that
    first appear after the sample are dropped; `read_sample_losses` counts them. Incomplete scans
    are listed in `left_out_dir`.
    """
    typed_df = typed_dataset(
        spark, data_dir, dataset, None, sample, unsupported, left_out_dir
    )
    return cells(typed_df, SCAN_ORDER)


def read_with_schema(
    spark: SparkSession, data_dir: str, left_out_dir: str | None = None
) -> DataFrame:
    """Load placements (twin and parent pairs) using `PLACEMENT_SCHEMA`.

    A declared schema gives stable columns and needs no sample, so empty datasets are allowed.
    Returns one row per record of a complete scan, with nested fields flattened. Incomplete scans
    are listed in `left_out_dir`.
    """
    placements = typed_dataset(
        spark, data_dir, "placements", PLACEMENT_SCHEMA, left_out_dir=left_out_dir
    )
    return placements.selectExpr(
        *SCAN_ORDER,
        "`$dtId` AS twin_id",
        "dt.name",
        "dt.area",
        "dt.bookable",
        "dt.floor AS floor_number",
        "dt.floor__1 AS floor_text",
        "dt.`$metadata`.`$model` AS model",
        "dt.`$metadata`.name.lastUpdateTime AS name_updated",
        "parent IS NOT NULL AS has_parent",
        "parent.`$dtId` AS parent_id",
    )


def read_sql_view(
    spark: SparkSession, data_dir: str, view: str = "twin_directory"
) -> DataFrame:
    """Register the typed directory as a view and deduplicate it by twin in SQL.

    Returns each twin's last record in scan order, along with its record count. The view remains
    available in the session for further queries.
    """
    reader = read(spark).landed(data_dir, "directory").schema(DIRECTORY_SCHEMA)
    reader.option("positions", True).create_view(view)
    return spark.sql(_LATEST_DIRECTORY_ENTRIES_SQL, args={"view": view})


def source_typed_load(
    spark: SparkSession,
    data_dir: str,
    left_out_dir: str | None = None,
    fail_fast: bool = False,
) -> DataFrame:
    """Load valid twin requests through the typed reader, with declared and inferred schemas.

    Replays recorded responses instead of calling the service. Each record of a complete scan yields
    one row per `schema_mode`, so `TWIN_SCHEMA` can be compared with the inferred schema. `n_filled`
    counts the record's non-null fields. Incomplete scans are written to `left_out_dir` with the
    cause.
    """
    requests = filter_by_datasets(read_table(spark, data_dir, "scan_requests"), "twins")
    valid_requests = validate_requests(requests).filter("verdict = 'ok'")
    reader = read(spark).replaying(
        read_table(spark, data_dir, "result_pages"), valid_requests
    )
    declared_load = reader.option("failFast", fail_fast).schema(TWIN_SCHEMA).open()
    inferred_load = reader.schema(None).open()
    StoredTable(spark, left_out_dir or new_folder(spark, "left-out")).replace(
        declared_load.left_out
    )

    def build_report(schema_mode: str, load: Load) -> DataFrame:
        columns = (
            field_value(load.schema, *field_spec).alias(name)
            for name, field_spec in _TWIN_FIELDS.items()
        )
        non_null_count = count_non_null_fields(load.schema).alias("n_filled")
        return load.table.select(
            lit(schema_mode).alias("schema_mode"), *columns, non_null_count
        )

    return build_report("declared", declared_load).union(
        build_report("inferred", inferred_load)
    )


def read_each_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the result of loading each request separately with its own sample size.

    Returns one row per request with its `outcome`. Rows marked `loaded` also have counts of
    records, inferred fields and non-null values.
    """
    fetches = read_table(spark, data_dir, "result_pages")
    return assess_loads(fetches, read_table(spark, data_dir, "scan_requests"))


def read_sample_losses(
    spark: SparkSession, data_dir: str, sample: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Count the values dropped when each dataset's schema is inferred from its first records.

    Loads drop these values silently. Returns one row per dataset, path and type, indicating whether
    the sample missed the key entirely or only that type.
    """
    fetches = read_table(spark, data_dir, "result_pages")
    return count_sampling_losses(
        fetches, read_table(spark, data_dir, "scan_requests"), sample
    )


def read_saved_page_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages of the relationship scans as JSON files, and load links from the archive.

    The archive is self-contained, so it can be shared or retained for auditing. Returns one row per
    archived record, including those from incomplete scans. Each run creates a new timestamped
    directory under `output_dir`.
    """
    archive_root = output_dir or new_folder(spark, "page-files")
    archive_dir = f"{archive_root}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
    scans = filter_by_datasets(
        read_table(spark, data_dir, "scan_requests"), "relationships"
    )
    fetches = filter_by_scans(read_table(spark, data_dir, "result_pages"), scans)
    write_page_files(get_latest_pages(fetches, "body"), archive_dir)
    links = conform(
        explode_bodies(read_page_files(spark, archive_dir)),
        LINK_SCHEMA,
        keep=SCAN_ORDER,
    )
    return links.toDF(
        *SCAN_ORDER, "source_id", "relationship_id", "target_id", "name", "share"
    )
