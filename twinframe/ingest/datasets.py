"""Publish typed tables with schemas inferred from all of their records."""

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    expr,
    lit,
    posexplode,
    regexp_replace,
    right,
    xxhash64,
)

from twinframe.functions import elements_at, value_at
from twinframe.functions.pointers import ROOT
from twinframe.functions.strict import DOCUMENT
from twinframe.operators.conform import conform
from twinframe.operators.documents import with_columns_evaluated_once
from twinframe.operators.fields import compute_field_stats
from twinframe.operators.inference import (
    collect_type_counts,
    infer_schemas,
    schema_from_type_counts,
    type_census,
)
from twinframe.operators.keyed import lookup
from twinframe.operators.pages import (
    PAGE_KEY,
    SCAN_ORDER,
    filter_complete_scan_pages,
    find_incomplete_scans,
    inspect_fetches,
    build_page_index,
    scan_position,
)
from twinframe.operators.schemas import to_parquet_schema
from twinframe.operators.twins import get_latest_twin_documents
from twinframe.storage import StoredTable, checkpoint, save_step

_EXPORT_KEYS = ["twin_id", "model", "model_folder"]

# Dataset sizes vary widely, and writing a small one alone would leave most of the cluster idle.
_MAX_CONCURRENT_WRITES = 8


def publish_datasets(
    fetches: DataFrame, requests: DataFrame, base_path: str
) -> dict[str, StoredTable]:
    """Overwrite one typed table per dataset with the records from its complete scans.

    Tables are written to `<base_path>/datasets`, and incomplete scans to `<base_path>/left_out`.
    """
    spark = fetches.sparkSession
    scans = requests.select("scan_id", "dataset")
    inspected = inspect_fetches(fetches.filter("status = 200"))
    parsed = lookup(build_page_index(inspected, value_at("/value")), scans, ["scan_id"])
    # Materialize so that each body is parsed once and each write reads only its own partition.
    parsed = save_step(
        parsed.withColumn("folder", xxhash64("dataset")), partition_by="folder"
    )
    StoredTable(spark, f"{base_path}/left_out").replace(
        find_incomplete_scans(scans, parsed)
    )

    def extract_records(pages: DataFrame) -> DataFrame:
        elements = posexplode(elements_at(ROOT, "content")).alias("pos", DOCUMENT)
        return filter_complete_scan_pages(pages).select("dataset", *PAGE_KEY, elements)

    records = with_columns_evaluated_once(
        extract_records(parsed), position=scan_position()
    )
    schemas = infer_schemas(records, "dataset", ["position"], reserved=SCAN_ORDER)

    def publish(dataset: str) -> StoredTable:
        table = StoredTable(spark, f"{base_path}/datasets/of_{quote(dataset, safe='')}")
        partition = parsed.filter(col("folder") == xxhash64(lit(dataset)))
        dataset_rows = extract_records(partition.filter(col("dataset") == dataset))
        table.replace(
            conform(dataset_rows, to_parquet_schema(schemas[dataset]), keep=SCAN_ORDER)
        )
        return table

    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(publish), name)
            for name in schemas
        ]
    return {dataset: future.result() for dataset, future in zip(schemas, futures)}


class ModelExport:
    """A typed table of all twins, partitioned by model."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = StoredTable(spark, base_path)

    def publish(self, records: DataFrame) -> None:
        """Overwrite the table with the latest twins, using a schema that preserves every scalar."""
        twins = checkpoint(get_latest_twin_documents(records))
        schema = schema_from_type_counts(
            collect_type_counts(type_census(twins)), reserved=_EXPORT_KEYS
        )
        with_partition_key = twins.withColumn(
            "model_folder", _model_folder(col("model"))
        )
        # Rebalance so that large models are split across tasks and small ones get a single file.
        rebalanced = with_partition_key.hint("rebalance", "model_folder")
        typed = conform(rebalanced, to_parquet_schema(schema), keep=_EXPORT_KEYS)
        self.table.replace(typed, partition_by=["model_folder"])

    def read_model(self, model: str | None) -> DataFrame:
        """Read one model's twins, scanning only its partition. `None` selects twins without one."""
        model_lit = lit(model).cast("string")
        partition = self.table.read().filter(
            col("model_folder") == _model_folder(model_lit)
        )
        return partition.filter(col("model").eqNullSafe(model_lit)).drop("model_folder")

    def account(self) -> DataFrame:
        """Return twin, scalar value and path counts and the latest timestamp for each model."""
        field_stats = compute_field_stats(
            self.table.read(), skip=_EXPORT_KEYS, by=["model"]
        )
        # A date-time string populates both a timestamp and a string column but counts as one value.
        json_type = expr("if(kind = 'timestamp', 'string', kind)")
        return (
            field_stats.filter("n_filled > 0")
            .groupBy("model", "n_rows", "path", json_type)
            .agg(
                F.max("n_filled").alias("n_values"),
                F.max("newest_time").alias("newest_time"),
            )
            .groupBy("model", col("n_rows").alias("n_twins"))
            .agg(
                F.sum("n_values").alias("n_values"),
                count_distinct("path").alias("n_paths"),
                F.max("newest_time").alias("newest_time"),
            )
        )


def _model_folder(model: Column) -> Column:
    """Build a short partition name that is safe on any file system, even case-insensitive ones."""
    slug = regexp_replace(right(model, lit(48)), "[^A-Za-z0-9]+", "_")
    return concat_ws("-", lit("m"), slug, F.hex(xxhash64(model)))
